"""Exact decimal arithmetic.

Spark silently reduces scale when a result's precision exceeds 38 digits, so products and totals use explicit
types that preserve all eight decimal places of an amount multiplied by a rate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
MONEY_CONVERTED = "decimal(37,8)"


def convert_total(amount: Column, rate: Column) -> Column:
    """Multiply a total by a rate, returning an exact MONEY_CONVERTED value even if the total exceeds MONEY's range.

    Multiplying in cents limits the product to six decimal places, which Spark preserves at any precision.
    """
    cents = (amount * 100).cast("decimal(31,0)")
    return (cents * rate).cast("decimal(34,6)") * lit("0.01").cast("decimal(2,2)")


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `where`. Returns 0 if there are no non-null values."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))
