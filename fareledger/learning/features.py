"""Helpers for binning numeric values into categorical model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, floor, log2, when

ROUTE = ("origin", "destination")


def log_band(value: Column, per_doubling: int) -> Column:
    """Return the value's log-scale bin index, or null if the value is not positive."""
    return floor(log2(value) * per_doubling)


def lead_band(
    departure_date: Column | str, booking_date: Column, per_doubling: int
) -> Column:
    """Bin the booking lead time, in days, on a log scale."""
    return log_band(datediff(departure_date, booking_date) + 1, per_doubling)


def per_passenger(amount_col: str) -> Column:
    """Divide an amount by `pax_count`, returning null unless the count is positive."""
    return when(col("pax_count") > 0, col(amount_col).cast("double") / col("pax_count"))
