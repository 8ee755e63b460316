"""Aggregate gateway settlements by booking reference and reconcile them against billed fares.

Payments are aggregated by reference before the join to bookings. The payment side therefore has one row per join
key, however often a reference was charged, and the join reuses the existing partitioning of both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fareledger.functions.dates import utc_date
from fareledger.functions.money import MONEY, MONEY_TOTAL, convert_total, total
from fareledger.operators.enrich import add_fx_rate
from fareledger.operators.state import AggregationRules, fold
from fareledger.plans.bookings import has_status
from fareledger.plans.vocabulary import CAPTURED, CONFIRMED, REFUNDED

# Differences up to this many PKR are treated as rounding error.
TOLERANCE_PKR = Decimal(1)

REPORT_KEY = ("booking_ref", "source_feed")
REPORT_AMOUNTS = ("fare_amount_pkr", "net_settled_pkr", "difference_pkr")
REPORT_COLUMNS = (
    *REPORT_KEY,
    "canonical_status",
    "currency_was_defaulted",
    *REPORT_AMOUNTS,
    "has_any_captured",
)


def _sum_money(column: str) -> Column:
    return total(column).cast(MONEY_TOTAL)


LEDGER_AGGREGATIONS: AggregationRules = {
    "payment_events": F.sum,
    "payment_currency": F.max,
    "captured": _sum_money,
    "refunded": _sum_money,
}


def has_payment_status(status: str) -> Column:
    """Return whether a staged payment's status exactly matches `status`."""
    return col("payment_status") == status


def to_ledger_entries(payments_df: DataFrame) -> DataFrame:
    """Convert each staged payment to a ledger entry that `fold` can merge by reference using LEDGER_AGGREGATIONS."""
    return payments_df.select(
        col("booking_ref").alias("pnr"),
        lit(1).cast("bigint").alias("payment_events"),
        col("currency").alias("payment_currency"),
        when(has_payment_status(CAPTURED), col("amount")).alias("captured"),
        when(has_payment_status(REFUNDED), col("amount")).alias("refunded"),
    )


def build_net_ledger(payments_df: DataFrame) -> DataFrame:
    """Sum captures and refunds per reference without FX conversion, taking the max currency code of all its events."""
    return fold(to_ledger_entries(payments_df), ["pnr"], LEDGER_AGGREGATIONS)


def format_ledger(ledger_df: DataFrame) -> DataFrame:
    """Project the ledger to its published schema."""
    return ledger_df.select(
        col("pnr").alias("booking_ref"),
        "payment_events",
        "payment_currency",
        col("captured").cast(MONEY).alias("captured_amount_native"),
        col("refunded").cast(MONEY).alias("refunded_amount_native"),
        (col("captured") - col("refunded")).cast(MONEY).alias("net_settled_native"),
    )


def aggregate_payments(payments_df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Aggregate staged payments per group into an `events` count (any status) and `captured` and `refunded` sums."""
    return payments_df.groupBy(*by).agg(
        count("*").alias("events"),
        total("amount", has_payment_status(CAPTURED)).alias("captured"),
        total("amount", has_payment_status(REFUNDED)).alias("refunded"),
    )


def is_billed() -> Column:
    """Return whether a booking is in scope for reconciliation: it is confirmed and has a PKR fare."""
    return has_status(CONFIRMED) & col("fare_amount_pkr").isNotNull()


def has_capture() -> Column:
    """Return whether a booking's joined ledger row has a positive captured amount, regardless of refunds."""
    return coalesce(col("captured") > 0, lit(False))


def add_settlement_columns(joined_df: DataFrame, fx_rates_df: DataFrame) -> DataFrame:
    """Keep billed bookings and add the report columns. The input must already be joined to the ledger.

    Like the fare, the settlement is converted at the booking date's FX rate, so rate changes between booking and
    payment don't show up as differences. An unpaid booking has a shortfall equal to its full fare.
    """
    currency = coalesce("payment_currency", "fare_currency")
    with_rate_df = add_fx_rate(
        joined_df.filter(is_billed()),
        fx_rates_df,
        currency,
        utc_date("booking_made_at"),
        "settlement_rate",
    )
    net_amount = coalesce(col("captured") - col("refunded"), lit(0))
    return with_rate_df.withColumn(
        "net_settled_pkr", convert_total(net_amount, col("settlement_rate"))
    ).withColumns(
        {
            "booking_ref": col("pnr"),
            "difference_pkr": col("net_settled_pkr") - col("fare_amount_pkr"),
            "has_any_captured": has_capture(),
        }
    )


def reconcile(
    bookings_df: DataFrame, ledger_df: DataFrame, fx_rates_df: DataFrame
) -> DataFrame:
    """Join each billed booking to the settlement for its reference, preserving all booking columns."""
    return add_settlement_columns(
        bookings_df.join(ledger_df, "pnr", "left"), fx_rates_df
    )


def is_variance(tolerance: Decimal = TOLERANCE_PKR) -> Column:
    """Return whether a booking has a capture and its settlement differs from the fare by more than `tolerance`."""
    return col("has_any_captured") & (F.abs("difference_pkr") > tolerance)


def filter_settlement_variances(
    reconciled_df: DataFrame, tolerance: Decimal = TOLERANCE_PKR
) -> DataFrame:
    """Return settlement variances, excluding bookings with a defaulted currency, where the fare is the likely cause."""
    return reconciled_df.filter(is_variance(tolerance) & ~col("currency_was_defaulted"))
