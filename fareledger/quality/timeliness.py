"""Audits of late-arriving data and data freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_micros

from fareledger.functions.dates import SECONDS_PER_DAY, utc_date
from fareledger.operators.cleanse import conform_columns
from fareledger.operators.freshness import (
    DAILY_RUN_HOUR_UTC,
    count_missed_by_cursor,
    windows_without_success,
    with_daily_cursor,
)
from fareledger.plans.models import Models
from fareledger.plans.settlement import has_payment_status
from fareledger.plans.vocabulary import CAPTURED
from fareledger.sources.tables import ParquetTables, event_index


def late_arrival_audit(
    spark: SparkSession, data_dir: str, run_hour: int = DAILY_RUN_HOUR_UTC
) -> DataFrame:
    """Count late-arriving rows that extraction by timestamp cursor would permanently miss, per log and daily run."""
    events_df = event_index(ParquetTables(spark, data_dir))
    return count_missed_by_cursor(
        events_df, "source_name", "event_at", "received_at", run_hour
    )


def lookback_recovery(
    spark: SparkSession, data_dir: str, run_hour: int = DAILY_RUN_HOUR_UTC
) -> DataFrame:
    """Compute the share of missed rows that the daily run would recover, per log and lookback window in days."""
    events_df = event_index(ParquetTables(spark, data_dir))
    lag_micros = unix_micros("cursor_before") - unix_micros("event_at")
    lookback_counts_df = (
        with_daily_cursor(events_df, "source_name", "event_at", "received_at", run_hour)
        .filter(lag_micros >= 0)
        .groupBy(
            "source_name",
            (floor(lag_micros / (SECONDS_PER_DAY * 1_000_000)) + 1).alias(
                "lookback_days"
            ),
        )
        .count()
    )
    source_window = Window.partitionBy("source_name")
    recovered_count = F.sum("count").over(source_window.orderBy("lookback_days"))
    recovered_share = recovered_count / F.sum("count").over(source_window)
    return lookback_counts_df.withColumns(
        {"recovered_rows": recovered_count, "recovered_share": recovered_share}
    ).drop("count")


def stale_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC days on which a payment method had no captures, with a running count of consecutive stale days."""
    payments_df = Models.open(spark, data_dir).stage_payments
    return conform_columns(
        windows_without_success(
            payments_df, ["method"], "event_at_utc", has_payment_status(CAPTURED)
        ),
        ["method", "window_date", "events", "stale_days"],
        window_date=utc_date("window_start"),
        stale_days="stale_windows",
    )
