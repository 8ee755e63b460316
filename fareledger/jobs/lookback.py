"""Daily ingestion with a lookback window behind the cursor, processing any number of pending runs at once.

A source's cursor is the latest event time among the rows received before a run, because the latest row is always
landed. A row that misses the lookback window of the first run to see it also misses all later ones. Each run's
output can therefore be derived from the event log, and backfilling many runs takes no more passes than one run.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    unix_micros,
)

from fareledger.functions.money import MONEY_TOTAL, total
from fareledger.jobs.ingest import IngestResult, ingest
from fareledger.operators.frames import union_feeds
from fareledger.operators.freshness import DAILY_RUN_HOUR_UTC, with_daily_cursor
from fareledger.parallel import run_in_parallel
from fareledger.sources.landing import LandingZone
from fareledger.sources.schemas import EVENT_LOGS, GDS
from fareledger.sources.tables import ParquetTables, event_time

LOOKBACK = timedelta(days=7)


def with_run_columns(events: DataFrame, source: str) -> DataFrame:
    """Add `event_at`, the `run_date` of the first run to see each raw row, and that run's `cursor_before`."""
    timestamped = events.withColumns(
        {"source_name": lit(source), "event_at": event_time(source)}
    )
    return with_daily_cursor(
        timestamped, "source_name", "event_at", "received_at", DAILY_RUN_HOUR_UTC
    ).drop("source_name")


def catch_up(
    zone: LandingZone,
    source: str,
    events: DataFrame,
    lookback: timedelta = LOOKBACK,
    until: date = date.max,
) -> IngestResult:
    """Backfill the daily runs up to and including `until`, and advance the cursor to that of the last run."""
    in_window = unix_micros("event_at") > unix_micros(
        "cursor_before"
    ) - lookback // timedelta(microseconds=1)
    eligible = with_run_columns(events, source).filter(
        (col("run_date") <= until) & (isnull("cursor_before") | in_window)
    )
    return ingest(zone, source, eligible.select(*events.columns), lookback)


def run_totals(landed: DataFrame, source: str) -> DataFrame:
    """Return the landed and lookback-recovered row counts, control total and next cursor per run and partition."""
    grouped = with_run_columns(landed, source).groupBy("run_date", "created_date")
    totals = grouped.agg(
        count("*").alias("landed_rows"),
        count_if(col("event_at") <= col("cursor_before")).alias("recovered_rows"),
        total("fare.base" if source == GDS else "amount")
        .cast(MONEY_TOTAL)
        .alias("control_total"),
        F.max(greatest("event_at", "cursor_before")).alias("next_cursor"),
    )
    return totals.withColumn(
        "next_cursor", F.max("next_cursor").over(Window.partitionBy("run_date"))
    )


def ingest_with_lookback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Process all daily runs with a lookback for late-arriving rows, and return totals per run and partition."""
    tables = ParquetTables(spark, data_dir)
    zone = LandingZone(spark, output_dir)

    def ingest_source(source: str) -> DataFrame:
        catch_up(zone, source, tables[source], lookback)
        return run_totals(zone.read(source), source)

    return union_feeds(run_in_parallel(spark, EVENT_LOGS, ingest_source), "source_name")
