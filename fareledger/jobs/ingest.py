"""Idempotent, cursor-based incremental ingestion: a retry neither skips nor duplicates rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from fareledger.functions.arrays import element_count
from fareledger.functions.dates import is_valid_epoch
from fareledger.functions.money import MONEY_TOTAL, total
from fareledger.operators.changes import skew_safe_except_all
from fareledger.scratch import materialize, materialized
from fareledger.sources.landing import LandingZone
from fareledger.sources.schemas import GDS, LCC, PAYMENTS, SCHEMAS, SOURCE_TABLES
from fareledger.sources.tables import TIME_COLUMN, ParquetTables, event_time

log = logging.getLogger(__name__)

_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class IngestResult:
    """An ingestion's landed row count, start date, and previous and next cursors.

    `impossible_times` counts the rows that are never ingested because their epoch is outside the timestamp range.
    """

    new_records: int
    first_date: date | None
    previous_cursor: int | None
    next_cursor: int | None
    impossible_times: int = 0


def read_cursors(ingest_cursors: DataFrame) -> dict[str, int | None]:
    """Return each source's cursor from the cursor table in epoch microseconds, or None if it has no cursor."""
    known_sources = ingest_cursors.filter(col("source_name").isin(*SOURCE_TABLES))
    cursors = (
        known_sources.groupBy("source_name")
        .agg(unix_micros(F.max("last_processed_at")))
        .collect()
    )
    return {**dict.fromkeys(SOURCE_TABLES), **dict(cursors)}


def initialize_cursor(
    zone: LandingZone, source: str, ingest_cursors: DataFrame
) -> None:
    """Initialize a source's cursor from the cursor table if the landing zone doesn't have one yet."""
    if zone.cursor(source) is None:
        zone.advance(source, read_cursors(ingest_cursors)[source])


def filter_after_cursor(rows: DataFrame, source: str, cursor: int | None) -> DataFrame:
    """Return the raw rows with a non-null event time, strictly after the cursor if one is given."""
    timestamped = rows.filter(event_time(source).isNotNull())
    return (
        timestamped
        if cursor is None
        else timestamped.filter(_is_after_cursor(source, cursor))
    )


def filter_up_to_cursor(rows: DataFrame, source: str, cursor: int) -> DataFrame:
    """Return the raw rows whose event time is at or before the cursor."""
    return rows.filter(
        event_time(source).isNotNull() & ~_is_after_cursor(source, cursor)
    )


def land_new_rows(
    zone: LandingZone, source: str, rows: DataFrame, lookback: timedelta = timedelta()
) -> IngestResult:
    """Land the rows after the stored cursor that aren't landed yet, without advancing the cursor.

    Rows written past the cursor by an interrupted attempt are first subtracted with EXCEPT ALL semantics, which
    preserves genuine duplicates. This also makes it safe to use a `lookback` to pick up late-arriving rows whose
    event time is behind the cursor.
    """
    cursor = zone.cursor(source)
    start = None if cursor is None else cursor - lookback // _MICROSECOND
    first_date = None if start is None else date(1970, 1, 1) + start * _MICROSECOND
    candidates = filter_after_cursor(rows, source, start)
    count, max_time, invalid_count = _compute_ingest_stats(rows, source, start)
    if invalid_count:
        log.warning(
            "%d rows of %s have an impossible event time and are not landed",
            invalid_count,
            source,
        )
    if not count:
        return IngestResult(0, first_date, cursor, cursor, invalid_count)

    batch = filter_up_to_cursor(candidates, source, max_time)
    landed = filter_after_cursor(
        zone.read(source, first_date, schema=rows.schema), source, start
    )
    if landed.isEmpty():
        zone.land(batch, source)
    else:
        with materialized(
            skew_safe_except_all(batch, landed.drop("created_date")), "unlanded"
        ) as new_rows:
            count = new_rows.count()
            zone.land(new_rows, source)
    return IngestResult(
        count,
        first_date,
        cursor,
        max_time if cursor is None else max(cursor, max_time),
        invalid_count,
    )


def ingest(
    zone: LandingZone, source: str, rows: DataFrame, lookback: timedelta = timedelta()
) -> IngestResult:
    """Land a source's new rows, and advance its cursor only after the write succeeds."""
    result = land_new_rows(zone, source, rows, lookback)
    zone.advance(source, result.next_cursor)
    return result


def control_totals(
    landed: DataFrame, source: str, amount: str, **counts: Column
) -> DataFrame:
    """Return control totals per landed partition to reconcile with the source, and the overall latest event time."""
    daily_totals = landed.groupBy("created_date").agg(
        F.count("*").alias("new_records"),
        *[count.alias(name) for name, count in counts.items()],
        total(amount).cast(MONEY_TOTAL).alias("control_total"),
        F.max(event_time(source)).alias("next_cursor"),
    )
    daily_totals = materialize(daily_totals, "control-totals")
    return daily_totals.withColumn(
        "next_cursor", daily_totals.agg(F.max("next_cursor")).scalar()
    )


def ingest_gds_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the new GDS events, and return control totals for each landed day."""
    landed = _ingest_log(spark, data_dir, output_dir, GDS)
    return control_totals(
        landed,
        GDS,
        "fare.base",
        bookings=count_distinct("pnr"),
        segment_count=F.sum(element_count("segments")),
    )


def ingest_lcc_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the new low-cost-carrier events, and return control totals for each landed day."""
    landed = _ingest_log(spark, data_dir, output_dir, LCC)
    return control_totals(
        landed, LCC, "amount", bookings=count_distinct("booking_reference")
    )


def ingest_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the new gateway events, and return control totals for each landed day."""
    landed = _ingest_log(spark, data_dir, output_dir, PAYMENTS)
    return control_totals(
        landed, PAYMENTS, "amount", payment_ids=count_distinct("payment_id")
    )


def read_landed_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 12, 1),
    last: date = date(2025, 12, 31),
) -> DataFrame:
    """Land the full payment log partitioned by date, and read back only the partitions from `first` to `last`."""
    zone = LandingZone(spark)
    zone.land(ParquetTables(spark, data_dir)[PAYMENTS], PAYMENTS)
    return zone.read(PAYMENTS, first, last).select(
        "created_date", *SCHEMAS[PAYMENTS].fieldNames()
    )


def _ingest_log(
    spark: SparkSession, data_dir: str, output_dir: str | None, source: str
) -> DataFrame:
    """Ingest an event log, with a second pass for rows that arrived during the first. Return all landed rows."""
    zone = LandingZone(spark, output_dir)
    initialize_cursor(zone, source, ParquetTables(spark, data_dir)["ingest_cursors"])
    for _ in range(2):
        ingest(zone, source, ParquetTables(spark, data_dir)[source])
    return zone.read(source)


def _compute_ingest_stats(rows: DataFrame, source: str, cursor: int | None) -> Row:
    """Compute the row count and max event time after the cursor, and the invalid timestamp count, in one pass."""
    raw_time = col(TIME_COLUMN[source])
    timestamp = event_time(source)
    is_new = (
        raw_time.isNotNull() if cursor is None else _is_after_cursor(source, cursor)
    )
    candidates = rows.filter(
        is_new | ~is_valid_epoch(raw_time) if source == LCC else is_new
    )
    return candidates.agg(
        F.count(timestamp), unix_micros(F.max(timestamp)), count_if(timestamp.isNull())
    ).first()


def _is_after_cursor(source: str, cursor: int) -> Column:
    """Compare the raw time column in its native unit, so predicate pushdown can skip older Parquet row groups."""
    lower_bound = (
        lit(cursor // 1_000_000) if source == LCC else timestamp_micros(lit(cursor))
    )
    return col(TIME_COLUMN[source]) > lower_bound
