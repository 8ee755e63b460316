"""Audits of model assumptions, covering data issues that affect results without failing a build check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from fareledger.functions.arrays import element_count
from fareledger.functions.money import total
from fareledger.operators.checks import composite_unique, not_null
from fareledger.operators.enrich import map_status_codes
from fareledger.operators.frames import union_all, union_feeds
from fareledger.operators.joins import join_lookup
from fareledger.operators.state import latest_state
from fareledger.plans.bookings import has_status, normalize_events
from fareledger.plans.models import Models
from fareledger.plans.net_bookings import MART_GRAIN
from fareledger.plans.staging import first_leg_field
from fareledger.plans.vocabulary import CONFIRMED
from fareledger.sources.schemas import BOOKING_FEEDS, FLIGHT_FIELDS, GDS
from fareledger.sources.tables import REFERENCE_COLUMN, TIME_COLUMN, ParquetTables


def find_duplicate_pairs(rows: DataFrame, first: str, second: str) -> DataFrame:
    """Return duplicate two-column keys as strings `key_1` and `key_2`, with timestamps in epoch microseconds."""

    def cast_to_string(name: str) -> Column:
        is_timestamp = isinstance(rows.schema[name].dataType, TimestampType)
        return (unix_micros(name) if is_timestamp else col(name)).cast("string")

    duplicates_df = composite_unique(rows, [first, second])
    return duplicates_df.select(
        cast_to_string(first).alias("key_1"),
        cast_to_string(second).alias("key_2"),
        "num_rows",
    )


def find_origins_without_timezone(
    bookings: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return each feed's origins with no time zone, the reason, and counts of all and undated confirmed bookings."""
    is_undated_confirmed = has_status(CONFIRMED) & col("departure_date_local").isNull()
    origins_df = (
        not_null(bookings, "origin_timezone")
        .groupBy("source_feed", "origin")
        .agg(
            count("*").alias("bookings"),
            count_if(is_undated_confirmed).alias("undated_confirmed"),
        )
    )
    reason = (
        when(isnull("origin"), "no_origin")
        .when(isnull("listed"), "unknown_airport")
        .otherwise("no_zone")
    )
    joined_df = join_lookup(
        origins_df, airports, {"iata_code": "origin"}, listed="iata_code"
    )
    return joined_df.select(
        "source_feed", "origin", reason.alias("reason"), "bookings", "undated_confirmed"
    )


def find_unmapped_codes(
    raw_df: DataFrame, feed: str, status_codes: DataFrame
) -> DataFrame:
    """For each unmapped code, count events, bookings with it as their latest status, and those previously confirmed."""
    events_df = normalize_events(raw_df, feed).select(
        "pnr", "latest_event_at", "raw_status"
    )
    mapped_df = map_status_codes(events_df, status_codes, "raw_status", lit(feed))
    latest_df = latest_state(
        mapped_df,
        ["pnr"],
        "latest_event_at",
        once_confirmed=F.max(has_status(CONFIRMED).cast("int")),
    )
    combined_df = union_all(
        [
            mapped_df.withColumn("events", lit(1)),
            latest_df.withColumn("bookings", lit(1)),
        ]
    )
    count_exprs = [
        total(name).alias(name) for name in ("events", "bookings", "once_confirmed")
    ]
    return (
        not_null(combined_df, "canonical_status")
        .groupBy("raw_status")
        .agg(*count_exprs)
    )


def find_schema_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return GDS events that have both flat fields and segments, or neither, with a count of mismatched fields."""
    has_flat_fields = greatest(*[isnotnull(field) for field in FLIGHT_FIELDS])
    mismatch_flags = [
        coalesce(col(field) != first_leg_field(field), lit(False)).cast("int")
        for field in FLIGHT_FIELDS
    ]
    return raw_df.filter(has_flat_fields == (element_count("segments") > 0)).select(
        "pnr",
        "record_created_utc",
        when(has_flat_fields, "both").otherwise("neither").alias("shape"),
        sum(mismatch_flags).alias("differing_fields"),
    )


def check_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate composite keys, which inflate revenue in lookup joins and make a log's latest event ambiguous."""
    models = Models.open(spark, data_dir)
    tables = models.tables
    duplicates_by_table = {
        "net_bookings_mart": find_duplicate_pairs(
            models.net_bookings_mart, *MART_GRAIN
        ),
        "fx_rates": find_duplicate_pairs(tables["fx_rates"], "currency", "rate_date"),
        "status_codes": find_duplicate_pairs(
            tables["status_codes"], "feed", "raw_status"
        ),
        **{
            feed: find_duplicate_pairs(
                tables[feed], REFERENCE_COLUMN[feed], TIME_COLUMN[feed]
            )
            for feed in BOOKING_FEEDS
        },
    }
    return union_feeds(duplicates_by_table, "subject")


def check_zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origins with no time zone, which leave LCC bookings with a null departure date."""
    models = Models.open(spark, data_dir)
    return find_origins_without_timezone(
        models.bookings_local_departure, models.tables["airports"]
    )


def check_unmapped_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmapped status codes, whose bookings are silently excluded from the mart."""
    tables = ParquetTables(spark, data_dir)
    unmapped_by_feed = {
        feed: find_unmapped_codes(tables[feed], feed, tables["status_codes"])
        for feed in BOOKING_FEEDS
    }
    return union_feeds(unmapped_by_feed, "source_feed")


def check_shape_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find GDS events that don't match exactly one schema version."""
    return find_schema_conflicts(ParquetTables(spark, data_dir)[GDS])
