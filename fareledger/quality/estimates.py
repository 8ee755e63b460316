"""Approximate profiling with bounded-size sketches, for metrics that need a full log shuffle to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    substring_index,
)

from fareledger.functions.dates import utc_month
from fareledger.operators.cleanse import conform_columns
from fareledger.operators.frames import union_feeds
from fareledger.operators.sketches import (
    cube_sketches,
    build_distinct_sketches,
    find_heavy_hitters,
)
from fareledger.plans.models import Models
from fareledger.plans.settlement import is_billed
from fareledger.sources.schemas import EVENT_LOGS
from fareledger.sources.store import TableStore
from fareledger.sources.tables import REFERENCE_COLUMN, ParquetTables, event_index

FARE_QUANTILES = {"p05_pkr": 0.05, "p50_pkr": 0.5, "p95_pkr": 0.95, "p99_pkr": 0.99}

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

HOT_REFERENCE_SHARE = 0.01


def estimate_fare_quantiles(bookings: DataFrame) -> DataFrame:
    """Estimate quantiles of confirmed PKR fares per airline and feed."""
    fare = col("fare_amount_pkr").cast("double")
    quantiles = percentile_approx(
        fare, list(FARE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    grouped = bookings.filter(is_billed()).groupBy(
        col("carrier").alias("airline_code"), "source_feed"
    )
    return grouped.agg(
        count("*").alias("bookings"),
        *[quantiles[index].alias(name) for index, name in enumerate(FARE_QUANTILES)],
    )


def approx_feed_cardinality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct booking references per event log and month, with rollups labelled 'all'.

    One sketch per log and month is stored in the `reference_sketches` table. Every grouping is computed by
    merging these sketches, without rescanning the logs.
    """
    events_df = event_index(ParquetTables(spark, data_dir)).withColumn(
        "month", utc_month("event_at")
    )
    monthly_sketches_df = build_distinct_sketches(
        events_df.dropna(subset="month"), ["source_name", "month"], "booking_ref"
    )
    stored_sketches_df = TableStore(spark, output_dir).replace(
        monthly_sketches_df, "reference_sketches"
    )
    return cube_sketches(stored_sketches_df, ["source_name", "month"]).select(
        coalesce("source_name", lit("all")).alias("source_name"),
        coalesce(
            substring_index(col("month").cast("string"), "-", 2), lit("all")
        ).alias("period"),
        "events",
        col("estimate").alias("approx_references"),
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the PKR fare distribution per airline and feed to help detect amounts in the wrong currency."""
    return estimate_fare_quantiles(Models.open(spark, data_dir).bookings_fx_converted)


def approx_hot_references(
    spark: SparkSession, data_dir: str, share: float = HOT_REFERENCE_SHARE
) -> DataFrame:
    """Find booking references that make up at least `share` of a log, such as stuck retries and test bookings."""
    tables = ParquetTables(spark, data_dir)
    heavy_hitters = {
        source: find_heavy_hitters(tables[source], col(REFERENCE_COLUMN[source]), share)
        for source in EVENT_LOGS
    }
    return conform_columns(
        union_feeds(heavy_hitters, "source_name"),
        ["source_name", "booking_ref", "source_rows", "approx_events"],
        booking_ref="value",
        source_rows="total_rows",
        approx_events="occurrences",
    )
