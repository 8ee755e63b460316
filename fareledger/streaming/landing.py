"""Streaming ingestion of the event logs into the landing zone.

Progress is tracked by file rather than event time, so unlike cursor-based ingestion it never skips late data.
Spark's file sink keeps its own log of committed files, so use a landing zone that no batch job writes to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from fareledger.operators.frames import union_feeds
from fareledger.parallel import run_in_parallel
from fareledger.sources.landing import LandingZone, partition_by_created_date
from fareledger.sources.schemas import EVENT_LOGS
from fareledger.sources.tables import REFERENCE_COLUMN, Tables
from fareledger.streaming.runtime import AVAILABLE_NOW_TRIGGER, Trigger, replay


def start_landing_stream(
    tables: Tables,
    source: str,
    zone: LandingZone,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that appends an event log's raw rows to their date partitions exactly once."""
    return (
        partition_by_created_date(tables[source], source)
        .writeStream.format("parquet")
        .partitionBy("created_date")
        .option("checkpointLocation", f"{zone.root}/checkpoints/{source}")
        .trigger(**trigger)
        .start(zone.folder(source))
    )


def stream_land_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all event logs into a landing zone, and count rows and distinct booking references per partition."""
    zone = LandingZone(spark)
    with replay(spark, data_dir, EVENT_LOGS) as tables:
        run_in_parallel(
            spark,
            EVENT_LOGS,
            lambda source: start_landing_stream(
                tables, source, zone
            ).awaitTermination(),
        )

    def read_landed_rows(source: str) -> DataFrame:
        booking_ref = col(REFERENCE_COLUMN[source]).alias("booking_ref")
        return zone.read(source).select("created_date", booking_ref, "received_at")

    return (
        union_feeds(
            {source: read_landed_rows(source) for source in EVENT_LOGS}, "source_name"
        )
        .groupBy("source_name", "created_date")
        .agg(
            count("*").alias("landed_rows"),
            count_distinct("booking_ref").alias("bookings"),
            F.max("received_at").alias("last_received_at"),
        )
    )
