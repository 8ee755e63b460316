"""Detection of bookings likely resubmitted under different references, which deduplication by reference misses.

To avoid pairwise comparison, bookings are sessionized per trip and all references in a session are linked. Sessions
connect only through a reference whose two copies fall in different sessions, which keeps the graph very small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from fareledger.functions.dates import time_bucket
from fareledger.operators.components import connected_components
from fareledger.operators.joins import salted_join
from fareledger.operators.sessions import assign_session_numbers, bucket_events
from fareledger.plans.models import Models
from fareledger.scratch import materialize

RESUBMISSION_GAP_SECONDS = 15 * 60

# Two bookings are for the same trip if they match on all of these columns.
TRIP_KEY = (
    "carrier",
    "flight_no",
    "origin",
    "pax_count",
    "fare_amount",
    "fare_currency",
)


def cluster_resubmissions(
    copies: DataFrame, gap_seconds: int = RESUBMISSION_GAP_SECONDS
) -> DataFrame:
    """Transitively cluster references that booked the same trip within `gap_seconds` of one another."""
    trips = materialize(
        copies.select("pnr", *TRIP_KEY, "booking_made_at").dropna(), "trips"
    )
    edges = materialize(
        _find_multi_reference_sessions(trips, gap_seconds)
        .groupBy("pnr")
        .agg(F.min("label").alias("node"), F.max("label").alias("other_node")),
        "members",
    )
    components = connected_components(edges, "node", "other_node")
    edges_with_root = salted_join(edges, components, ["node"], "left")
    clusters = materialize(
        edges_with_root.select("pnr", coalesce("root", "node").alias("cluster_ref")),
        "clusters",
    )
    cluster_sizes = clusters.groupBy("cluster_ref").agg(
        count("*").alias("cluster_size")
    )
    return salted_join(clusters, cluster_sizes, ["cluster_ref"], "inner").select(
        "pnr", "cluster_ref", "cluster_size"
    )


def duplicate_booking_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of references that are likely resubmissions of the same booking."""
    return cluster_resubmissions(Models.open(spark, data_dir).booking_copies)


def _find_multi_reference_sessions(trips: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the trips in sessions with multiple references, with the session's minimum reference as `label`."""
    buckets = bucket_events(
        trips,
        TRIP_KEY,
        "booking_made_at",
        gap_seconds,
        least=F.min("pnr"),
        greatest=F.max("pnr"),
    )
    session_window = Window.partitionBy(*TRIP_KEY, "session")
    multi_ref_buckets = (
        assign_session_numbers(buckets, TRIP_KEY, gap_seconds)
        .withColumns(
            {
                "label": F.min("least").over(session_window),
                "last": F.max("greatest").over(session_window),
            }
        )
        .filter(col("label") != col("last"))
        .select(*TRIP_KEY, "cell", "label")
    )
    bucketed_trips = trips.withColumn(
        "cell", time_bucket("booking_made_at", gap_seconds)
    )
    return salted_join(bucketed_trips, multi_ref_buckets, [*TRIP_KEY, "cell"], "inner")
