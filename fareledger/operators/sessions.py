"""Sessionization: split each key's events into sessions by inactivity gap.

Events are pre-aggregated by key and time bucket, with the bucket width equal to the gap. All events in a bucket
belong to the same session, so only the buckets need sorting, and a key's bucket count is bounded by its time span
regardless of event volume. Buckets can also be merged across batches, so a late event updates only one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag, unix_micros

from fareledger.functions.dates import time_bucket


def bucket_events(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int, **aggs: Column
) -> DataFrame:
    """Aggregate events by key and time bucket (`cell`), returning `first_at`, `last_at` and the given aggregates."""
    return df.groupBy(*keys, time_bucket(time_col, gap_seconds).alias("cell")).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        *[expr.alias(name) for name, expr in aggs.items()],
    )


def assign_session_numbers(
    buckets_df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add a per-key `session` number to each bucket. A gap of exactly `gap_seconds` doesn't end a session."""
    window = Window.partitionBy(*keys).orderBy("cell")
    gap_micros = unix_micros("first_at") - unix_micros(lag("last_at").over(window))
    flagged_df = buckets_df.withColumn("_opens", gap_micros > gap_seconds * 1_000_000)
    return flagged_df.withColumn("session", count_if("_opens").over(window)).drop(
        "_opens"
    )
