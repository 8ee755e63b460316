"""Feed freshness checks: windows with no successful event, and late-arriving rows that a timestamp cursor would miss.

Both checks first aggregate the log to one row per group and period, so only those few rows are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnull,
    lit,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from fareledger.functions.dates import SECONDS_PER_DAY, time_bucket, utc_date
from fareledger.operators.joins import join_lookup
from fareledger.scratch import materialize

DAILY_RUN_HOUR_UTC = 2


def windows_without_success(
    events: DataFrame,
    keys: Sequence[str],
    event_time: str,
    is_success: Column,
    period_seconds: int = SECONDS_PER_DAY,
    until: Column | None = None,
) -> DataFrame:
    """Return each group's tumbling windows with no successful event. Empty windows also count as breaches.

    Groups with null keys are excluded. Windows span from the earliest event across all groups to the latest, or to
    `until` if given. Each row has `window_start`, its number of `events`, and `stale_windows`, the number of
    consecutive breached windows so far.
    """
    counts = (
        events.filter(col(event_time).isNotNull())
        .groupBy(*keys, time_bucket(event_time, period_seconds).alias("cell"))
        .agg(count("*").alias("events"), count_if(is_success).alias("successes"))
    )
    counts = materialize(counts, "window-counts")
    first_bucket = counts.agg(F.min("cell")).scalar()
    last_bucket = (
        counts.agg(F.max("cell")).scalar()
        if until is None
        else time_bucket(until, period_seconds)
    )
    groups = (
        counts.select(*keys)
        .dropna()
        .distinct()
        .withColumns({"first": first_bucket, "last": last_bucket})
    )
    spine = groups.filter(col("first") <= col("last")).withColumn(
        "cell", explode(sequence("first", "last"))
    )

    success_bucket = when(col("successes") > 0, col("cell"))
    last_success = coalesce(
        F.max(success_bucket).over(Window.partitionBy(*keys).orderBy("cell")),
        col("first") - 1,
    )
    windows = spine.join(counts, [*keys, "cell"], "left").select(
        *keys,
        timestamp_seconds(col("cell") * period_seconds).alias("window_start"),
        coalesce("events", lit(0)).alias("events"),
        (col("cell") - last_success).alias("stale_windows"),
    )
    return windows.filter(col("stale_windows") > 0)


def with_daily_cursor(
    events: DataFrame, source: str, event_time: str, arrived_at: str, run_hour: int
) -> DataFrame:
    """Add the `run_date` of the first daily run (`run_hour` UTC) at or after a row's arrival, and its `cursor_before`.

    The cursor is the source's high-water mark: its latest event time across all earlier runs. Rows with an event
    time at or before the cursor are missed.
    """
    shifted_arrival = timestamp_micros(
        unix_micros(arrived_at) - run_hour * 3_600_000_000 - 1
    )
    events_with_run = events.withColumn(
        "run_date", date_add(utc_date(shifted_arrival), 1)
    )
    earlier_runs = (
        Window.partitionBy(source)
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = events_with_run.groupBy(source, "run_date").agg(
        F.max(event_time).alias("newest")
    )
    cursors = materialize(
        runs.withColumn("cursor", F.max("newest").over(earlier_runs)), "run-cursors"
    )
    return join_lookup(
        events_with_run,
        cursors,
        {source: source, "run_date": "run_date"},
        cursor_before="cursor",
    )


def count_missed_by_cursor(
    events: DataFrame, source: str, event_time: str, arrived_at: str, run_hour: int
) -> DataFrame:
    """Count the rows that arrived, and the late rows missed by the cursor, per source and daily run."""
    missed_at = when(col(event_time) <= col("cursor_before"), col(event_time))
    return (
        with_daily_cursor(events, source, event_time, arrived_at, run_hour)
        .groupBy(source, "run_date", "cursor_before")
        .agg(
            count("*").alias("arrived_rows"),
            count_if(isnull(event_time)).alias("untimed_rows"),
            count(missed_at).alias("missed_rows"),
            F.min(missed_at).alias("oldest_missed_at"),
        )
    )
