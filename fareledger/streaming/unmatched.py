"""Detect captured payments with no booking event for the same reference within one day before or after.

A time range join would pair every payment with every event for a hot key. Instead, events are pre-aggregated to
their first and last timestamps per booking reference and UTC day, so each payment joins to at most one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fareledger.functions.dates import SECONDS_PER_DAY, time_bucket
from fareledger.incremental.tables import DELETED, MergeOnReadTable, KeyedTable
from fareledger.operators.frames import union_all
from fareledger.operators.joins import salted_join
from fareledger.operators.sessions import bucket_events
from fareledger.plans.settlement import has_payment_status
from fareledger.plans.staging import stage_gateway
from fareledger.plans.vocabulary import CAPTURED
from fareledger.scratch import materialized
from fareledger.sources.schemas import BOOKING_FEEDS, EVENT_LOGS, PAYMENTS
from fareledger.sources.store import Revision, TableStore
from fareledger.sources.tables import Tables, event_index
from fareledger.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    replay_into_store,
    write_to_store,
)

MATCH_TOLERANCE_SECONDS = SECONDS_PER_DAY

_ACTIVITY = MergeOnReadTable(
    "booking_activity", ["booking_ref", "cell"], {"first_at": F.min, "last_at": F.max}
)

# Duplicate captures are retained, so each row gets a surrogate key (`listing`) on insert.
_UNMATCHED = KeyedTable("unmatched_payments", ["booking_ref", "listing"])


def mark_matched(captures: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Add a `matched` flag for captures within the match tolerance of any event aggregated in `activity_df`.

    Each daily bucket covers a continuous interval from `first_at` minus one day to `last_at` plus one day. This
    spans its own day, the end of the previous day and the start of the next, so each day has at most one
    uncovered interval.
    """
    tolerance_micros = MATCH_TOLERANCE_SECONDS * 1_000_000
    bucket_offset = col("step")
    coverage_df = (
        activity_df.withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy("booking_ref", (col("cell") + bucket_offset).alias("cell"))
        .agg(
            F.max(
                when(bucket_offset >= 0, unix_micros("last_at") + tolerance_micros)
            ).alias("covered_until"),
            F.min(
                when(bucket_offset < 0, unix_micros("first_at") - tolerance_micros)
            ).alias("covered_from"),
        )
    )
    bucketed_df = captures.withColumn(
        "cell", time_bucket("event_at_utc", MATCH_TOLERANCE_SECONDS)
    )
    paid_at = unix_micros("event_at_utc")
    is_covered = (paid_at <= col("covered_until")) | (paid_at >= col("covered_from"))
    joined_df = salted_join(bucketed_df, coverage_df, ["booking_ref", "cell"], "left")
    return joined_df.select(
        *captures.columns, is_covered.eqNullSafe(True).alias("matched")
    )


def update_unmatched(
    revision: Revision, captures: DataFrame, events: DataFrame
) -> None:
    """Insert new captures that have no matching booking event, and delete stored captures matched by new events."""
    new_buckets_df = bucket_events(
        events, ["booking_ref"], "event_at", MATCH_TOLERANCE_SECONDS
    )
    activity_df = _ACTIVITY.add(
        revision, new_buckets_df, revisit=lambda stored_df: captures
    ).after

    candidates_df = captures.withColumn("listing", lit(None).cast("string"))
    if _UNMATCHED.exists(revision):
        unmatched_df = _UNMATCHED.read(
            revision, scope=events.select("booking_ref").distinct()
        ).select(*candidates_df.columns)
        candidates_df = candidates_df.union(unmatched_df)
    is_new = isnull("listing")
    is_matched = col("matched")
    surrogate_key = concat_ws("-", lit(revision.number), monotonically_increasing_id())
    changes_df = mark_matched(candidates_df, activity_df).filter(is_new != is_matched)
    changes_df = changes_df.withColumn("listing", coalesce("listing", surrogate_key))
    _UNMATCHED.merge(revision, changes_df.withColumnRenamed("matched", DELETED))


def read_unmatched(revision: Revision) -> DataFrame:
    """Read the stored captures that are still unmatched."""
    return _UNMATCHED.read(revision).drop("listing")


def start_unmatched_payments(
    tables: Tables, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start a query that inserts unmatched captures immediately and deletes them when a matching event arrives."""
    is_timestamped_capture = has_payment_status(CAPTURED) & isnotnull("event_at_utc")
    captures = (
        stage_gateway(tables[PAYMENTS])
        .filter(is_timestamped_capture)
        .drop("payment_status")
    )
    events = (
        event_index(tables, BOOKING_FEEDS).select("booking_ref", "event_at").dropna()
    )

    def process_batch(revision: Revision, batch_df: DataFrame) -> None:
        is_booking_event = isnotnull("event_at")
        with materialized(batch_df, "arrivals") as df:
            update_unmatched(
                revision,
                df.filter(~is_booking_event).drop("event_at"),
                df.filter(is_booking_event),
            )

    return write_to_store(union_all([captures, events]), store, process_batch, trigger)


def stream_unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all event logs, and return the captures with no booking event within one day."""
    return read_unmatched(
        replay_into_store(start_unmatched_payments, spark, data_dir, EVENT_LOGS)
    )
