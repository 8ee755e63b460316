"""Streaming jobs for payment gateway events: deduplication, health metrics and failure burst detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    try_divide,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from fareledger.functions.dates import utc_date
from fareledger.functions.money import MONEY_TOTAL, convert_total, total
from fareledger.incremental.pricing import LookupDiff
from fareledger.incremental.tables import AppendOnlyTable, MergeOnReadTable, KeyedTable
from fareledger.operators.enrich import add_fx_rate
from fareledger.operators.sessions import assign_session_numbers, bucket_events
from fareledger.operators.state import fold
from fareledger.plans.settlement import has_payment_status
from fareledger.plans.staging import stage_gateway
from fareledger.plans.vocabulary import CAPTURED, FAILED
from fareledger.sources.schemas import PAYMENTS
from fareledger.sources.store import Revision, TableStore
from fareledger.sources.tables import Tables
from fareledger.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    replay_into_store,
    write_with_lookup_refresh,
    write_to_store,
)

HEALTH_WINDOW = "1 hour"
HEALTH_SLIDE = "15 minutes"
BURST_GAP_SECONDS = 10 * 60
BURST_FAILURES = 3

CLEAN_PAYMENTS = "clean_payments"
GATEWAY_HEALTH = KeyedTable("gateway_health", ["window_start", "method"])
BURSTS = KeyedTable("payment_bursts", ["booking_ref", "first_at"])

# Store captured amounts by original currency and day, so late or corrected FX rates can still be applied.
_WINDOW_TOTALS = MergeOnReadTable(
    "window_takings",
    ["window_start", "method", "currency", "day"],
    {
        "events": F.sum,
        "captures": F.sum,
        "failures": F.sum,
        "captured": lambda name: total(name).cast(MONEY_TOTAL),
    },
)
_ATTEMPT_BUCKETS = MergeOnReadTable(
    "attempt_cells",
    ["booking_ref", "cell"],
    {
        "first_at": F.min,
        "last_at": F.max,
        "events": F.sum,
        "failures": F.sum,
        "captures": F.sum,
    },
)


def start_dedup_payments(
    tables: Tables, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start a query that deduplicates gateway events into CLEAN_PAYMENTS, however late the duplicates arrive.

    A streaming `dropDuplicates` would shuffle every duplicate of an event to one task, whereas an aggregation
    combines them map-side. An event is new if its earliest and latest batch timestamps are equal. In a streaming
    query, `current_timestamp` is the micro-batch timestamp, which is preserved across restarts.
    """
    events_df = stage_gateway(tables[PAYMENTS])
    grouped = events_df.withColumn("batch_time", current_timestamp()).groupBy(
        *events_df.columns
    )
    deduped_df = (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return write_to_store(
        deduped_df, store, AppendOnlyTable(CLEAN_PAYMENTS).add, trigger
    )


def start_gateway_health(
    tables: Tables, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start a query that maintains GATEWAY_HEALTH. Late events update the windows they belong to."""

    def process_batch(revision: Revision, payments: DataFrame) -> None:
        lookup_diff = LookupDiff.adopt(revision, tables)
        affected = _WINDOW_TOTALS.add(
            revision, window_takings(payments), lookup_diff.concerned(rate_date="day")
        )
        GATEWAY_HEALTH.upsert(
            revision,
            aggregate_health_windows(affected.after, lookup_diff.now["fx_rates"]),
        )

    return write_with_lookup_refresh(
        stage_gateway(tables[PAYMENTS]), tables, store, process_batch, trigger
    )


def window_takings(payments: DataFrame) -> DataFrame:
    """Expand each timestamped payment into one row per sliding window, with the counts and amount to aggregate."""
    return payments.select(
        window("event_at_utc", HEALTH_WINDOW, HEALTH_SLIDE)["start"].alias(
            "window_start"
        ),
        "method",
        "currency",
        utc_date("event_at_utc").alias("day"),
        lit(1).alias("events"),
        when(has_payment_status(CAPTURED), 1).otherwise(0).alias("captures"),
        when(has_payment_status(FAILED), 1).otherwise(0).alias("failures"),
        when(has_payment_status(CAPTURED), col("amount")).alias("captured"),
    )


def aggregate_health_windows(
    window_totals: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Compute event, capture and failure counts, failure rate and captured PKR per window and payment method."""
    captures = F.sum("captures")
    failures = F.sum("failures")
    return (
        add_fx_rate(window_totals, fx_rates, "currency", "day", "rate")
        .groupBy("window_start", "method")
        .agg(
            F.sum("events").alias("events"),
            captures.alias("captures"),
            failures.alias("failures"),
            try_divide(failures, captures + failures).alias("failure_rate"),
            total(convert_total(col("captured"), col("rate"))).alias("captured_pkr"),
        )
    )


def start_payment_bursts(
    tables: Tables, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain BURSTS without Spark's session windows, which need a watermark and one task per booking reference."""
    attempts = stage_gateway(tables[PAYMENTS]).select(
        "booking_ref", "event_at_utc", "payment_status"
    )
    return write_to_store(
        attempts.dropna(subset=["booking_ref", "event_at_utc"]),
        store,
        update_bursts,
        trigger,
    )


def update_bursts(revision: Revision, attempts: DataFrame) -> None:
    """Add attempts to the stored time buckets and re-sessionize the affected bookings. Existing sessions may merge."""
    new_buckets_df = bucket_events(
        attempts,
        ["booking_ref"],
        "event_at_utc",
        BURST_GAP_SECONDS,
        events=count("*"),
        failures=count_if(has_payment_status(FAILED)),
        captures=count_if(has_payment_status(CAPTURED)),
    )
    affected = _ATTEMPT_BUCKETS.add(revision, new_buckets_df)
    sessionized_df = assign_session_numbers(
        affected.after, ["booking_ref"], BURST_GAP_SECONDS
    )
    sessions_df = fold(
        sessionized_df, ["booking_ref", "session"], _ATTEMPT_BUCKETS.rules
    ).drop("session")
    BURSTS.refresh(
        revision, affected.scope, sessions_df.filter(col("failures") >= BURST_FAILURES)
    )


def stream_dedup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment log, and return the deduplicated gateway events."""
    return replay_into_store(start_dedup_payments, spark, data_dir, [PAYMENTS]).read(
        CLEAN_PAYMENTS
    )


def stream_gateway_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment log, and return metrics per payment method for 1-hour windows sliding every 15 minutes."""
    return GATEWAY_HEALTH.read(
        replay_into_store(start_gateway_health, spark, data_dir, [PAYMENTS])
    )


def stream_payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment log, and return each booking reference's sessions with at least three failed attempts."""
    return BURSTS.read(
        replay_into_store(start_payment_bursts, spark, data_dir, [PAYMENTS])
    )
