"""Streaming jobs that maintain the latest booking states, the net bookings mart and settlement alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from fareledger.incremental.net_bookings import update_mart
from fareledger.incremental.pricing import LookupDiff, read_stored_lookups
from fareledger.incremental.reconciliation import build_account_entries, reconcile_batch
from fareledger.incremental.tables import KeyedTable
from fareledger.plans.bookings import (
    BOOKING_KEY,
    add_canonical_status,
    feed_records_with_event_count,
    to_event_states,
)
from fareledger.plans.models import FEED_RECORD_COLUMNS
from fareledger.plans.net_bookings import MART
from fareledger.plans.settlement import (
    REPORT_AMOUNTS,
    REPORT_KEY,
    filter_settlement_variances,
)
from fareledger.sources.schemas import BOOKING_FEEDS, EVENT_LOGS
from fareledger.sources.store import Revision, TableStore
from fareledger.sources.tables import Tables
from fareledger.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    replay_into_store,
    write_with_lookup_refresh,
)

LATEST_STATE = KeyedTable("latest_state", BOOKING_KEY)
OPEN_ALERTS = KeyedTable("open_alerts", REPORT_KEY)


def start_latest_state(
    tables: Tables, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start a query that maintains LATEST_STATE by running the batch job's aggregation on the stream."""

    def process_batch(revision: Revision, batch_df: DataFrame) -> None:
        LookupDiff.adopt(revision, tables)
        LATEST_STATE.upsert(revision, batch_df)

    columns = [
        "raw_status" if name == "canonical_status" else name
        for name in FEED_RECORD_COLUMNS
    ]
    return write_with_lookup_refresh(
        feed_records_with_event_count(tables).select(*columns, "event_count"),
        tables,
        store,
        process_batch,
        trigger,
    )


def read_latest_state(revision: Revision) -> DataFrame:
    """Read the stored booking states. Status codes are mapped on read, so mapping corrections apply to all rows."""
    states_df = add_canonical_status(
        LATEST_STATE.read(revision), read_stored_lookups(revision)["status_codes"]
    )
    return states_df.select(*FEED_RECORD_COLUMNS, "event_count")


def start_net_bookings(
    tables: Tables, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start a query that maintains the net bookings mart and its change log."""

    def process_batch(revision: Revision, batch_df: DataFrame) -> None:
        update_mart(revision, batch_df, tables, lit(revision.number).alias("revision"))

    return write_with_lookup_refresh(
        to_event_states(tables), tables, store, process_batch, trigger
    )


def start_settlement_alerts(
    tables: Tables, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start a query that inserts, updates or deletes OPEN_ALERTS rows for the accounts affected by each batch."""

    def process_batch(revision: Revision, batch_df: DataFrame) -> None:
        affected_keys, reconciled_df = reconcile_batch(revision, batch_df, tables)
        OPEN_ALERTS.refresh(
            revision,
            affected_keys,
            filter_settlement_variances(reconciled_df).select(
                *REPORT_KEY, *REPORT_AMOUNTS
            ),
        )

    return write_with_lookup_refresh(
        build_account_entries(tables), tables, store, process_batch, trigger
    )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both booking feeds, and return each booking's latest state and event count."""
    return read_latest_state(
        replay_into_store(start_latest_state, spark, data_dir, BOOKING_FEEDS)
    )


def stream_net_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both booking feeds, and return the net bookings mart after the final micro-batch."""
    return replay_into_store(start_net_bookings, spark, data_dir, BOOKING_FEEDS).read(
        MART
    )


def stream_settlement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bookings and payments, and return the variance alerts that remain open."""
    return OPEN_ALERTS.read(
        replay_into_store(start_settlement_alerts, spark, data_dir, EVENT_LOGS)
    )
