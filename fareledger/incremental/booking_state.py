"""Maintain the latest state of each booking by merging events that may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareledger.incremental.tables import KeyedTable
from fareledger.operators.changes import get_changed_rows, merge_action
from fareledger.operators.joins import null_safe_join
from fareledger.operators.state import fold
from fareledger.plans.bookings import (
    BOOKING_KEY,
    FEED_STATES,
    aggregate_latest_states,
    to_feed_records,
)
from fareledger.plans.models import FEED_RECORD_COLUMNS
from fareledger.scratch import materialize, new_scratch_path
from fareledger.sources.exports import load_exports, write_export_files
from fareledger.sources.schemas import BOOKING_FEEDS
from fareledger.sources.store import Revision, TableStore
from fareledger.sources.tables import ParquetTables, Tables

# Store each feed's latest event in raw form, because ties with future events are broken on the raw values.
BOOKING_STATE = KeyedTable("booking_state", ["pnr"])


def merge_events(
    revision: Revision, logs: Tables, status_codes: DataFrame
) -> DataFrame:
    """Merge raw events from both feeds into the state table and return each changed feed record's key and `change`.

    Only PNRs whose state changed are written, so replaying the same events writes no rows.
    """
    batch_states = materialize(aggregate_latest_states(logs), "new-states")
    affected_keys = batch_states.select("pnr")
    before = (
        BOOKING_STATE.read(revision, affected_keys)
        if BOOKING_STATE.exists(revision)
        else batch_states.limit(0)
    )
    before = materialize(before, "old-states")
    after = fold(before.unionByName(batch_states), ["pnr"], FEED_STATES.rules)
    BOOKING_STATE.rewrite(revision, before, after)
    changes = get_changed_rows(
        _copies(before, status_codes), _copies(after, status_codes), BOOKING_KEY
    )
    return materialize(changes.select(*BOOKING_KEY, "change"), "changes")


def merge_exports(
    store: TableStore, export_dir: str, status_codes: DataFrame
) -> DataFrame:
    """Merge the files in `<export_dir>/<feed>` and return all stored feed records with their merge `action`.

    The `rejected_lines` table is overwritten with any lines that fail to parse.
    """
    logs, rejected = load_exports(store.spark, export_dir, BOOKING_FEEDS)
    revision = store.begin()
    changes = merge_events(revision, logs, status_codes)
    revision.replace(rejected, "rejected_lines")
    revision.commit()
    feed_records = null_safe_join(
        _copies(BOOKING_STATE.read(revision), status_codes),
        changes,
        BOOKING_KEY,
        "left",
    )
    return feed_records.select(
        *FEED_RECORD_COLUMNS, merge_action(col("change")).alias("action")
    )


def upsert_booking_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill exports not yet ingested into the booking state table, initializing it from the logs if missing."""
    tables = ParquetTables(spark, data_dir)
    store = TableStore(spark, output_dir)
    revision = store.begin()
    if not BOOKING_STATE.exists(revision):
        BOOKING_STATE.upsert(revision, aggregate_latest_states(tables))
        revision.commit()
    export_dir = new_scratch_path(spark, "files")
    write_export_files(tables["feed_lines"], export_dir, BOOKING_FEEDS)
    return merge_exports(store, export_dir, tables["status_codes"])


def _copies(states: DataFrame, status_codes: DataFrame) -> DataFrame:
    return to_feed_records(states, status_codes).select(*FEED_RECORD_COLUMNS)
