"""A journal that attributes every net revenue change to a booking and a cause: new events or corrected lookups.

When a booking's contribution to the mart changes, the old one is reversed and the new one posted. Entries are
immutable and always sum to the mart as of the same point in time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from fareledger.functions.dates import utc_month
from fareledger.functions.money import total
from fareledger.incremental.batches import apply_monthly_batches, latest_month
from fareledger.incremental.net_bookings import (
    BOOKING_STATES,
    apply_sign,
    signed_bookings,
)
from fareledger.incremental.pricing import LookupDiff
from fareledger.incremental.tables import AppendOnlyTable
from fareledger.jobs.ingest import read_cursors, filter_after_cursor
from fareledger.jobs.reference_data import sync_lookup
from fareledger.operators.frames import union_all, union_feeds
from fareledger.plans.bookings import (
    BOOKING_KEY,
    aggregate_latest_states,
    to_event_states,
    to_bookings,
)
from fareledger.plans.net_bookings import MART_GRAIN, aggregate_net_metrics
from fareledger.sources.schemas import BOOKING_FEEDS, LOOKUPS, REFERENCE_DATA
from fareledger.sources.store import Revision, TableStore
from fareledger.sources.tables import ParquetTables, Tables

JOURNAL = AppendOnlyTable("revenue_journal")

_AMOUNT_COLUMNS = ("bookings", "pax", "revenue_pkr")


def post_journal_entries(
    revision: Revision, states: DataFrame, lookups: Tables, month: date
) -> None:
    """Post entries for a batch from `to_event_states` using the stored lookups, then for any changes in `lookups`."""
    lookup_diff = LookupDiff.adopt(revision, lookups)
    affected = BOOKING_STATES.add(revision, states, lookup_diff.concerned_bookings)
    deltas = {
        "events": signed_bookings(
            (affected.before, lookup_diff.before), (affected.after, lookup_diff.before)
        )
    }
    if lookup_diff.changes is not None:
        deltas["lookups"] = signed_bookings(
            (affected.after, lookup_diff.before), (affected.after, lookup_diff.now)
        )

    # Unchanged contributions net to zero within each cause.
    group_columns = ["cause", *BOOKING_KEY, *MART_GRAIN, "pax_count", "fare_amount_pkr"]
    net_deltas = (
        union_feeds(deltas, "cause")
        .groupBy(*group_columns)
        .agg(F.sum("sign").alias("sign"))
    )
    entries = net_deltas.filter(col("sign") != 0).select(
        lit(month).alias("batch_month"),
        "cause",
        *BOOKING_KEY,
        when(col("sign") > 0, "posting").otherwise("reversal").alias("entry"),
        *MART_GRAIN,
        col("sign").alias("bookings"),
        apply_sign(col("pax_count")).alias("pax"),
        apply_sign(col("fare_amount_pkr")).alias("revenue_pkr"),
    )
    JOURNAL.add(revision, entries)


def find_unbalanced_slices(journal: DataFrame, mart: DataFrame) -> DataFrame:
    """Return the slices whose journal totals differ from the mart, with the differences. Null amounts count as 0."""
    negated_mart = mart.toDF(*MART_GRAIN, *_AMOUNT_COLUMNS).withColumns(
        {name: -col(name) for name in _AMOUNT_COLUMNS}
    )
    diffs = (
        union_all([journal, negated_mart])
        .groupBy(*MART_GRAIN)
        .agg(*[total(name).alias(name) for name in _AMOUNT_COLUMNS])
    )
    return diffs.filter(greatest(*[col(name) != 0 for name in _AMOUNT_COLUMNS]))


def revenue_journal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post each month's events and lookup corrections, reconcile against the mart, and return the full journal."""
    tables = ParquetTables(spark, data_dir)
    store = TableStore(spark, output_dir)
    cursor = read_cursors(tables["ingest_cursors"])[REFERENCE_DATA]
    corrections = filter_after_cursor(
        tables["reference_changes"], REFERENCE_DATA, cursor
    )

    def apply_corrections(changes: DataFrame) -> Tables:
        return {name: sync_lookup(tables[name], changes, name) for name in LOOKUPS}

    def apply_batch(revision: Revision, batch: Tables, month: date) -> None:
        if not revision.has(JOURNAL.name):
            LookupDiff.adopt(revision, tables)
        corrections_to_date = corrections.filter(
            utc_month("changed_at") <= latest_month(revision)
        )
        post_journal_entries(
            revision,
            to_event_states(batch),
            apply_corrections(corrections_to_date),
            month,
        )

    apply_monthly_batches(
        store,
        tables,
        [*BOOKING_FEEDS, "reference_changes"],
        apply_batch,
        apply_corrections(corrections),
    )
    journal = store.read(JOURNAL.name)
    mart = aggregate_net_metrics(
        to_bookings(aggregate_latest_states(tables), apply_corrections(corrections))
    )
    if unbalanced_count := find_unbalanced_slices(journal, mart).count():
        raise RuntimeError(
            f"The journal in {store.root} differs from the mart in {unbalanced_count} slices."
        )
    return journal
