"""Incremental maintenance of the net bookings mart from batches of events.

For each PNR in a batch, its previous contribution is retracted from the mart and its current contribution is added.
This handles cancellations, reschedules, a late-arriving first event that changes the exchange rate date, a home feed
record superseding another feed's record, and lookup corrections. State never expires, since a booking can change
months later.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from fareledger.functions.money import total
from fareledger.incremental.batches import apply_monthly_batches
from fareledger.incremental.pricing import LookupDiff
from fareledger.incremental.tables import AppendOnlyTable, MergeOnReadTable
from fareledger.operators.changes import classify_change
from fareledger.operators.frames import union_all
from fareledger.parallel import run_in_parallel
from fareledger.plans.bookings import FEED_STATES, to_event_states, to_bookings
from fareledger.plans.net_bookings import MART, MART_GRAIN, filter_confirmed_bookings
from fareledger.sources.schemas import BOOKING_FEEDS
from fareledger.sources.store import Revision, TableStore
from fareledger.sources.tables import ParquetTables, Tables

CHANGE_LOG = "net_bookings_changes"
BOOKING_STATES = MergeOnReadTable("booking_states", ["pnr"], FEED_STATES.rules)

_TOTALS_TABLE = "slice_totals"

# A sum is null when all its inputs are null. Subtraction alone can't restore that, so also track non-null counts.
_AGGREGATE_COLUMNS = ("bookings", "pax", "pax_terms", "revenue", "revenue_terms")


def signed_bookings(
    old: tuple[DataFrame, Tables], new: tuple[DataFrame, Tables]
) -> DataFrame:
    """Return confirmed bookings for each (states, lookups) pair, with a `sign` of -1 for `old` and 1 for `new`."""
    (old_states, old_lookups), (new_states, new_lookups) = old, new
    retracted = old_states.withColumn("sign", lit(-1))
    added = new_states.withColumn("sign", lit(1))
    if old_lookups is new_lookups:
        return filter_confirmed_bookings(
            to_bookings(union_all([retracted, added]), new_lookups)
        )
    return filter_confirmed_bookings(
        union_all(
            [to_bookings(retracted, old_lookups), to_bookings(added, new_lookups)]
        )
    )


def apply_sign(value: Column) -> Column:
    """Apply the `sign` from `signed_bookings` to `value`. Avoids multiplication, which loses scale on wide decimals."""
    return when(col("sign") > 0, value).otherwise(-value)


def update_mart(
    revision: Revision, states: DataFrame, lookups: Tables, batch_label: Column
) -> None:
    """Merge a batch from `to_event_states` into the mart and log the changed rows under `batch_label`."""
    lookup_diff = LookupDiff.adopt(revision, lookups)
    affected_states = BOOKING_STATES.add(
        revision, states, lookup_diff.concerned_bookings
    )
    bookings = signed_bookings(
        (affected_states.before, lookup_diff.before),
        (affected_states.after, lookup_diff.now),
    )
    deltas = _signed_deltas(bookings).withColumn("is_stored", lit(False))
    if revision.has(_TOTALS_TABLE):
        stored_totals = (
            revision.read(_TOTALS_TABLE)
            .filter(col("bookings") > 0)
            .select(*MART_GRAIN, *_AGGREGATE_COLUMNS)
        )
        deltas = deltas.unionByName(stored_totals.withColumn("is_stored", lit(True)))

    before = struct(
        *[total(name, col("is_stored")).alias(name) for name in _AGGREGATE_COLUMNS]
    )
    totals = deltas.groupBy(*MART_GRAIN).agg(
        *[total(name).alias(name) for name in _AGGREGATE_COLUMNS],
        before.alias("before"),
    )
    totals = revision.replace(totals, _TOTALS_TABLE).withColumn(
        "now", _measures(struct(*_AGGREGATE_COLUMNS))
    )

    change = classify_change(_measures(col("before")), col("now"))
    writers = {
        MART: lambda: revision.replace(
            totals.filter(isnotnull("now")).select(*MART_GRAIN, "now.*"), MART
        ),
        CHANGE_LOG: lambda: AppendOnlyTable(CHANGE_LOG).add(
            revision,
            totals.filter(change.isNotNull()).select(
                batch_label, change.alias("change"), *MART_GRAIN, "now.*"
            ),
        ),
    }
    run_in_parallel(totals.sparkSession, writers, lambda name: writers[name]())


def incremental_net_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the mart in monthly batches and return the change log of each month's inserts, updates and deletes."""
    tables = ParquetTables(spark, data_dir)
    store = TableStore(spark, output_dir)

    def apply_batch(revision: Revision, batch: Tables, month: date) -> None:
        update_mart(
            revision, to_event_states(batch), tables, lit(month).alias("batch_month")
        )

    apply_monthly_batches(store, tables, BOOKING_FEEDS, apply_batch)
    return store.read(CHANGE_LOG)


def _signed_deltas(bookings: DataFrame) -> DataFrame:
    contributions = {
        "bookings": lit(1),
        "pax": col("pax_count"),
        "pax_terms": isnotnull("pax_count").cast("int"),
        "revenue": col("fare_amount_pkr"),
        "revenue_terms": isnotnull("fare_amount_pkr").cast("int"),
    }
    return bookings.select(
        *MART_GRAIN,
        *[apply_sign(value).alias(name) for name, value in contributions.items()],
    )


def _measures(totals: Column) -> Column:
    """Compute the mart's measures from a group's totals, or null if the group has no bookings."""
    measures = struct(
        totals["bookings"].alias("net_confirmed_bookings"),
        when(totals["pax_terms"] > 0, totals["pax"]).alias("net_pax"),
        when(totals["revenue_terms"] > 0, totals["revenue"]).alias("net_revenue_pkr"),
    )
    return when(totals["bookings"] > 0, measures)
