"""Incremental payment reconciliation over batches in which bookings and payments arrive in any order.

Each booking reference has one account row holding both its booking states and its ledger, so reconciling it needs
no join. A payment that arrives before its booking stays in the account until the booking arrives.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from fareledger.incremental.batches import apply_monthly_batches
from fareledger.incremental.pricing import LookupDiff
from fareledger.incremental.tables import MergeOnReadTable, KeyedTable
from fareledger.operators.frames import union_all
from fareledger.plans.bookings import FEED_STATES, to_event_states, to_bookings
from fareledger.plans.settlement import (
    LEDGER_AGGREGATIONS,
    REPORT_COLUMNS,
    REPORT_KEY,
    to_ledger_entries,
    add_settlement_columns,
)
from fareledger.plans.staging import stage_gateway
from fareledger.sources.schemas import EVENT_LOGS, FLIGHT_FIELDS, GDS, LCC, PAYMENTS
from fareledger.sources.store import Revision, TableStore
from fareledger.sources.tables import ParquetTables, Tables

ACCOUNTS = MergeOnReadTable(
    "accounts", ["pnr"], {**FEED_STATES.rules, **LEDGER_AGGREGATIONS}
)
REPORT = KeyedTable("payment_reconciliation", REPORT_KEY)


def build_account_entries(event_logs: Tables) -> DataFrame:
    """Convert each raw row of the three logs to a single-event account. Payments without a reference are dropped."""
    payments = to_ledger_entries(stage_gateway(event_logs[PAYMENTS])).filter(
        isnotnull("pnr")
    )
    return union_all(
        [
            to_event_states(
                {GDS: _clear_itinerary(event_logs[GDS]), LCC: event_logs[LCC]}
            ),
            payments,
        ]
    )


def reconcile_batch(
    revision: Revision, entries: DataFrame, lookups: Tables
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch into the accounts. Return the references affected by it or by lookup changes, and their rows."""
    lookup_diff = LookupDiff.adopt(revision, lookups)
    affected = ACCOUNTS.add(revision, entries, lookup_diff.concerned_bookings)
    rows = add_settlement_columns(
        to_bookings(affected.after, lookup_diff.now), lookup_diff.now["fx_rates"]
    ).select(*REPORT_COLUMNS)
    return affected.scope.toDF("booking_ref"), rows


def update_report(
    revision: Revision, entries: DataFrame, lookups: Tables, month: date
) -> None:
    """Apply a batch to the stored report, setting `last_changed_month` to `month` on changed rows."""
    REPORT.refresh(
        revision,
        *reconcile_batch(revision, entries, lookups),
        last_changed_month=lit(month),
    )


def incremental_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the reconciliation in monthly batches, and return it with the month in which each row last changed."""
    tables = ParquetTables(spark, data_dir)
    store = TableStore(spark, output_dir)

    def apply_batch(revision: Revision, batch: Tables, month: date) -> None:
        update_report(revision, build_account_entries(batch), tables, month)

    apply_monthly_batches(store, tables, EVENT_LOGS, apply_batch)
    return REPORT.read(store.begin())


def _clear_itinerary(gds_events: DataFrame) -> DataFrame:
    """Null out the itinerary columns of raw GDS events to avoid decoding, sorting, shuffling or storing them.

    No report column derives from them, and they only break ties between events that match on every field the
    report uses. The low-cost feed orders by flight before fare, so it must keep its flight columns.
    """
    types = {field.name: field.dataType for field in gds_events.schema}
    return gds_events.withColumns(
        {name: lit(None).cast(types[name]) for name in ("segments", *FLIGHT_FIELDS)}
    )
