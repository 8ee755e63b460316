"""The dependency graph of warehouse models, built from one set of input tables."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from fareledger.functions.money import total
from fareledger.operators.cleanse import conform_columns
from fareledger.operators.joins import null_safe_join, find_orphans
from fareledger.parallel import run_in_parallel
from fareledger.plans import bookings, settlement, staging
from fareledger.plans.net_bookings import sort_mart, aggregate_net_metrics
from fareledger.plans.vocabulary import REPORTING_CURRENCY
from fareledger.scratch import materialize
from fareledger.sources.schemas import GDS, LCC, LOOKUPS, PAYMENTS
from fareledger.sources.tables import ParquetTables, Tables

LAYERS = {
    "staging": ("stage_gds_bookings", "stage_lcc_bookings", "stage_payments", *LOOKUPS),
    "intermediate": (
        "gds_latest_state",
        "lcc_latest_state",
        "bookings_deduped",
        "bookings_local_departure",
        "bookings_fx_converted",
        "orphaned_payments",
    ),
    "mart": ("net_bookings_mart", "payment_reconciliation"),
}

_BOOKING_COLUMNS = (
    "pnr",
    "booking_made_at",
    "latest_event_at",
    "canonical_status",
    "carrier",
    "pax_count",
)
_FARE_COLUMNS = ("fare_amount", "fare_currency", "currency_was_defaulted")
_GDS_FLIGHT_COLUMNS = ("flight_no", "origin", "destination", "departure_local_raw")

GDS_STATE_COLUMNS = (
    *_BOOKING_COLUMNS,
    "fare_base",
    "fare_tax",
    "fare_currency",
    *_GDS_FLIGHT_COLUMNS,
    "leg_count",
    "source_feed",
)
LCC_STATE_COLUMNS = (
    *_BOOKING_COLUMNS,
    *_FARE_COLUMNS,
    "flight",
    "origin",
    "destination",
    "departure_utc_normalized",
    "source_feed",
)
FEED_RECORD_COLUMNS = (
    *_BOOKING_COLUMNS,
    *_FARE_COLUMNS,
    *_GDS_FLIGHT_COLUMNS,
    "departure_utc_normalized",
    "leg_count",
    "source_feed",
)
DATED_COLUMNS = (*FEED_RECORD_COLUMNS, "origin_timezone", "departure_date_local")
PRICED_COLUMNS = (*DATED_COLUMNS, "pkr_per_unit", "fare_amount_pkr", "fx_rate_missing")


class Models:
    """Exposes each model as a lazy DataFrame that reads only the tables it depends on."""

    def __init__(self, tables: Tables, default_currency: str = REPORTING_CURRENCY):
        self.tables = tables
        self.default_currency = default_currency

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Models:
        """Create the models from the Parquet tables in `data_dir`."""
        return cls(ParquetTables(spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name] if name in LOOKUPS else getattr(self, name)

    @cached_property
    def stage_gds_bookings(self) -> DataFrame:
        return staging.stage_gds(self.tables[GDS])

    @cached_property
    def stage_lcc_bookings(self) -> DataFrame:
        return staging.stage_lcc(self.tables[LCC])

    @cached_property
    def stage_payments(self) -> DataFrame:
        return staging.stage_gateway(self.tables[PAYMENTS])

    @cached_property
    def gds_latest_state(self) -> DataFrame:
        return self.feed_copies(GDS).select(*GDS_STATE_COLUMNS)

    @cached_property
    def lcc_latest_state(self) -> DataFrame:
        return conform_columns(
            self.feed_copies(LCC), LCC_STATE_COLUMNS, flight="flight_no"
        )

    @cached_property
    def booking_copies(self) -> DataFrame:
        return self.copies.select(*FEED_RECORD_COLUMNS)

    @cached_property
    def bookings_deduped(self) -> DataFrame:
        return self.judged_copies.filter("kept").select(*FEED_RECORD_COLUMNS)

    @cached_property
    def bookings_local_departure(self) -> DataFrame:
        return self.dated_copies.filter("kept").select(*DATED_COLUMNS)

    @cached_property
    def bookings_fx_converted(self) -> DataFrame:
        return self.priced_copies.filter("kept").select(*PRICED_COLUMNS)

    @cached_property
    def orphaned_payments(self) -> DataFrame:
        return find_orphans(
            self.stage_payments, self.booking_keys, "booking_ref", "pnr"
        )

    @cached_property
    def net_bookings_mart(self) -> DataFrame:
        return aggregate_net_metrics(self.bookings_fx_converted)

    @cached_property
    def payment_reconciliation(self) -> DataFrame:
        return self.reconciled_bookings.select(*settlement.REPORT_COLUMNS)

    # Intermediate steps. These retain their helper columns and the records that deduplication drops.

    def feed_copies(self, feed: str) -> DataFrame:
        return bookings.feed_copies(
            self.tables[feed], feed, self.tables["status_codes"], self.default_currency
        )

    @cached_property
    def copies(self) -> DataFrame:
        return bookings.to_feed_records(
            bookings.aggregate_latest_states(self.tables),
            self.tables["status_codes"],
            self.default_currency,
        )

    @cached_property
    def booking_keys(self) -> DataFrame:
        return bookings.get_deduplicated_keys(self.tables, self.tables["airlines"])

    @cached_property
    def contested_keys(self) -> DataFrame:
        """The `booking_keys` whose reference appears in both feeds. Only these can be double-counted.

        The filter runs right after state aggregation, so tasks that regroup these keys hold no state for the rest.
        """
        return bookings.get_deduplicated_keys(
            self.tables, self.tables["airlines"], min_copies=2
        )

    @cached_property
    def judged_copies(self) -> DataFrame:
        return bookings.flag_dedup_survivors(self.copies, self.tables["airlines"])

    @cached_property
    def dated_copies(self) -> DataFrame:
        return bookings.add_departure_date(self.judged_copies, self.tables["airports"])

    @cached_property
    def priced_copies(self) -> DataFrame:
        return bookings.add_pkr_fare(self.dated_copies, self.tables["fx_rates"])

    @cached_property
    def ledger(self) -> DataFrame:
        return settlement.build_net_ledger(self.stage_payments)

    @cached_property
    def reconciled_bookings(self) -> DataFrame:
        return settlement.reconcile(
            self.bookings_fx_converted, self.ledger, self.tables["fx_rates"]
        )


class StoredModels(Models):
    """Models backed by materialized intermediate tables, for runs that read many models.

    The constructor materializes the booking records and the payment ledger once each in the scratch directory, and
    downstream models read from those two tables. It then writes the models in `marts` concurrently using `write`.
    """

    def __init__(
        self,
        tables: Tables,
        marts: Iterable[str] = LAYERS["mart"],
        write: Callable[[DataFrame, str], DataFrame] = materialize,
        default_currency: str = REPORTING_CURRENCY,
    ):
        super().__init__(tables, default_currency)
        records_df = self.priced_copies.select(
            *PRICED_COLUMNS, "fare_base", "fare_tax", "copy_count", "kept"
        )
        shared_dfs = {"priced_copies": records_df, "ledger": self.ledger}
        materialized_dfs = run_in_parallel(
            records_df.sparkSession,
            shared_dfs,
            lambda name: materialize(shared_dfs[name], name),
        )
        stored_records_df, self.ledger = materialized_dfs.values()
        self.copies = self.judged_copies = self.dated_copies = self.priced_copies = (
            stored_records_df
        )
        self.booking_keys = stored_records_df.filter("kept").select(
            *bookings.BOOKING_KEY
        )
        for name, mart_df in run_in_parallel(
            stored_records_df.sparkSession, marts, lambda name: write(self[name], name)
        ).items():
            setattr(self, name, mart_df)

    def feed_copies(self, feed: str) -> DataFrame:
        return self.priced_copies.filter(col("source_feed") == feed)

    @cached_property
    def orphaned_ledger(self) -> DataFrame:
        return self.ledger.join(self.booking_keys, "pnr", "left_anti")

    @cached_property
    def orphaned_payments(self) -> DataFrame:
        """A lazy view of payments with no matching booking. AQE handles skewed references when it is read."""
        orphaned_refs_df = self.orphaned_ledger.select(col("pnr").alias("booking_ref"))
        return null_safe_join(
            self.stage_payments, orphaned_refs_df, ["booking_ref"], "left_semi"
        )

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each model. Payment counts come from the ledger to avoid a rescan."""
        is_feed = col("source_feed").eqNullSafe
        payment_count = total("payment_events")
        deduped_models = (
            "bookings_deduped",
            "bookings_local_departure",
            "bookings_fx_converted",
        )
        feed_counts = {
            "gds_latest_state": count_if(is_feed(GDS)),
            "lcc_latest_state": count_if(is_feed(LCC)),
        }
        count_specs = [
            (
                self.priced_copies,
                {**feed_counts, **dict.fromkeys(deduped_models, count_if("kept"))},
            ),
            (self.ledger, {"stage_payments": payment_count}),
            (self.orphaned_ledger, {"orphaned_payments": payment_count}),
        ]
        other_models = (
            "stage_gds_bookings",
            "stage_lcc_bookings",
            *LOOKUPS,
            *LAYERS["mart"],
        )
        count_specs += [(self[name], {name: count("*")}) for name in other_models]
        count_dfs = [
            df.agg(*[expr.alias(name) for name, expr in aggs.items()])
            for df, aggs in count_specs
        ]
        results = run_in_parallel(
            self.ledger.sparkSession,
            range(len(count_dfs)),
            lambda i: count_dfs[i].first().asDict(),
        )
        return dict(ChainMap(*results.values()))

    @cached_property
    def net_bookings_mart(self) -> DataFrame:
        return sort_mart(aggregate_net_metrics(self.bookings_fx_converted))
