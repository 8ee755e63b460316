"""Track the lookups behind an incremental table and find the bookings affected by lookup changes.

Rates arrive late and get corrected, so a store keeps a snapshot of the lookups used to compute its metrics. This
lets a booking be reversed at exactly its original amount, and repriced if a changed lookup row may affect it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fareledger.functions.dates import utc_date
from fareledger.operators.frames import union_feeds
from fareledger.operators.joins import join_lookup
from fareledger.plans.bookings import to_feed_records
from fareledger.sources.lookups import require_unique_keys
from fareledger.sources.schemas import LOOKUP_KEYS
from fareledger.sources.store import Revision
from fareledger.sources.tables import Tables

_LOOKUPS_TABLE = "lookups"

# The only non-key column of each lookup that the metrics depend on.
_VALUE_COLUMNS = {
    "airlines": "feed",
    "airports": "timezone",
    "fx_rates": "pkr_per_unit",
    "status_codes": "canonical_status",
}


@dataclass(frozen=True)
class LookupDiff:
    """A batch's previous (`before`) and current (`now`) lookups, and their symmetric difference, if any."""

    before: Tables
    now: Tables
    changes: DataFrame | None = None

    @classmethod
    def adopt(cls, revision: Revision, lookups: Tables) -> LookupDiff:
        """Update the store's lookup snapshot and return the diff. Skips the write if nothing changed."""
        if revision.has(_LOOKUPS_TABLE) and not lookups_changed(revision, lookups):
            unchanged = read_stored_lookups(revision)
            return cls(unchanged, unchanged)
        old_df = revision.read(_LOOKUPS_TABLE) if revision.has(_LOOKUPS_TABLE) else None
        new_df = revision.replace(_union_lookups(lookups), _LOOKUPS_TABLE)
        current = _split_lookups(new_df)
        require_unique_keys(current, tuple(_VALUE_COLUMNS))
        return (
            cls(current, current)
            if old_df is None
            else cls(_split_lookups(old_df), current, _diff_lookups(old_df, new_df))
        )

    def concerned(
        self, **join_keys: Column | str
    ) -> Callable[[DataFrame], DataFrame] | None:
        """Return a filter for rows matching a changed lookup row on any join key, or None if nothing changed."""

        def filter_affected(df: DataFrame) -> DataFrame:
            for key, value in join_keys.items():
                df = join_lookup(
                    df,
                    self.changes.select(key).distinct(),
                    {key: value},
                    **{f"_changed_{key}": key},
                )
            return df.dropna(how="all", subset=[f"_changed_{key}" for key in join_keys])

        return None if self.changes is None else filter_affected

    @property
    def concerned_bookings(self) -> Callable[[DataFrame], DataFrame] | None:
        """The `concerned` filter for partial booking states.

        Filtering before aggregation is safe: every lookup key of a merged state appears in one of its partial states.
        """
        booking_date = utc_date("booking_made_at")
        row_filter = self.concerned(
            rate_date=booking_date,
            airline_code="carrier",
            iata_code="origin",
            raw_status="raw_status",
        )
        return row_filter and (
            lambda states: row_filter(to_feed_records(states, self.now["status_codes"]))
        )


def read_stored_lookups(revision: Revision) -> Tables:
    """Read the lookup snapshot as of the store's last batch."""
    return _split_lookups(revision.read(_LOOKUPS_TABLE))


def lookups_changed(revision: Revision, lookups: Tables) -> bool:
    """Return whether the store has a lookup snapshot that differs from `lookups`."""
    return (
        revision.has(_LOOKUPS_TABLE)
        and not _diff_lookups(
            revision.read(_LOOKUPS_TABLE), _union_lookups(lookups)
        ).isEmpty()
    )


def _union_lookups(lookups: Tables) -> DataFrame:
    projected = {
        name: lookups[name].select(*LOOKUP_KEYS[name], column)
        for name, column in _VALUE_COLUMNS.items()
    }
    return union_feeds(projected, "lookup_name")


def _split_lookups(combined_df: DataFrame) -> Tables:
    lookups = {
        name: combined_df.filter(col("lookup_name") == name) for name in _VALUE_COLUMNS
    }
    return {
        name: lookups[name].select(*LOOKUP_KEYS[name], column)
        for name, column in _VALUE_COLUMNS.items()
    }


def _diff_lookups(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    signed = old_df.withColumn("sign", lit(-1)).unionByName(
        new_df.withColumn("sign", lit(1))
    )
    return (
        signed.groupBy(*new_df.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )
