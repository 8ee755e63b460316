"""Sync the four lookup tables from a change feed and report the impact on the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareledger.jobs.ingest import (
    IngestResult,
    initialize_cursor,
    land_new_rows,
    read_cursors,
    filter_after_cursor,
    filter_up_to_cursor,
)
from fareledger.operators.changes import compare_snapshots, merge_action
from fareledger.operators.frames import union_all, union_feeds
from fareledger.operators.state import latest_state
from fareledger.parallel import run_in_parallel
from fareledger.plans.bookings import aggregate_latest_states, to_bookings
from fareledger.plans.net_bookings import aggregate_net_metrics, diff_marts
from fareledger.sources.landing import LandingZone
from fareledger.sources.schemas import (
    LOOKUP_COLUMNS,
    LOOKUP_KEYS,
    LOOKUPS,
    REFERENCE_DATA,
)
from fareledger.sources.tables import ParquetTables, Tables


def sync_lookup(current_df: DataFrame, changes_df: DataFrame, name: str) -> DataFrame:
    """Upsert the latest change for each key into a lookup, replacing the whole row on a match.

    Timestamp ties go to the last change to arrive. The result has one row per key to prevent join fan-out.
    """
    keys = LOOKUP_KEYS[name]
    updates_df = changes_df.filter(col("lookup_name") == name).dropna(
        subset=[*keys, "changed_at"]
    )
    versions_df = union_all(
        [updates_df.select("changed_at", "change_id", *current_df.columns), current_df]
    )
    return latest_state(versions_df, keys, "changed_at").select(*current_df.columns)


def current_lookups(zone: LandingZone, initial: Tables) -> dict[str, DataFrame]:
    """Return the landing zone's stored lookups, falling back to `initial` until the first change is synced."""
    revision = zone.lookups.begin()
    return {
        name: revision.read(name) if revision.has(name) else initial[name]
        for name in LOOKUPS
    }


def sync_reference(
    zone: LandingZone, changes_df: DataFrame, initial: Tables
) -> IngestResult:
    """Land new changes and merge them into all four stored lookups in one commit, before advancing the cursor."""
    result = land_new_rows(zone, REFERENCE_DATA, changes_df)
    if result.next_cursor != result.previous_cursor:
        ingested_df = filter_up_to_cursor(
            changes_df, REFERENCE_DATA, result.next_cursor
        )
        new_df = filter_after_cursor(
            ingested_df, REFERENCE_DATA, result.previous_cursor
        )
        lookups = current_lookups(zone, initial)
        revision = zone.lookups.begin()
        run_in_parallel(
            zone.spark,
            LOOKUPS,
            lambda name: revision.replace(
                sync_lookup(lookups[name], new_df, name), name
            ),
        )
        revision.commit()
        zone.advance(REFERENCE_DATA, result.next_cursor)
    return result


def sync_reference_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the changes since the cursor and return every stored lookup row with its merge action."""
    tables = ParquetTables(spark, data_dir)
    zone = LandingZone(spark, output_dir)
    initialize_cursor(zone, REFERENCE_DATA, tables["ingest_cursors"])
    before = current_lookups(zone, tables)
    sync_reference(zone, tables["reference_changes"], tables)
    after = current_lookups(zone, tables)

    def label_merge_actions(name: str) -> DataFrame:
        diff_df = compare_snapshots(before[name], after[name], LOOKUP_KEYS[name])
        return diff_df.select(
            *LOOKUP_KEYS[name], "new.*", merge_action(col("change")).alias("action")
        )

    labeled_lookups = {name: label_merge_actions(name) for name in LOOKUPS}
    return union_feeds(labeled_lookups, "lookup_name").select(
        "lookup_name", *LOOKUP_COLUMNS, "action"
    )


def restate_after_reference_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows affected by pending corrections to FX rates, time zones, home feeds and status codes."""
    tables = ParquetTables(spark, data_dir)
    cursor = read_cursors(tables["ingest_cursors"])[REFERENCE_DATA]
    pending_df = filter_after_cursor(
        tables["reference_changes"], REFERENCE_DATA, cursor
    )
    synced_lookups = {
        name: sync_lookup(tables[name], pending_df, name) for name in LOOKUPS
    }
    # The latest-state aggregation doesn't depend on the lookups, so Spark shuffles the logs once for both marts.
    states = aggregate_latest_states(tables)
    return diff_marts(
        aggregate_net_metrics(to_bookings(states, tables)),
        aggregate_net_metrics(to_bookings(states, synced_lookups)),
    )
