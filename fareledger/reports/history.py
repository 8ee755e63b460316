"""Change history (SCD Type 2) of each booking's status, passenger count and fare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from fareledger.operators.cleanse import conform_columns
from fareledger.operators.ordered import OrderedGroups
from fareledger.operators.state import fold
from fareledger.plans.bookings import (
    BOOKING_KEY,
    FEED_STATES,
    to_event_states,
    to_feed_records,
)
from fareledger.sources.schemas import BOOKING_FEEDS
from fareledger.sources.tables import ParquetTables, Tables, event_time

_BOOKING_TERM_COLUMNS = ("pax_count", "fare_amount", "fare_currency")
TRACKED_COLUMNS = ("canonical_status", *_BOOKING_TERM_COLUMNS)


def build_state_history(tables: Tables) -> DataFrame:
    """Return one row per booking and validity interval during which its tracked columns were unchanged.

    A booking's events with the same timestamp are first reduced to the one that takes precedence. Events with a
    null reference or timestamp can't be placed in a history and are dropped.
    """
    logs = {
        feed: tables[feed].withColumn("valid_from", event_time(feed))
        for feed in BOOKING_FEEDS
    }
    events = to_event_states(logs, carry=["valid_from"]).dropna(
        subset=["pnr", "valid_from"]
    )
    states = to_feed_records(
        fold(events, ["pnr", "valid_from"], FEED_STATES.rules), tables["status_codes"]
    )

    timelines = OrderedGroups(
        states.select(*BOOKING_KEY, "valid_from", *TRACKED_COLUMNS),
        BOOKING_KEY,
        ["valid_from"],
    )
    is_unchanged = struct(*TRACKED_COLUMNS).eqNullSafe(col("previous"))
    changes = timelines.with_neighbours(TRACKED_COLUMNS).filter(~is_unchanged)
    return conform_columns(
        timelines.with_neighbours(["valid_from", "canonical_status"], changes),
        [
            *BOOKING_KEY,
            "version_no",
            "valid_from",
            "valid_to",
            "canonical_status",
            "previous_status",
            *_BOOKING_TERM_COLUMNS,
        ],
        version_no="position",
        valid_to="following.valid_from",
        previous_status="previous.canonical_status",
    )


def booking_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered versions of every booking in each feed, with their validity intervals."""
    return build_state_history(ParquetTables(spark, data_dir))
