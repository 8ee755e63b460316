"""Transform the two booking event logs into one row per booking, with its departure date and PKR fare.

Step order matters: get the latest state in each feed, deduplicate across feeds, and only then filter on status.
Filtering any earlier would make cancelled bookings appear active.

`aggregate_latest_states` is the only shuffle. Every later step is a row-level lookup that passes other columns
through, so the batch, incremental and streaming jobs share the same steps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fareledger.functions.dates import local_date, normalize_epoch, utc_date
from fareledger.functions.money import MONEY
from fareledger.operators.cleanse import (
    conform_columns,
    fill_nulls_with_flag,
    coalesce_columns,
    split_column,
)
from fareledger.operators.enrich import (
    add_fx_rate,
    add_timezone,
    map_status_codes,
    flag_preferred_source,
)
from fareledger.operators.state import SourceStates, fold, latest_state
from fareledger.plans.staging import stage_gds, stage_lcc
from fareledger.plans.vocabulary import (
    CANCELLED,
    CONFIRMED,
    PENDING,
    REPORTING_CURRENCY,
)
from fareledger.sources.schemas import BOOKING_FEEDS, GDS, LCC
from fareledger.sources.tables import Tables

FEED_STATES = SourceStates(BOOKING_FEEDS, time="latest_event_at")
BOOKING_KEY = ("pnr", "source_feed")

# Columns taken from a booking's latest event. They also break timestamp ties, in this order.
_GDS_SNAPSHOT = (
    "raw_status",
    "carrier",
    "pax_count",
    "fare_base",
    "fare_tax",
    "fare_currency",
    "flight_no",
    "origin",
    "destination",
    "departure_local_raw",
    "leg_count",
)
_LCC_SNAPSHOT = (
    "raw_status",
    "carrier",
    "flight_no",
    "route",
    "departure_utc_raw",
    "pax_count",
    "fare_amount",
    "fare_currency",
)


def has_status(status: str) -> Column:
    """Return whether a booking has the given canonical status. Unmapped codes give false rather than null."""
    return col("canonical_status").eqNullSafe(status)


def is_unmapped() -> Column:
    """Return whether a booking has none of the three canonical statuses."""
    return ~(has_status(CONFIRMED) | has_status(CANCELLED) | has_status(PENDING))


def normalize_events(
    raw_df: DataFrame, feed: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Map a feed's raw events to the shared column names, followed by the passthrough columns in `carry`."""
    if feed == GDS:
        return conform_columns(
            stage_gds(raw_df, carry),
            ["pnr", "latest_event_at", *_GDS_SNAPSHOT, *carry],
            latest_event_at="record_created_utc",
            raw_status="status",
        )
    return conform_columns(
        stage_lcc(raw_df, carry),
        ["pnr", "latest_event_at", *_LCC_SNAPSHOT, *carry],
        pnr="booking_reference",
        latest_event_at="created_ts",
        raw_status="state",
        carrier="airline_code",
        flight_no="flight",
        pax_count="passengers",
        fare_amount="amount",
        fare_currency="currency",
    )


def to_event_states(logs: Tables, carry: Sequence[str] = ()) -> DataFrame:
    """Convert each raw event from both feeds to a partial state keyed by booking reference."""
    events_by_feed = {
        feed: normalize_events(logs[feed], feed, carry) for feed in BOOKING_FEEDS
    }
    return FEED_STATES.from_events(events_by_feed, ["pnr", *carry])


def aggregate_latest_states(logs: Tables) -> DataFrame:
    """Return one state per booking reference, with each feed's latest event and first event time."""
    return fold(to_event_states(logs), ["pnr"], FEED_STATES.rules)


def to_feed_records(
    states_df: DataFrame,
    status_codes_df: DataFrame,
    default_currency: str = REPORTING_CURRENCY,
) -> DataFrame:
    """Return one row per state and feed, in the schema shared by both feeds."""
    return add_canonical_status(
        _align_feed_records(states_df, default_currency), status_codes_df
    )


def add_canonical_status(
    records_df: DataFrame, status_codes_df: DataFrame
) -> DataFrame:
    """Add `canonical_status` by mapping each record's raw status code."""
    return map_status_codes(records_df, status_codes_df, "raw_status", "source_feed")


def _align_feed_records(
    states_df: DataFrame, default_currency: str = REPORTING_CURRENCY
) -> DataFrame:
    records_df = FEED_STATES.unstack(
        states_df, "source_feed", first_seen="booking_made_at", copy_count="copy_count"
    )
    fallbacks = {
        "fare_amount": (col("fare_base") + col("fare_tax")).cast(MONEY),
        "origin": "route_origin",
        "destination": "route_destination",
        "leg_count": lit(1),
    }
    return coalesce_columns(clean_lcc(records_df, default_currency), fallbacks)


def feed_records_with_aggregate(
    logs: Tables, column: str, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Return all feed records, before status mapping, with the raw `column` aggregated over each record's events."""
    feed_exprs = {
        f"{column}_{feed}": when(FEED_STATES.has(feed), col(column))
        for feed in BOOKING_FEEDS
    }
    rules = {**FEED_STATES.rules, **dict.fromkeys(feed_exprs, agg_func)}
    records_df = _align_feed_records(
        fold(to_event_states(logs, [column]).withColumns(feed_exprs), ["pnr"], rules)
    )
    feed_values = [
        when(col("source_feed") == feed, col(f"{column}_{feed}"))
        for feed in BOOKING_FEEDS
    ]
    return records_df.withColumn(column, coalesce(*feed_values)).drop(*feed_exprs)


def feed_records_with_event_count(logs: Tables) -> DataFrame:
    """Return all feed records, before status mapping, with each record's number of raw events as `event_count`."""
    logs_with_count = {
        feed: logs[feed].withColumn("event_count", lit(1)) for feed in BOOKING_FEEDS
    }
    return feed_records_with_aggregate(logs_with_count, "event_count", F.sum)


def feed_copies(
    raw_df: DataFrame,
    feed: str,
    status_codes_df: DataFrame,
    default_currency: str = REPORTING_CURRENCY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the latest record per booking for a single feed, without reading the other feed."""
    time_col = FEED_STATES.time
    latest_df = latest_state(
        normalize_events(raw_df, feed, carry),
        ["pnr"],
        time_col,
        booking_made_at=F.min(time_col),
    )
    records_df = latest_df.withColumn("source_feed", lit(feed))
    if feed == LCC:
        records_df = clean_lcc(
            records_df, default_currency, route_ends=("origin", "destination")
        )
    return add_canonical_status(records_df, status_codes_df)


def clean_lcc(
    records_df: DataFrame,
    default_currency: str,
    route_ends: Sequence[str] = ("route_origin", "route_destination"),
) -> DataFrame:
    """Clean LCC records: split the route string, normalize mixed epoch units and fill missing currencies."""
    cleaned_df = split_column(records_df, "route", "-", route_ends)
    cleaned_df = cleaned_df.withColumn(
        "departure_utc_normalized", normalize_epoch(col("departure_utc_raw"))
    )
    return fill_nulls_with_flag(
        cleaned_df,
        "fare_currency",
        default_currency,
        "currency_was_defaulted",
        where=col("source_feed") == LCC,
    )


def flag_dedup_survivors(records_df: DataFrame, airlines_df: DataFrame) -> DataFrame:
    """Add a `kept` flag marking the records retained by cross-feed deduplication."""
    return flag_preferred_source(
        records_df, airlines_df, "carrier", "source_feed", "copy_count", "kept"
    )


def get_deduplicated_keys(
    logs: Tables, airlines_df: DataFrame, min_copies: int = 1
) -> DataFrame:
    """Return the keys of the deduplicated bookings without reading fare or itinerary columns.

    Deduplication needs only the latest event's carrier, and both feeds order by time, status and carrier first.
    References that appear in fewer than `min_copies` feeds are excluded.
    """
    dedup_cols = ("pnr", FEED_STATES.time, "raw_status", "carrier")
    events_by_feed = {
        feed: normalize_events(logs[feed], feed).select(*dedup_cols)
        for feed in BOOKING_FEEDS
    }
    states_df = fold(
        FEED_STATES.from_events(events_by_feed, ["pnr"]), ["pnr"], FEED_STATES.rules
    )
    records_df = FEED_STATES.unstack(
        states_df, "source_feed", first_seen="booking_made_at", copy_count="copy_count"
    )
    return (
        flag_dedup_survivors(
            records_df.filter(col("copy_count") >= min_copies), airlines_df
        )
        .filter("kept")
        .select(*BOOKING_KEY)
    )


def add_departure_date(records_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Add the origin airport's time zone and the local departure date.

    GDS departures are already in local time. LCC departures are UTC timestamps and need converting.
    """
    date_from_utc = local_date("departure_utc_normalized", col("origin_timezone"))
    with_timezone_df = add_timezone(
        records_df, airports_df, "origin", "origin_timezone"
    )
    return with_timezone_df.withColumn(
        "departure_date_local",
        coalesce(col("departure_local_raw").cast("date"), date_from_utc),
    )


def add_pkr_fare(records_df: DataFrame, fx_rates_df: DataFrame) -> DataFrame:
    """Add the unrounded PKR fare using the FX rate for the UTC booking date, and flag missing rates."""
    rate = col("pkr_per_unit")
    with_rate_df = add_fx_rate(
        records_df,
        fx_rates_df,
        "fare_currency",
        utc_date("booking_made_at"),
        "pkr_per_unit",
    )
    return with_rate_df.withColumns(
        {"fare_amount_pkr": col("fare_amount") * rate, "fx_rate_missing": rate.isNull()}
    )


def enrich_feed_records(records_df: DataFrame, lookups: Tables) -> DataFrame:
    """Add the `kept` flag, departure date and PKR fare to all feed records, including duplicates."""
    with_departure_df = add_departure_date(
        flag_dedup_survivors(records_df, lookups["airlines"]), lookups["airports"]
    )
    return add_pkr_fare(with_departure_df, lookups["fx_rates"])


def to_bookings(states_df: DataFrame, lookups: Tables) -> DataFrame:
    """Convert aggregated states to deduplicated bookings with departure dates and PKR fares."""
    return enrich_feed_records(
        to_feed_records(states_df, lookups["status_codes"]), lookups
    ).filter("kept")
