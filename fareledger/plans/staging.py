"""Staging layer: one flat, typed row per raw event, with no filtering, trimming or cleansing.

Functions that accept `passthrough_columns` include those additional input columns in their output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    greatest,
    lit,
    posexplode_outer,
    struct,
    when,
)

from fareledger.functions.arrays import element_count, first_by, sort_by
from fareledger.operators.cleanse import (
    conform_columns,
    flatten_struct,
    coalesce_columns,
)
from fareledger.sources.schemas import EXPORT_SCHEMAS, FLIGHT_FIELDS, LCC, PAYMENTS
from fareledger.sources.tables import event_time

GDS_COLUMNS = (
    "pnr",
    "record_created_utc",
    "status",
    "carrier",
    "pax_count",
    "fare_base",
    "fare_tax",
    "fare_currency",
    "channel",
    "flight_no",
    "origin",
    "destination",
    "departure_local_raw",
    "leg_count",
)


def first_leg_field(field: str) -> Column:
    """Return the first non-null value of `field` in a raw GDS event's segments, ordered by `seq`."""
    return first_by("segments", "seq", field)


def stage_gds(raw_df: DataFrame, passthrough_columns: Sequence[str] = ()) -> DataFrame:
    """Normalize both GDS schema versions to one schema. Top-level values take precedence over the first segment's."""
    flat_df = coalesce_columns(
        flatten_struct(raw_df, "fare", "fare_"),
        {field: first_leg_field(field) for field in FLIGHT_FIELDS},
    )
    leg_count = greatest(element_count("segments"), lit(1))
    return conform_columns(
        flat_df,
        [*GDS_COLUMNS, *passthrough_columns],
        departure_local_raw="departure_local",
        leg_count=leg_count,
    )


def stage_lcc(raw_df: DataFrame, passthrough_columns: Sequence[str] = ()) -> DataFrame:
    """Convert low-cost carrier (LCC) events to staging types. The departure time keeps its original epoch unit."""
    events_df = conform_columns(
        raw_df,
        [*EXPORT_SCHEMAS[LCC].fieldNames(), *passthrough_columns],
        created_ts=event_time(LCC),
    )
    return events_df.withColumnRenamed("departure_utc", "departure_utc_raw")


def stage_gateway(
    raw_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Rename payment gateway event columns to their warehouse names."""
    events_df = raw_df.select(
        *EXPORT_SCHEMAS[PAYMENTS].fieldNames(), *passthrough_columns
    )
    return events_df.withColumnsRenamed(
        {"event_ts_utc": "event_at_utc", "status": "payment_status"}
    )


def explode_itinerary_legs(raw_df: DataFrame) -> DataFrame:
    """Explode raw GDS events into legs in travel order. Events without segments yield one leg from top-level fields."""
    flat_leg = array(struct(lit(None).cast("bigint").alias("seq"), *FLIGHT_FIELDS))
    sorted_segments = sort_by(
        "segments", ["seq", "departure_local", "flight_no", "origin", "destination"]
    )
    itineraries_df = raw_df.withColumn(
        "legs", when(element_count("segments") > 0, sorted_segments).otherwise(flat_leg)
    )
    legs_df = itineraries_df.select(
        "pnr",
        "record_created_utc",
        element_count("legs").alias("leg_count"),
        element_at("legs", -1)["destination"].alias("journey_destination"),
        posexplode_outer("legs").alias("position", "leg"),
    )
    return conform_columns(
        legs_df,
        [
            "pnr",
            "record_created_utc",
            "leg_no",
            "leg_count",
            *FLIGHT_FIELDS,
            "journey_destination",
        ],
        leg_no=col("position").cast("bigint") + 1,
        **{field: f"leg.{field}" for field in FLIGHT_FIELDS},
    )
