"""The net bookings mart: confirmed bookings, passengers and PKR revenue by airline and local departure date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from fareledger.operators.changes import get_changed_rows
from fareledger.plans.bookings import has_status
from fareledger.plans.vocabulary import CONFIRMED

MART = "net_bookings_mart"
MART_GRAIN = ("airline_code", "departure_date_local")
MEASURES = ("net_confirmed_bookings", "net_pax", "net_revenue_pkr")


def filter_confirmed_bookings(bookings_df: DataFrame) -> DataFrame:
    """Return confirmed bookings with `carrier` renamed to `airline_code`. Excludes pending and unmapped statuses."""
    return bookings_df.filter(has_status(CONFIRMED)).withColumnRenamed(
        "carrier", "airline_code"
    )


def aggregate_net_metrics(
    bookings_df: DataFrame, by: Sequence[str] = MART_GRAIN
) -> DataFrame:
    """Aggregate the mart's measures. Bookings with no FX rate count toward bookings and passengers, not revenue."""
    return (
        filter_confirmed_bookings(bookings_df)
        .groupBy(*by)
        .agg(
            count("*").alias("net_confirmed_bookings"),
            F.sum("pax_count").alias("net_pax"),
            F.sum("fare_amount_pkr").alias("net_revenue_pkr"),
        )
    )


def sort_mart(mart_df: DataFrame) -> DataFrame:
    """Sort the mart by airline and departure date, nulls last."""
    return mart_df.orderBy(*map(asc_nulls_last, MART_GRAIN))


def diff_marts(old_mart_df: DataFrame, new_mart_df: DataFrame) -> DataFrame:
    """Return the rows that differ between two marts, with the `change` type and the old and new measures."""
    measure_cols = [
        col(f"{version}.{measure}").alias(f"{version}_{short_name}")
        for measure, short_name in zip(MEASURES, ("bookings", "pax", "revenue_pkr"))
        for version in ("old", "new")
    ]
    return get_changed_rows(old_mart_df, new_mart_df, MART_GRAIN).select(
        *MART_GRAIN, "change", *measure_cols
    )
