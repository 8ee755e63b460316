"""Enrich rows from lookup tables. All input rows are preserved, and join keys must match exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from fareledger.operators.joins import join_lookup


def map_status_codes(
    df: DataFrame, status_codes: DataFrame, code_column: str, feed: Column | str
) -> DataFrame:
    """Add `canonical_status` by looking up the feed and raw status code. Unknown codes map to null."""
    return join_lookup(
        df,
        status_codes,
        {"feed": feed, "raw_status": code_column},
        canonical_status="canonical_status",
    )


def add_timezone(
    df: DataFrame, airports: DataFrame, airport_column: str, output_column: str
) -> DataFrame:
    """Add the airport's IANA time zone as `output_column`."""
    return join_lookup(
        df, airports, {"iata_code": airport_column}, **{output_column: "timezone"}
    )


def add_fx_rate(
    df: DataFrame,
    rates: DataFrame,
    currency: Column | str,
    date: Column | str,
    alias: str,
) -> DataFrame:
    """Add the currency's PKR rate on `date` as the column `alias`. There is no fallback to another date's rate."""
    return join_lookup(
        df, rates, {"currency": currency, "rate_date": date}, **{alias: "pkr_per_unit"}
    )


def flag_preferred_source(
    df: DataFrame,
    airlines: DataFrame,
    carrier_column: str,
    feed_column: str,
    count_column: str,
    flag_column: str,
) -> DataFrame:
    """Add `flag_column`, which is false for duplicate records from a feed other than their carrier's preferred feed.

    Each record is evaluated independently using its own carrier, so all or none of a key's records may be flagged.
    """
    is_other_feed = coalesce(col("_home_feed") != col(feed_column), lit(False))
    joined_df = join_lookup(
        df, airlines, {"airline_code": carrier_column}, _home_feed="feed"
    )
    return joined_df.withColumn(
        flag_column, ~(is_other_feed & (col(count_column) > 1))
    ).drop("_home_feed")
