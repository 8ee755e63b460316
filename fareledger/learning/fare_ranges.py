"""Compute each route's normal fare range by iterative outlier removal (sigma clipping).

One pass isn't enough, because a fare that is 100x too high inflates the standard deviation and masks smaller outliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
)

from fareledger.learning.features import ROUTE, per_passenger
from fareledger.operators.frames import union_all
from fareledger.operators.joins import join_lookup
from fareledger.plans.bookings import has_status
from fareledger.plans.models import Models
from fareledger.plans.vocabulary import CONFIRMED
from fareledger.scratch import materialize

OUTLIER_DEVIATIONS = 3

# Tolerance that stops floating-point error from flagging a route's identical fares as outliers.
OUTLIER_SLACK = 0.000001

_RANGE_COLUMNS = ("bookings", "lower", "upper")


def normal_fare_ranges(bookings: DataFrame) -> DataFrame:
    """Return each route's outlier count and inlier range of per-passenger fares, for confirmed bookings.

    A route's inliers always form an interval of log fares, so each pass only tightens the route's bounds and never
    rewrites the fares. A route converges, and skips later passes, once its minimum and maximum are within bounds.
    """
    confirmed_df = bookings.filter(has_status(CONFIRMED)).select(
        *ROUTE, per_passenger("fare_amount_pkr").alias("fare")
    )
    fares_df = materialize(confirmed_df.dropna().filter(col("fare") > 0), "fares")

    remaining_df = fares_df.withColumn("bookings", lit(None).cast("bigint"))
    converged_dfs = []
    while True:
        stats_df = materialize(
            _compute_route_stats(remaining_df, earlier_passes=len(converged_dfs)),
            "routes",
        )
        converged_dfs.append(stats_df.filter(~col("has_outliers")))
        bounds_df = stats_df.filter("has_outliers").select(*ROUTE, *_RANGE_COLUMNS)
        if bounds_df.isEmpty():
            return union_all(converged_dfs).drop("lower", "upper", "has_outliers")
        is_inlier = log("fare").between(col("lower"), col("upper"))
        remaining_df = join_lookup(
            fares_df,
            bounds_df,
            dict(zip(ROUTE, ROUTE)),
            **dict(zip(_RANGE_COLUMNS, _RANGE_COLUMNS)),
        ).filter(is_inlier)


def fare_outlier_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's normal range of per-passenger fares and the number of bookings outside it."""
    return normal_fare_ranges(Models.open(spark, data_dir).bookings_fx_converted)


def _compute_route_stats(remaining_df: DataFrame, earlier_passes: int) -> DataFrame:
    """Compute route statistics for one pass. After the first, `bookings` holds the route's original booking count."""
    log_fare = log("fare")
    mean = avg(log_fare)
    margin = stddev_pop(log_fare) * OUTLIER_DEVIATIONS + OUTLIER_SLACK
    # Clamp the bounds to the remaining fares so that removed outliers stay excluded.
    lower = greatest(mean - margin, F.min(log_fare))
    upper = least(mean + margin, F.max(log_fare))
    n_bookings = coalesce(F.max("bookings"), count("*"))
    return remaining_df.groupBy(*ROUTE).agg(
        n_bookings.alias("bookings"),
        (n_bookings - count("*")).alias("outliers"),
        lit(earlier_passes).alias("rounds"),
        F.min("fare").alias("low_pkr"),
        exp(mean).alias("typical_pkr"),
        F.max("fare").alias("high_pkr"),
        lower.alias("lower"),
        upper.alias("upper"),
        ((lower > F.min(log_fare)) | (upper < F.max(log_fare))).alias("has_outliers"),
    )
