"""Estimate expected fares to quantify revenue that is missing or based on a defaulted currency."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log, percentile_approx, when

from fareledger.functions.dates import utc_date
from fareledger.learning.additive import AdditiveModel, linear_link
from fareledger.learning.features import ROUTE, lead_band, per_passenger
from fareledger.learning.scores import record_quality
from fareledger.plans.bookings import BOOKING_KEY, has_status
from fareledger.plans.models import Models
from fareledger.plans.vocabulary import CONFIRMED
from fareledger.scratch import materialize
from fareledger.sources.store import TableStore

TRAINING_CUTOFF = datetime(2026, 1, 15, tzinfo=timezone.utc)

# Fit the route first, as the strongest predictor, and again last to remove effects it absorbed from the other terms.
TERMS = (ROUTE, ("source_feed", "leg_count"), ("lead_band",), ("carrier",), ROUTE)
PRIOR_ROWS = 0.5


def estimate_fares(
    bookings: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on trusted fares booked before `cutoff`, and return confirmed bookings with `role` and `expected_pkr`.

    A fare is trusted if it is positive and its currency was stated. The per-passenger fare model is multiplicative.
    """
    is_trusted = (col("fare_amount_pkr") > 0) & ~col("currency_was_defaulted")
    is_before_cutoff = col("booking_made_at") < cutoff
    features_df = materialize(
        bookings.filter(has_status(CONFIRMED) & (col("pax_count") > 0))
        .dropna(subset=["pnr", "booking_made_at"])
        .select(
            *BOOKING_KEY,
            *ROUTE,
            "carrier",
            "leg_count",
            "pax_count",
            "fare_amount_pkr",
            when(is_trusted & is_before_cutoff, "training")
            .when(is_trusted, "holdout")
            .otherwise("suspect")
            .alias("role"),
            lead_band(
                "departure_date_local", utc_date("booking_made_at"), per_doubling=2
            ).alias("lead_band"),
        ),
        "bookings",
    )
    training_df = features_df.filter(col("role") == "training")
    model = AdditiveModel.fit(
        training_df,
        log(per_passenger("fare_amount_pkr")),
        TERMS,
        linear_link(PRIOR_ROWS),
    )
    return model.predict(features_df, "log_fare").withColumn(
        "expected_pkr", exp("log_fare") * col("pax_count")
    )


def holdout_errors(estimates_df: DataFrame) -> Row:
    """Return the holdout `bookings` count and median absolute log error of the `model` and a median-fare `baseline`."""
    training_df, holdout_df = (
        estimates_df.filter(col("role") == role) for role in ("training", "holdout")
    )
    median_fare = training_df.agg(
        percentile_approx(per_passenger("fare_amount_pkr"), 0.5)
    ).scalar()

    def median_log_error(prediction: Column) -> Column:
        return percentile_approx(F.abs(log(prediction / col("fare_amount_pkr"))), 0.5)

    errors_df = holdout_df.withColumn("usual_pkr", median_fare * col("pax_count")).agg(
        count("*").alias("bookings"),
        median_log_error(col("expected_pkr")).alias("model"),
        median_log_error(col("usual_pkr")).alias("baseline"),
    )
    return errors_df.first()


def expected_fare_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return expected PKR fares for bookings with a missing or suspect fare and for the holdout set."""
    estimates_df = estimate_fares(
        Models.open(spark, data_dir).bookings_fx_converted, cutoff
    )
    record_quality(
        TableStore(spark, output_dir),
        "fare",
        "median log error",
        *holdout_errors(estimates_df),
    )
    return estimates_df.filter(col("role") != "training").select(
        *BOOKING_KEY, "role", "fare_amount_pkr", "expected_pkr"
    )
