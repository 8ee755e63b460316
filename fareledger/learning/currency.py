"""Impute missing currencies for low-cost-carrier (LCC) bookings.

The prediction is the most frequent currency in the most specific group of similar bookings with enough support.
The amount's order of magnitude and the departure country are the strongest predictors.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log10,
    posexplode,
    struct,
    when,
)

from fareledger.learning.additive import level_of
from fareledger.learning.features import log_band, per_passenger
from fareledger.learning.scores import record_quality
from fareledger.operators.joins import join_lookup
from fareledger.parallel import run_in_parallel
from fareledger.plans.bookings import add_pkr_fare, feed_copies
from fareledger.plans.models import Models
from fareledger.plans.net_bookings import aggregate_net_metrics, diff_marts
from fareledger.plans.vocabulary import REPORTING_CURRENCY
from fareledger.scratch import materialize
from fareledger.sources.schemas import LCC
from fareledger.sources.store import TableStore
from fareledger.sources.tables import ParquetTables, Tables

TRAINING_CUTOFF = datetime(2026, 1, 15, tzinfo=timezone.utc)

# Grouping keys in fallback order, from the most specific down to the source feed alone.
CONTEXTS = (
    ("origin", "destination", "carrier", "src", "amount_band"),
    ("origin", "destination", "amount_band"),
    ("country_code", "amount_band"),
    ("country_code", "magnitude"),
    ("amount_band",),
    ("country_code",),
    ("source_feed",),
)

# Minimum support: a context is used only if its most frequent currency has at least this many bookings.
MIN_VOTES = 3


def fit_currency_model(training_df: DataFrame) -> list[DataFrame]:
    """Materialize one table per context with each `level`'s most frequent currency, `votes` and `confidence`.

    Only the finest contexts grow with the data. Separate tables keep the coarse ones small enough to broadcast.
    """
    levels_df = training_df.select(
        posexplode(array(*map(level_of, CONTEXTS))).alias("context", "level"),
        "fare_currency",
    )
    votes_df = levels_df.groupBy("context", "level", "fare_currency").agg(
        count("*").alias("votes")
    )
    confidence = (F.max("votes") + 1) / (F.sum("votes") + 2)
    top_currency = F.max(struct("votes", "fare_currency")).withField(
        "confidence", confidence
    )
    model_df = materialize(
        votes_df.groupBy("context", "level").agg(top_currency.alias("choice")),
        "currency-model",
    )

    def materialize_context(context_index: int) -> DataFrame:
        return materialize(
            model_df.filter(col("context") == context_index).drop("context"),
            "currency-context",
        )

    return list(
        run_in_parallel(
            training_df.sparkSession, range(len(CONTEXTS)), materialize_context
        ).values()
    )


def predict_currencies(bookings: DataFrame, model: Sequence[DataFrame]) -> DataFrame:
    """Add `predicted_currency` and `confidence` from the most specific context with enough votes."""
    candidate_cols = [f"_choice_{i}" for i in range(len(CONTEXTS))]
    for name, context, lookup_df in zip(candidate_cols, CONTEXTS, model):
        bookings = join_lookup(
            bookings, lookup_df, {"level": level_of(context)}, **{name: "choice"}
        )
    prediction = coalesce(
        *[
            when(col(f"{name}.votes") >= MIN_VOTES, col(name))
            for name in candidate_cols
        ],
        candidate_cols[-1],
    )
    return bookings.withColumns(
        {
            "predicted_currency": coalesce(
                prediction["fare_currency"], lit(REPORTING_CURRENCY)
            ),
            "confidence": coalesce(prediction["confidence"], lit(0.0)),
        }
    ).drop(*candidate_cols)


def infer_currencies(tables: Tables, cutoff: datetime = TRAINING_CUTOFF) -> DataFrame:
    """Train on bookings made before `cutoff` that have a stated currency, and predict for all the others."""
    latest_df = feed_copies(tables[LCC], LCC, tables["status_codes"], carry=["src"])
    latest_df = latest_df.dropna(subset=["pnr", "booking_made_at"])
    fare = per_passenger("fare_amount")
    features_df = join_lookup(
        latest_df,
        tables["airports"],
        {"iata_code": "origin"},
        country_code="country_code",
    ).withColumns(
        {
            "amount_band": log_band(fare, per_doubling=1),
            "magnitude": F.round(log10(fare)),
        }
    )
    is_missing = col("currency_was_defaulted")
    role = (
        when(is_missing, "missing")
        .when(col("booking_made_at") >= cutoff, "holdout")
        .otherwise("training")
    )
    feature_cols = sorted({column for context in CONTEXTS for column in context})
    bookings_df = materialize(
        features_df.select("pnr", role.alias("role"), "fare_currency", *feature_cols),
        "bookings",
    )

    model = fit_currency_model(bookings_df.filter(col("role") == "training"))
    stated_currency = when(col("role") == "holdout", col("fare_currency")).alias(
        "stated_currency"
    )
    predictions_df = predict_currencies(
        bookings_df.filter(col("role") != "training"), model
    )
    return predictions_df.select(
        "pnr", "role", stated_currency, "predicted_currency", "confidence"
    )


def holdout_errors(predictions_df: DataFrame) -> Row:
    """Count the holdout `bookings` and the misclassifications by the `model` and an always-PKR `baseline`."""
    stated_currency = col("stated_currency")
    return predictions_df.agg(
        count(stated_currency).alias("bookings"),
        count_if(stated_currency != col("predicted_currency")).alias("model"),
        count_if(stated_currency != REPORTING_CURRENCY).alias("baseline"),
    ).first()


def infer_missing_currency(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the currency for LCC bookings that lack one and for the holdout set."""
    predictions_df = infer_currencies(ParquetTables(spark, data_dir), cutoff)
    record_quality(
        TableStore(spark, output_dir),
        "currency",
        "wrong currencies",
        *holdout_errors(predictions_df),
    )
    return predictions_df


def restate_with_inferred_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows that would change if predicted currencies replaced the PKR default."""
    models = Models.open(spark, data_dir)
    missing_df = infer_currencies(models.tables).filter(col("role") == "missing")
    predictions_df = missing_df.select("pnr", "predicted_currency")
    imputed_currency = when(col("currency_was_defaulted"), col("predicted_currency"))
    bookings_df = models.bookings_local_departure.join(predictions_df, "pnr", "left")
    imputed_df = bookings_df.withColumn(
        "fare_currency", coalesce(imputed_currency, "fare_currency")
    )
    return diff_marts(
        models.net_bookings_mart,
        aggregate_net_metrics(add_pkr_fare(imputed_df, models.tables["fx_rates"])),
    )
