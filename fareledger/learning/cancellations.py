"""Predict a booking's cancellation probability using only features from its first event."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lower,
    struct,
    trim,
    when,
)

from fareledger.functions.dates import normalize_epoch, utc_date
from fareledger.learning.additive import AdditiveModel, logistic_link
from fareledger.learning.features import lead_band, log_band
from fareledger.learning.scores import record_quality
from fareledger.plans.bookings import (
    BOOKING_KEY,
    add_canonical_status,
    feed_records_with_aggregate,
    has_status,
    flag_dedup_survivors,
)
from fareledger.plans.staging import first_leg_field
from fareledger.plans.vocabulary import CANCELLED, CONFIRMED
from fareledger.scratch import materialize
from fareledger.sources.schemas import BOOKING_FEEDS, GDS
from fareledger.sources.store import TableStore
from fareledger.sources.tables import ParquetTables, Tables, event_time

TRAINING_CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)

TERMS = (
    ("lead_band",),
    ("channel",),
    ("source_feed", "opening_status"),
    ("party_band",),
    ("opening_carrier",),
)
PRIOR_ROWS = 5

# Number of score thresholds used to approximate the ROC curve.
ROC_STEPS = 1_000


def score_cancellations(
    tables: Tables, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on confirmed and cancelled bookings made before `cutoff`, and score those made on or after it."""
    logs = {
        feed: tables[feed].withColumn("opening", _opening_features(feed))
        for feed in BOOKING_FEEDS
    }
    flagged_df = flag_dedup_survivors(
        add_canonical_status(
            feed_records_with_aggregate(logs, "opening", F.min), tables["status_codes"]
        ),
        tables["airlines"],
    )
    labeled_df = (
        flagged_df.filter(col("kept") & (has_status(CONFIRMED) | has_status(CANCELLED)))
        .dropna(subset=["pnr", "opening"])
        .select(
            *BOOKING_KEY,
            "carrier",
            has_status(CANCELLED).alias("cancelled"),
            "opening.*",
        )
    )
    bookings_df = materialize(labeled_df, "bookings")

    is_training = col("made_at") < cutoff
    model = AdditiveModel.fit(
        bookings_df.filter(is_training),
        col("cancelled"),
        TERMS,
        logistic_link(PRIOR_ROWS),
    )
    scored_df = model.predict(bookings_df.filter(~is_training), "cancel_probability")
    return scored_df.select(*BOOKING_KEY, "carrier", "cancelled", "cancel_probability")


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Compute ROC AUC with cancelled as the positive class. Return None unless both classes are present."""
    score_bin = floor(col("cancel_probability") * ROC_STEPS)
    bins_df = scored_df.groupBy(score_bin).agg(
        count_if("cancelled"), count_if(~col("cancelled"))
    )
    area = total_cancelled = cumulative_confirmed = 0
    for _, cancelled, confirmed in sorted(bins_df.collect()):
        area += cancelled * (cumulative_confirmed + confirmed / 2)
        total_cancelled += cancelled
        cumulative_confirmed += confirmed
    return (
        area / (total_cancelled * cumulative_confirmed)
        if total_cancelled and cumulative_confirmed
        else None
    )


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each holdout booking's cancellation probability and actual outcome."""
    scored_df = score_cancellations(ParquetTables(spark, data_dir), cutoff)
    store = TableStore(spark, output_dir)
    record_quality(
        store,
        "cancellation",
        "area under the ROC curve",
        scored_df.count(),
        area_under_roc(scored_df),
        0.5,
    )
    return scored_df


def _opening_features(feed: str) -> Column:
    """Build a feature struct from a raw event. The timestamp comes first so that `min` picks the earliest event."""
    if feed == GDS:
        status = "status"
        carrier = "carrier"
        channel = "channel"
        passengers = "pax_count"
        departure_date = coalesce(
            "departure_local", first_leg_field("departure_local")
        ).cast("date")
    else:
        status = "state"
        carrier = "airline_code"
        channel = "src"
        passengers = "passengers"
        departure_date = utc_date(normalize_epoch(col("departure_utc")))
    made_at = event_time(feed)
    features = struct(
        made_at.alias("made_at"),
        col(status).alias("opening_status"),
        col(carrier).alias("opening_carrier"),
        lower(trim(channel)).alias("channel"),
        lead_band(departure_date, utc_date(made_at), per_doubling=1).alias("lead_band"),
        log_band(col(passengers), per_doubling=1).alias("party_band"),
    )
    return when(made_at.isNotNull(), features)
