"""Feed profiling and impact analysis of the cleansing rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from fareledger.functions.dates import is_millisecond_epoch, utc_date, utc_week
from fareledger.operators.enrich import add_fx_rate
from fareledger.operators.frames import create_literal_df
from fareledger.plans.bookings import (
    add_canonical_status,
    feed_records_with_event_count,
    enrich_feed_records,
    has_status,
    is_unmapped,
)
from fareledger.plans.models import Models
from fareledger.plans.net_bookings import MEASURES, aggregate_net_metrics
from fareledger.plans.settlement import has_capture, is_billed, has_payment_status
from fareledger.plans.vocabulary import CANCELLED, CAPTURED, CONFIRMED, PENDING
from fareledger.quality.suite import defaulted_bookings
from fareledger.sources.schemas import BOOKING_FEEDS, GDS, LCC

_WELL_FORMED_ROUTE = r"\A[A-Z]{3}-[A-Z]{3}\z"

# Maps each comparison flag to the columns that must match between a booking reference's GDS and LCC records.
_COMPARISON_COLUMNS = {
    "same_status": ("canonical_status",),
    "same_flight": ("flight_no", "origin", "destination"),
    "same_pax": ("pax_count",),
    "same_fare": ("fare_amount", "fare_currency"),
}


def profile_feeds(copies: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row of metrics per feed across pipeline layers, given enriched feed records with event counts."""
    is_retained = col("kept")
    count_exprs = {
        "events": F.sum("event_count"),
        "bookings": count("*"),
        "millisecond_bookings": count_if(
            is_millisecond_epoch(col("departure_utc_raw"))
        ),
        "defaulted_bookings": count_if("currency_was_defaulted"),
        "dropped_copies": count_if(~is_retained),
        **{
            status.lower(): count_if(is_retained & has_status(status))
            for status in (CONFIRMED, CANCELLED, PENDING)
        },
        "unmapped": count_if(is_retained & is_unmapped()),
        "missing_rate": count_if(is_retained & col("fx_rate_missing")),
        "unpaid": count_if(is_retained & is_billed() & ~has_capture()),
    }
    booking_time = when(is_retained, col("booking_made_at"))
    profile_df = (
        copies.join(ledger, "pnr", "left")
        .groupBy("source_feed")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.min(booking_time).alias("first_made_at"),
            F.max(booking_time).alias("last_made_at"),
        )
    )
    feeds_df = create_literal_df(
        copies.sparkSession, [(feed,) for feed in BOOKING_FEEDS], "source_feed string"
    )
    return feeds_df.join(profile_df, "source_feed", "left").fillna(0, list(count_exprs))


def compare_feed_records(flagged_records_df: DataFrame) -> DataFrame:
    """For each booking reference in both feeds, report which records deduplication retains and which fields match."""
    record_struct = struct(
        "carrier",
        "kept",
        *[
            struct(*columns).alias(name)
            for name, columns in _COMPARISON_COLUMNS.items()
        ],
    )

    def get_feed_record(feed: str) -> Column:
        return F.max(when(col("source_feed") == feed, record_struct))

    duplicates_df = flagged_records_df.filter(
        col("pnr").isNotNull() & (col("copy_count") > 1)
    )
    gds, lcc = col("gds"), col("lcc")
    retained_feed = (
        when(gds.kept & lcc.kept, "both")
        .when(gds.kept, "gds")
        .when(lcc.kept, "lcc")
        .otherwise("neither")
    )
    return (
        duplicates_df.groupBy("pnr")
        .agg(get_feed_record(GDS).alias("gds"), get_feed_record(LCC).alias("lcc"))
        .select(
            "pnr",
            gds.carrier.alias("gds_carrier"),
            lcc.carrier.alias("lcc_carrier"),
            retained_feed.alias("kept"),
            *[
                gds[name].eqNullSafe(lcc[name]).alias(name)
                for name in _COMPARISON_COLUMNS
            ],
        )
    )


def compare_dedup_policies(priced_copies: DataFrame) -> DataFrame:
    """Compute net metrics per airline under three cross-feed deduplication policies."""
    policy_filters = {
        "home_feed": col("kept"),
        "prefer_gds": (col("source_feed") == GDS) | (col("copy_count") == 1),
        "keep_both": lit(True),
    }
    totals_df = aggregate_net_metrics(
        priced_copies.withColumns(policy_filters), ["airline_code", *policy_filters]
    )
    matching_policies = array_compact(
        array(*[when(col(policy), policy) for policy in policy_filters])
    )
    by_policy = totals_df.withColumn("policy", explode(matching_policies)).groupBy(
        "policy", "airline_code"
    )
    return by_policy.agg(*[F.sum(measure).alias(measure) for measure in MEASURES])


def reprice_in_paid_currency(
    bookings: DataFrame, payments: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Recalculate each booking's PKR fare, assuming it was denominated in the currency of its first capture."""
    first_capture = F.min(struct(isnull("event_at_utc"), "event_at_utc", "currency"))
    captures_df = payments.filter(
        has_payment_status(CAPTURED) & col("currency").isNotNull()
    )
    paid_currency_df = captures_df.groupBy(col("booking_ref").alias("pnr")).agg(
        first_capture["currency"].alias("paid_currency")
    )
    joined_df = bookings.join(paid_currency_df, "pnr", "left")
    with_rates_df = add_fx_rate(
        joined_df, fx_rates, "paid_currency", utc_date("booking_made_at"), "rate"
    )
    repriced_fare = col("fare_amount") * col("rate")
    return with_rates_df.select(
        "pnr",
        "carrier",
        "fare_amount",
        "fare_amount_pkr",
        "paid_currency",
        repriced_fare.alias("repriced_pkr"),
        (repriced_fare - col("fare_amount_pkr")).alias("understated_pkr"),
    )


def count_defects_by_client(lcc_events_df: DataFrame) -> DataFrame:
    """Count each type of defect in staged LCC events per source client and week."""
    is_valid_route = col("route").rlike(_WELL_FORMED_ROUTE).eqNullSafe(True)
    return lcc_events_df.groupBy("src", utc_week("created_ts").alias("week_start")).agg(
        count("*").alias("events"),
        count_if(is_millisecond_epoch(col("departure_utc_raw"))).alias(
            "millisecond_events"
        ),
        count_if(isnull("currency")).alias("null_currency_events"),
        count_if(~is_valid_route).alias("bad_route_events"),
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's events, bookings, corrections, dropped duplicates, statuses, unpaid bookings and date range."""
    models = Models.open(spark, data_dir)
    tables = models.tables
    return profile_feeds(
        enrich_feed_records(
            add_canonical_status(
                feed_records_with_event_count(tables), tables["status_codes"]
            ),
            tables,
        ),
        models.ledger,
    )


def cross_feed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the records of every booking reference found in both feeds, including those dropped by deduplication."""
    return compare_feed_records(Models.open(spark, data_dir).judged_copies)


def dedup_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare net metrics per airline when preferring the home feed, preferring GDS, or keeping both records."""
    return compare_dedup_policies(Models.open(spark, data_dir).priced_copies)


def defaulted_currency_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fare error from defaulting to PKR for each confirmed booking with a missing currency."""
    models = Models.open(spark, data_dir)
    defaulted_df = defaulted_bookings(models.bookings_fx_converted)
    return reprice_in_paid_currency(
        defaulted_df, models.stage_payments, models.tables["fx_rates"]
    )


def lcc_defects_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly counts of millisecond epochs, null currencies and malformed routes per client version."""
    return count_defects_by_client(Models.open(spark, data_dir).stage_lcc_bookings)
