"""Data quality checks run on every build. Errors block publishing the marts; warnings are only reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat_ws, count_if, isnull

from fareledger.operators import checks
from fareledger.operators.checks import WARN, Check
from fareledger.operators.frames import union_feeds
from fareledger.plans.bookings import BOOKING_KEY, has_status
from fareledger.plans.models import Models, StoredModels
from fareledger.plans.net_bookings import MART, MEASURES, MART_GRAIN
from fareledger.plans.settlement import filter_settlement_variances
from fareledger.plans.vocabulary import CANCELLED, CONFIRMED, PENDING
from fareledger.sources.schemas import BOOKING_FEEDS, GDS, LCC, PAYMENTS
from fareledger.sources.tables import ParquetTables, register_view

REQUIRED_COLUMNS = {
    PAYMENTS: ("payment_id", "booking_ref"),
    GDS: ("pnr",),
    LCC: ("booking_reference",),
    "airports": ("iata_code",),
    "airlines": ("airline_code",),
    MART: (*MART_GRAIN, *MEASURES),
}
UNIQUE_COLUMNS = {
    PAYMENTS: "payment_id",
    "airports": "iata_code",
    "airlines": "airline_code",
}

_BOOKING_DETAILS = (
    *BOOKING_KEY,
    "carrier",
    "departure_date_local",
    "booking_made_at",
    "fare_amount",
)


def build_checks(models: Models) -> list[Check]:
    """Return all checks for a build. Pass `StoredModels` to avoid recomputing state from the logs for each check."""
    mart = models.net_bookings_mart
    bookings = models.bookings_fx_converted
    return [
        *build_null_checks(models),
        *[
            Check(
                f"unique:{table}.{column}",
                checks.find_duplicate_values(models.tables[table], column),
            )
            for table, column in UNIQUE_COLUMNS.items()
        ],
        Check("composite_unique", checks.composite_unique(mart, MART_GRAIN)),
        Check(
            "airline_relationship",
            find_unknown_airlines(mart, models.tables["airlines"]),
        ),
        Check("cross_feed_double_count", double_counted(bookings)),
        Check("cancelled_leak", find_status_leaks(mart, bookings, CANCELLED)),
        Check("pending_leak", find_status_leaks(mart, bookings, PENDING)),
        Check("fx_complete", find_bookings_without_fx_rate(bookings)),
        Check("defaulted_currency", defaulted_bookings(bookings), WARN),
        Check(
            "settlement_tolerance",
            filter_settlement_variances(models.payment_reconciliation),
            WARN,
        ),
    ]


def build_null_checks(models: Models) -> list[Check]:
    """Return a not-null check for each required column."""
    return [
        Check(
            f"not_null:{table}.{column}",
            _get_table(models, table),
            offend=isnull(column),
        )
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ]


def find_unknown_airlines(mart: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return mart rows whose airline is missing from the lookup table."""
    return checks.find_foreign_key_violations(
        mart, "airline_code", airlines, "airline_code"
    )


def double_counted(bookings: DataFrame) -> DataFrame:
    """Return booking references that remain in both feeds after deduplication."""
    return checks.find_multi_source_keys(bookings, "pnr", "source_feed", BOOKING_FEEDS)


def find_status_leaks(mart: DataFrame, bookings: DataFrame, status: str) -> DataFrame:
    """Return mart rows whose group has a booking with `status` and whose confirmed count differs from a recount.

    The recount deliberately shares no code with the mart, so that a shared bug can't mask a mismatch.
    """
    expected_df = (
        bookings.groupBy(col("carrier").alias("airline_code"), "departure_date_local")
        .agg(
            count_if(has_status(CONFIRMED)).alias("expected_net_confirmed_bookings"),
            bool_or(has_status(status)).alias("at_risk"),
        )
        .filter("at_risk")
    )
    actual_count = col("net_confirmed_bookings")
    expected_count = col("expected_net_confirmed_bookings")
    return (
        mart.join(expected_df, list(MART_GRAIN))
        .filter(actual_count != expected_count)
        .select(*MART_GRAIN, actual_count, expected_count)
    )


def find_bookings_without_fx_rate(bookings: DataFrame) -> DataFrame:
    """Return confirmed bookings without an exchange rate, whose revenue is missing from the mart."""
    return bookings.filter(has_status(CONFIRMED) & col("fx_rate_missing")).select(
        *_BOOKING_DETAILS, "fare_currency"
    )


def defaulted_bookings(bookings: DataFrame) -> DataFrame:
    """Return confirmed bookings whose revenue is based on a defaulted currency."""
    defaulted_df = bookings.filter(
        has_status(CONFIRMED) & col("currency_was_defaulted")
    )
    return defaulted_df.select(*_BOOKING_DETAILS, "fare_amount_pkr")


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every build check and return its failure count and result: PASS, WARN or ERROR."""
    models = StoredModels(ParquetTables(spark, data_dir), marts=[MART])
    return checks.build_summary_table(spark, checks.run_checks(build_checks(models)))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in required columns and register the failed rows as `not_null_<table>_<column>` views."""
    models = Models.open(spark, data_dir)
    for check in build_null_checks(models):
        register_view(check.violations, check.name.replace(":", "_").replace(".", "_"))
    null_counts = {
        table: checks.count_nulls(_get_table(models, table), columns)
        for table, columns in REQUIRED_COLUMNS.items()
    }
    qualified_column = concat_ws(".", "table", "column").alias("subject")
    return union_feeds(null_counts, "table").select(
        qualified_column, "total_rows", "null_rows"
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payment IDs, airport codes and airline codes."""
    tables = Models.open(spark, data_dir).tables
    duplicates_by_column = {
        f"{table}.{column}": checks.find_duplicate_values(
            tables[table], column
        ).withColumnRenamed(column, "key_value")
        for table, column in UNIQUE_COLUMNS.items()
    }
    return union_feeds(duplicates_by_column, "subject")


def check_airline_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mart rows with no match in the airlines lookup table."""
    models = Models.open(spark, data_dir)
    return find_unknown_airlines(models.net_bookings_mart, models.tables["airlines"])


def check_cross_feed_double_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booking references that would be double-counted across feeds."""
    return double_counted(Models.open(spark, data_dir).contested_keys)


def check_fx_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find confirmed bookings whose revenue is excluded because of a missing exchange rate."""
    return find_bookings_without_fx_rate(
        Models.open(spark, data_dir).bookings_fx_converted
    )


def check_defaulted_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find confirmed bookings whose missing currency was defaulted to PKR."""
    return defaulted_bookings(Models.open(spark, data_dir).bookings_fx_converted)


def check_settlement_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid bookings whose settlement differs from the fare by more than 1 PKR."""
    return filter_settlement_variances(
        Models.open(spark, data_dir).payment_reconciliation
    )


def _get_table(models: Models, table: str) -> DataFrame:
    return models.net_bookings_mart if table == MART else models.tables[table]
