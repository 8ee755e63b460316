"""Entry points that build each warehouse model from a SparkSession and a directory of Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareledger.plans.models import Models
from fareledger.plans.net_bookings import sort_mart
from fareledger.plans.settlement import format_ledger
from fareledger.plans.staging import explode_itinerary_legs
from fareledger.sources.schemas import GDS
from fareledger.sources.store import TableStore
from fareledger.sources.tables import ParquetTables, register_view


def net_bookings_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the mart of net bookings, passengers and PKR revenue by airline and departure date."""
    mart_df = sort_mart(Models.open(spark, data_dir).net_bookings_mart)
    return TableStore(spark, output_dir).replace(mart_df, "net_bookings_mart")


def payment_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the report comparing each confirmed booking's billed fare with its settlement, in PKR."""
    report_df = Models.open(spark, data_dir).payment_reconciliation
    return TableStore(spark, output_dir).replace(report_df, "payment_reconciliation")


def orphaned_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gateway events with no matching booking and register them as the SQL view `orphaned_payments`."""
    return register_view(
        Models.open(spark, data_dir).orphaned_payments, "orphaned_payments"
    )


def stage_gds_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GDS events from both schema versions as flat, typed rows."""
    return Models.open(spark, data_dir).stage_gds_bookings


def stage_lcc_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-cost carrier (LCC) events, typed but not cleaned."""
    return Models.open(spark, data_dir).stage_lcc_bookings


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gateway events with warehouse column names."""
    return Models.open(spark, data_dir).stage_payments


def gds_itinerary_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight legs of every GDS event in travel order."""
    return explode_itinerary_legs(ParquetTables(spark, data_dir)[GDS])


def gds_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each GDS booking's latest state and original booking time."""
    return Models.open(spark, data_dir).gds_latest_state


def lcc_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each LCC booking's latest state, with its epoch unit, currency and route normalized."""
    return Models.open(spark, data_dir).lcc_latest_state


def booking_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both feeds' latest states in a common schema. A reference present in both feeds has two rows."""
    return Models.open(spark, data_dir).booking_copies


def bookings_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings of every status, dropping duplicates that are not from the carrier's preferred feed."""
    return Models.open(spark, data_dir).bookings_deduped


def bookings_local_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated bookings with their departure date in the origin airport's time zone."""
    return Models.open(spark, data_dir).bookings_local_departure


def bookings_fx_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings with their local departure date and their fare in PKR at the booking date's FX rate."""
    return Models.open(spark, data_dir).bookings_fx_converted


def payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total gateway captures and refunds per booking reference."""
    return format_ledger(Models.open(spark, data_dir).ledger)
