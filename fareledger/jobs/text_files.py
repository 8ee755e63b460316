"""Load event logs and lookups from text files and build the marts directly from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareledger.operators.frames import union_all, union_feeds
from fareledger.plans.models import StoredModels
from fareledger.plans.staging import stage_gateway, stage_gds, stage_lcc
from fareledger.scratch import new_scratch_path
from fareledger.sources.exports import (
    is_rejected,
    validate_lines,
    load_export,
    load_exports,
    write_export_files,
)
from fareledger.sources.files import read_lookup_files, write_lookup_files
from fareledger.sources.lookups import require_unique_keys
from fareledger.sources.schemas import (
    EVENT_LOGS,
    GDS,
    LCC,
    LOOKUP_COLUMNS,
    LOOKUPS,
    PAYMENTS,
)
from fareledger.sources.store import TableStore
from fareledger.sources.tables import ParquetTables


def find_rejects(feed_lines: DataFrame) -> DataFrame:
    """Return the export lines that fail validation, with a `reason`. Headers and blank lines are ignored."""
    source = col("source_name")
    lines_df = feed_lines.filter((source != PAYMENTS) | (col("line_no") > 1))
    validated_df = union_all(
        validate_lines(lines_df.filter(source == name), name).drop("record")
        for name in EVENT_LOGS
    )
    return validated_df.filter(is_rejected()).withColumnRenamed("verdict", "reason")


def build_from_exports(export_dir: str, lookup_dir: str, store: TableStore) -> None:
    """Rebuild both marts and the `rejected_lines` table from the files in `<export_dir>/<log>` and CSV lookups."""
    lookups = read_lookup_files(store.spark, lookup_dir)
    require_unique_keys(lookups, LOOKUPS)
    logs, rejected_df = load_exports(store.spark, export_dir, EVENT_LOGS)
    revision = store.begin()
    StoredModels({**logs, **lookups}, write=revision.replace)
    revision.replace(rejected_df, "rejected_lines")
    revision.commit()


def read_gds_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the valid records from the GDS feed's JSON exports, in either schema version."""
    return stage_gds(_read_export_records(spark, data_dir, GDS))


def read_lcc_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the low-cost-carrier feed's JSON exports."""
    return stage_lcc(_read_export_records(spark, data_dir, LCC))


def read_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the payment gateway's CSV exports."""
    return stage_gateway(_read_export_records(spark, data_dir, PAYMENTS))


def read_reference_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the four lookups through CSV files and union them with a `lookup_name` column."""
    scratch_dir = new_scratch_path(spark, "lookups")
    write_lookup_files(spark, ParquetTables(spark, data_dir), scratch_dir)
    return union_feeds(read_lookup_files(spark, scratch_dir), "lookup_name").select(
        "lookup_name", *LOOKUP_COLUMNS
    )


def rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the rejected export lines, each with its location and reason."""
    rejected_df = find_rejects(ParquetTables(spark, data_dir)["feed_lines"])
    return TableStore(spark, output_dir).replace(rejected_df, "rejected_lines")


def build_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the export lines and lookups to text files, build both marts from them and return the bookings mart."""
    tables = ParquetTables(spark, data_dir)
    store = TableStore(spark, output_dir)
    scratch_dir = new_scratch_path(spark, "files")
    write_export_files(tables["feed_lines"], scratch_dir)
    write_lookup_files(spark, tables, scratch_dir)
    build_from_exports(scratch_dir, scratch_dir, store)
    return store.read("net_bookings_mart")


def _read_export_records(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "files")
    write_export_files(
        ParquetTables(spark, data_dir)["feed_lines"], scratch_dir, [source]
    )
    return load_export(spark, f"{scratch_dir}/{source}", source).records
