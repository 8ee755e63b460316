"""CSV and JSON file I/O. Reads use FAILFAST mode, so the first malformed record fails the job.

For exports that are expected to contain invalid lines, see `fareledger.sources.exports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareledger.parallel import run_in_parallel
from fareledger.sources.schemas import (
    BOOKING_FEEDS,
    EXPORT_SCHEMAS,
    LOOKUP_SCHEMAS,
    LOOKUPS,
    PAYMENTS,
)
from fareledger.sources.tables import Tables

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files whose headers must match the schema's columns in order. Without a schema, types are inferred.

    `multi_line` allows line breaks in quoted fields, at the cost of reading each file in a single task.
    """
    reader = spark.read.options(
        **_CSV_DIALECT, mode="FAILFAST", enforceSchema=False, multiLine=multi_line
    )
    return reader.option("timeZone", "UTC").csv(
        path, schema, inferSchema=schema is None
    )


def read_ndjson(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read newline-delimited JSON; missing keys become null. Without a schema, one is inferred across all records."""
    return spark.read.options(
        mode="FAILFAST", timeZone="UTC", prefersDecimal=True
    ).json(path, schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder. CSV doesn't distinguish empty strings from nulls."""
    df.write.options(**_CSV_DIALECT, timeZone="UTC").csv(path)


def read_log_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the event logs from `gds_bookings.json`, `lcc_bookings.json` and `payments.csv` in `folder`."""
    logs = {
        feed: read_ndjson(spark, f"{folder}/{feed}.json", EXPORT_SCHEMAS[feed])
        for feed in BOOKING_FEEDS
    }
    return {
        **logs,
        PAYMENTS: read_csv(spark, f"{folder}/{PAYMENTS}.csv", EXPORT_SCHEMAS[PAYMENTS]),
    }


def read_lookup_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four lookup tables from `<folder>/<name>.csv`."""
    return {
        name: read_csv(
            spark, f"{folder}/{name}.csv", LOOKUP_SCHEMAS[name], multi_line=True
        )
        for name in LOOKUPS
    }


def write_lookup_files(spark: SparkSession, lookups: Tables, folder: str) -> None:
    """Export the four lookup tables in the format that `read_lookup_files` expects."""
    run_in_parallel(
        spark, LOOKUPS, lambda name: write_csv(lookups[name], f"{folder}/{name}.csv")
    )
