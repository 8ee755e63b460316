"""Access to input tables by name, and helpers for the columns common to all event logs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fareledger.functions.dates import from_epoch_seconds
from fareledger.operators.frames import union_feeds
from fareledger.sources.schemas import (
    EVENT_LOGS,
    GDS,
    LCC,
    PAYMENTS,
    REFERENCE_DATA,
    SCHEMAS,
)

# Functions that take `Tables` accept a plain dict of batch or streaming DataFrames from any source.
Tables = Mapping[str, DataFrame]

REFERENCE_COLUMN = {GDS: "pnr", LCC: "booking_reference", PAYMENTS: "booking_ref"}
TIME_COLUMN = {
    GDS: "record_created_utc",
    LCC: "created_ts",
    PAYMENTS: "event_ts_utc",
    REFERENCE_DATA: "changed_at",
}


def event_time(source: str) -> Column:
    """Return the event timestamp expression for raw rows from `source`."""
    time_col = col(TIME_COLUMN[source])
    return from_epoch_seconds(time_col) if source == LCC else time_col


def event_index(logs: Tables, sources: Sequence[str] = EVENT_LOGS) -> DataFrame:
    """Union the raw event logs into rows of `source_name`, `booking_ref`, `event_at` and `received_at`."""

    def select_index_columns(source: str) -> DataFrame:
        booking_ref = col(REFERENCE_COLUMN[source]).alias("booking_ref")
        return logs[source].select(
            booking_ref, event_time(source).alias("event_at"), "received_at"
        )

    return union_feeds(
        {source: select_index_columns(source) for source in sources}, "source_name"
    )


class ParquetTables(Mapping[str, DataFrame]):
    """Mapping that lazily loads each table from `<folder>/<name>.parquet` with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the temporary view `name` and return it."""
    df.createOrReplaceTempView(name)
    return df
