"""Landing zone for raw Parquet data, partitioned as `<source>/created_date=YYYY-MM-DD`, and per-source cursors."""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from fareledger.functions.dates import utc_date
from fareledger.operators.frames import create_empty_df
from fareledger.scratch import new_scratch_path
from fareledger.sources.journal import Journal, list_names
from fareledger.sources.schemas import REFERENCE_DATA, SCHEMAS, SOURCE_TABLES
from fareledger.sources.store import TableStore
from fareledger.sources.tables import event_time

_DATE_PARTITION_PATTERN = re.compile(r"created_date=(\d{4}-\d{2}-\d{2})")

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_by_created_date(df: DataFrame, source: str) -> DataFrame:
    """Add `created_date`, the UTC event date, and rebalance on it for a partitioned write.

    Rebalancing writes a low-volume date as one file and splits a high-volume date across multiple tasks.
    """
    return df.withColumn("created_date", utc_date(event_time(source))).hint(
        "rebalance", "created_date"
    )


class LandingZone:
    """Raw data, lookup tables and ingestion cursors stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the landing zone at `root`, or create an empty one in the shared scratch directory."""
        self.spark = spark
        self.root = root or new_scratch_path(spark, "landing")
        self.lookups = TableStore(spark, f"{self.root}/lookups")

    def folder(self, source: str) -> str:
        return f"{self.root}/{'reference' if source == REFERENCE_DATA else source}"

    def land(self, df: DataFrame, source: str) -> None:
        """Append raw rows unchanged. Rows with a null event time go to the null partition."""
        writer = (
            partition_by_created_date(df, source)
            .write.mode("append")
            .partitionBy("created_date")
        )
        # Use a random attempt ID. By default, writes to the same path share a staging directory, so a successful
        # commit would also publish files left behind by a killed job.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        ).parquet(self.folder(source))

    def replace_days(
        self, df: DataFrame, source: str, days: Iterable[str | None]
    ) -> None:
        """Overwrite the partitions for `days` with `df`. A day of None selects the null partition.

        All new partitions are fully written before any is swapped in. The old ones are kept under `<root>/repairs`.
        """
        repair_dir = f"{self.root}/repairs/{source}-{secrets.token_hex(8)}"
        partition_by_created_date(df, source).write.partitionBy("created_date").parquet(
            f"{repair_dir}/new"
        )
        for partition in (f"created_date={day or _NULL_PARTITION}" for day in days):
            self._move_if_present(
                f"{self.folder(source)}/{partition}", f"{repair_dir}/old/{partition}"
            )
            self._move_if_present(
                f"{repair_dir}/new/{partition}", f"{self.folder(source)}/{partition}"
            )

    def read(
        self,
        source: str,
        first: date | None = None,
        last: date | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the landed rows and their `created_date`, using the declared schema unless `schema` is given.

        If `first` or `last` is set, only partitions in that inclusive date range are listed and read, and the
        null partition is excluded.
        """
        schema = StructType(
            [
                *(schema or SCHEMAS[SOURCE_TABLES[source]]),
                StructField("created_date", DateType()),
            ]
        )
        paths = self._paths(source, first, last)
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder(source))
            .parquet(*paths)
        )

    def landed_schema(self, source: str, first: date | None = None) -> StructType:
        """Return the actual schema of the partitions from `first` onward, merged from the Parquet footers."""
        return (
            self.spark.read.option("mergeSchema", True)
            .parquet(*self._paths(source, first or date.min, None))
            .schema
        )

    def cursor(self, source: str) -> int | None:
        """Return the source's latest ingested event time in epoch microseconds, or None if there is none yet."""
        return (self._cursors(source).last() or {}).get("last_processed_micros")

    def advance(self, source: str, cursor: int | None) -> None:
        if cursor != self.cursor(source):
            self._cursors(source).append(
                {"source_name": source, "last_processed_micros": cursor}
            )

    def _move_if_present(self, folder: str, destination: str) -> None:
        src_path, dst_path = map(
            self.spark._jvm.org.apache.hadoop.fs.Path, (folder, destination)
        )
        fs = src_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if fs.exists(src_path) and not (
            fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)
        ):
            raise OSError(f"{folder} could not be moved to {destination}.")

    def _cursors(self, source: str) -> Journal:
        return Journal(self.spark, f"{self.root}/cursors/{source}")

    def _paths(self, source: str, first: date | None, last: date | None) -> list[str]:
        names = list_names(self.spark, self.folder(source), "created_date=*")
        if first is None and last is None:
            return [self.folder(source)] if names else []
        partitions = {
            date.fromisoformat(match[1]): name
            for name in names
            if (match := _DATE_PARTITION_PATTERN.fullmatch(name))
        }
        in_range = [
            name
            for day, name in partitions.items()
            if (first or date.min) <= day <= (last or date.max)
        ]
        return [f"{self.folder(source)}/{name}" for name in in_range]
