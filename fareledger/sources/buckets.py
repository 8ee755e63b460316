"""Bucketed Parquet folders that support key lookups without shuffling the stored rows.

Spark only reads bucketing metadata from its catalog, so each folder is temporarily registered as a uniquely named
external table while it is written or a read is planned.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, pmod, unix_micros
from pyspark.sql.types import StructType, TimestampType

from fareledger.session import shuffle_partitions

# Up to this many keys are also pushed down to the scan, which enables bucket pruning and page skipping.
MAX_PUSHDOWN_KEYS = 500

_KEY = "_bucket_key"


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` buckets, hashed and sorted by one column. Null is treated as a regular key value."""

    column: str
    count: int

    @classmethod
    def for_cluster(cls, spark: SparkSession, column: str) -> BucketSpec:
        """Create a spec with one bucket per parallel read task."""
        return cls(
            column,
            min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark)),
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write bucketed Parquet. Rebalancing gives a small bucket one file and splits a skewed one across several."""
        keyed = df.withColumn(_KEY, self._key(df))
        rebalanced = keyed.withColumn(
            "_bucket", pmod(F.hash(_KEY), lit(self.count))
        ).hint("rebalance", "_bucket")
        with _temporary_table_name(df.sparkSession) as name:
            rebalanced.drop("_bucket").write.bucketBy(self.count, _KEY).sortBy(
                _KEY
            ).saveAsTable(name, "parquet", path=path)

    def read(self, path: str, schema: StructType, scope: DataFrame) -> DataFrame:
        """Read the rows under a path or glob pattern whose key is in `scope`. Only `scope` may be shuffled."""
        keys = scope.select(self._key(scope).alias(_KEY))
        pushdown_keys = [row[_KEY] for row in keys.take(MAX_PUSHDOWN_KEYS + 1)]
        key_filter = (
            col(_KEY).isin(sorted(set(pushdown_keys)))
            if len(pushdown_keys) <= MAX_PUSHDOWN_KEYS
            else lit(True)
        )
        return (
            self._open(scope.sparkSession, path, schema)
            .filter(key_filter)
            .join(keys, _KEY, "left_semi")
            .drop(_KEY)
        )

    def _key(self, df: DataFrame) -> Column:
        is_timestamp = isinstance(df.schema[self.column].dataType, TimestampType)
        value = unix_micros(self.column) if is_timestamp else col(self.column)
        return coalesce(concat(lit("="), value.cast("string")), lit(""))

    def _open(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        columns_ddl = f"{schema.toNullable().toDDL()}, {_KEY} STRING"
        bucket_clause = (
            f"CLUSTERED BY ({_KEY}) SORTED BY ({_KEY}) INTO {self.count} BUCKETS"
        )
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table keeps its files."""
    name = f"fareledger_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
