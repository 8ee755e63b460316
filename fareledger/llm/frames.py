"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    from_json,
    inline_outer,
    lit,
    pmod,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareledger.llm.batches import SLICE_BYTES, iter_slices
from fareledger.session import shuffle_partitions

# Maps each result column name to values that can be converted to an Arrow array.
Columns = dict[str, Any]


class AliasedFrame:
    """Wraps a DataFrame, giving its columns numbered aliases to avoid name collisions with an operator's columns.

    `rows` holds the aliased columns plus the `inputs`, each named after its keyword.
    """

    def __init__(self, df: DataFrame, **inputs: Column | str):
        self._names = {f"carried_{idx}": name for idx, name in enumerate(df.columns)}
        self.rows = df.select("*", *inputs.values()).toDF(*self._names, *inputs)

    def name_of(self, column: str) -> str:
        """Return the alias of an original column in `rows`."""
        return next(
            alias
            for alias, name in self._names.items()
            if name.lower() == column.lower()
        )

    def drop(self, column: str) -> None:
        """Drop an original column from `rows` and from the restored output."""
        alias = self.name_of(column)
        self.rows = self.rows.drop(alias)
        del self._names[alias]

    def restore(self, df: DataFrame, *result_columns: str) -> DataFrame:
        """Select the original columns without their aliases, then `result_columns`, which replace any of the same name."""
        replaced_names = {name.lower() for name in result_columns}
        original_columns = [
            col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in replaced_names
        ]
        return df.select(*original_columns, *result_columns)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, using a generator so that the optimizer doesn't recompute them at each use."""
    return df.select("*", inline_outer(array(struct)))


def with_columns_computed_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns so that later filters and lambda functions can reference them without recomputation."""
    return with_struct_fields(
        df, F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return transform(array(value), body)[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call, whereas `lit` would make one call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def hash_bucket(total_size: int, bucket_size: int, *keys: Column | str) -> Column:
    """Hash `keys` to a bucket id, using enough buckets to split `total_size` into about `bucket_size` each."""
    return pmod(xxhash64(*keys), lit(max(1, math.ceil(total_size / bucket_size)))).cast(
        "int"
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of columns."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run `applyInArrow`, grouped by a `hash_bucket` column, with a function that returns a dict of columns.

    Groups are assigned to partitions round-robin. They are small but expensive to process, so Spark must not
    coalesce the partitions by size.
    """
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    partitioned_df = df.repartitionById(shuffle_partitions(df.sparkSession), key)
    return partitioned_df.groupBy(key).applyInArrow(process_group, schema)


def map_text_batches(
    df: DataFrame,
    text_column: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of `text_column` and add the columns it returns. No other column leaves the JVM."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts[row_slice]), arrow_schema)
            for row_slice in iter_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(arrow_schema)
        ).combine_chunks()

    return with_struct_fields(df, arrow_udf(process_batch, schema)(text_column))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    """Make this package importable on Python workers when run from a checkout, and convert the DDL schema to Arrow."""
    environment = spark.sparkContext.environment
    repo_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if repo_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, repo_root])
    return to_arrow_schema(StructType.fromDDL(schema))
