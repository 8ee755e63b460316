"""Helpers to union DataFrames and to create small ones without starting Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    # Spark analyses the whole plan at every union, so a balanced tree is much faster than a linear chain.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def union_feeds(feeds: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union feeds with `union_all`, adding each feed's name as a leading `source_column`."""
    return union_all(
        df.select(lit(name).alias(source_column), "*") for name, df in feeds.items()
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, such as names that a report must list even when they have no data."""
    structs = array(*[struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows])
    return spark.range(1, numPartitions=1).select(inline(structs))
