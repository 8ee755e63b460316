"""Change detection between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from fareledger.session import shuffle_partitions

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def classify_change(old: Column, new: Column) -> Column:
    """Return INSERT, UPDATE or DELETE for two row structs, or null if equal. A null struct means a missing row."""
    return (
        when(old.eqNullSafe(new), None)
        .when(old.isNull(), INSERT)
        .when(new.isNull(), DELETE)
        .otherwise(UPDATE)
    )


def merge_action(change: Column) -> Column:
    """Map a change type to its upsert action: 'inserted', 'updated' or 'unchanged'. Deletes count as unchanged."""
    return (
        when(change == INSERT, "inserted")
        .when(change == UPDATE, "updated")
        .otherwise("unchanged")
    )


def compare_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in either snapshot, with the `old` and `new` structs and their `change` type.

    Key and value comparisons are null-safe. Only the columns of `new_df` are compared.
    """
    value_columns = [name for name in new_df.columns if name not in keys]

    def pack_structs(df: DataFrame, version: str) -> DataFrame:
        return df.select(
            struct(*keys).alias("key"), struct(*value_columns).alias(version)
        )

    joined_df = pack_structs(old_df, "old").join(
        pack_structs(new_df, "new"), "key", "full"
    )
    return joined_df.select(
        "key.*", "old", "new", classify_change(col("old"), col("new")).alias("change")
    )


def get_changed_rows(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserted, updated and deleted rows from `compare_snapshots`."""
    return compare_snapshots(old_df, new_df, keys).filter(col("change").isNotNull())


def skew_safe_except_all(
    df: DataFrame, other_df: DataFrame, copies_per_chunk: int = 100_000
) -> DataFrame:
    """Return the multiset difference of `df` and `other_df`.

    Equivalent to `exceptAll`, but the remaining copies of a heavily duplicated row are generated across many tasks.
    """
    signed_df = df.withColumn("_copies", lit(1)).unionByName(
        other_df.withColumn("_copies", lit(-1))
    )
    copy_count = col("_copies")
    chunk_offset = col("_made")
    chunks = (
        signed_df.groupBy(*df.columns)
        .agg(F.sum(copy_count).alias("_copies"))
        .filter(copy_count > 0)
        .withColumn(
            "_made", explode(sequence(lit(0), copy_count - 1, lit(copies_per_chunk)))
        )
    )
    copy_numbers = sequence(
        lit(1), least(copy_count - chunk_offset, lit(copies_per_chunk))
    )
    repartitioned_df = chunks.repartition(
        shuffle_partitions(df.sparkSession), xxhash64(*chunks.columns)
    )
    return repartitioned_df.withColumn("_copy", explode(copy_numbers)).select(
        *df.columns
    )
