"""Join helpers that handle data skew with broadcasting and key salting."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from fareledger.operators.sketches import find_heavy_hitters
from fareledger.session import shuffle_partitions

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024

# Minimum fraction of a table's rows that a key must have to be treated as hot.
MIN_HOT_KEY_SHARE = 0.001

# Salts are hash-partitioned, so an even distribution needs many more salts than partitions.
SALTS_PER_PARTITION = 32


def is_broadcastable(df: DataFrame, limit_bytes: int | None = None) -> bool:
    """Return whether the DataFrame's size, estimated from file statistics, is within the broadcast limit."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= (BROADCAST_LIMIT_BYTES if limit_bytes is None else limit_bytes)


def broadcast_if_small(df: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame passes `is_broadcastable`.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return broadcast(df) if is_broadcastable(df, limit_bytes) else df


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column | str], **wanted: str
) -> DataFrame:
    """Left join columns from a lookup table with one row per key. Unmatched rows get nulls.

    `on` maps each lookup key column to the matching column or expression in `rows`. `wanted` maps each output
    column name to a lookup column. A small lookup table is broadcast; otherwise, the hot keys in `rows` are
    salted.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    key_cols = [col(name).alias(alias) for name, alias in key_aliases.items()]
    projected_df = lookup_df.select(
        *key_cols, *[col(name).alias(alias) for alias, name in wanted.items()]
    )
    key_exprs = {
        key_aliases[name]: col(value) if isinstance(value, str) else value
        for name, value in on.items()
    }
    if is_broadcastable(projected_df):
        join_conditions = [expr == col(key) for key, expr in key_exprs.items()]
        return rows.join(broadcast(projected_df), join_conditions, "left").drop(
            *key_exprs
        )
    keyed_df = rows.withColumns(
        {
            key: expr.cast(projected_df.schema[key].dataType)
            for key, expr in key_exprs.items()
        }
    )
    return salted_join(
        keyed_df, projected_df, list(key_exprs), "left", spread_by=()
    ).drop(*key_exprs)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    skew_of: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join skewed `rows` to a large `right_df` with few rows per key. Supports inner, left, semi and anti joins.

    Eagerly scans the join keys of `rows` once to detect hot keys. Each hot key gets a number of salts proportional
    to its frequency. Its rows are distributed across those salts, and only the matching right-side rows are
    replicated. The salt is a hash of the row and its partition ID, so even identical rows are distributed and a
    retried task assigns the same salts, which a random salt would not guarantee.

    If `rows` is expensive to compute, pass a cheaper DataFrame with the same hot keys as `skew_of`. If it is wide,
    use `spread_by` to limit the hashed columns so that Spark can prune the rest.
    """
    key_hash = xxhash64(*keys)
    salt_counts = (
        {}
        if rows.isStreaming
        else _compute_hot_key_salts(rows if skew_of is None else skew_of, key_hash)
    )
    if not salt_counts:
        return rows.join(right_df, list(keys), how)
    cases = " ".join(
        f"WHEN {hash_value} THEN {count}" for hash_value, count in salt_counts.items()
    )
    num_salts = F.expr(
        f"if(_key_hash IN ({', '.join(map(str, salt_counts))}), CASE _key_hash {cases} END, 1L)"
    )
    row_hash = xxhash64(
        spark_partition_id(), *(rows.columns if spread_by is None else spread_by)
    )
    salted_df = rows.withColumn("_key_hash", key_hash).withColumn(
        "_salt", pmod(row_hash, num_salts)
    )
    replicated_df = right_df.withColumn("_key_hash", key_hash).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_key_hash")
        .join(replicated_df.drop("_key_hash"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, foreign_key: str, parent_key: str
) -> DataFrame:
    """Return child rows whose foreign key is null or has no matching parent. Duplicates are preserved."""
    parent_keys_df = parent_df.select(col(parent_key).alias(foreign_key))
    return salted_join(
        child_df, parent_keys_df, [foreign_key], "left_anti", spread_by=()
    ).select(*child_df.columns)


def _compute_hot_key_salts(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the salt count for each key hash that would dominate a shuffle partition. The result size is bounded."""
    num_partitions = shuffle_partitions(df.sparkSession)
    hot_keys = find_heavy_hitters(
        df, key_hash, max(0.5 / num_partitions, MIN_HOT_KEY_SHARE)
    ).collect()
    total_salts = SALTS_PER_PARTITION * num_partitions
    return {
        row.value: math.ceil(total_salts * row.occurrences / row.total_rows)
        for row in hot_keys
    }
