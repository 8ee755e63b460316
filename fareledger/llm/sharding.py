"""Partition similar documents into size-balanced shards, using the leaves of a k-d tree over their metadata.

All nodes at the same level are split together. Weighted medians are found by radix selection: each pass sums row
sizes per sort key digit using map-side aggregation, then narrows the search to one digit. Building the tree
therefore shuffles no input rows and collects only a few values per node.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    isnull,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from fareledger.llm.frames import (
    AliasedFrame,
    with_columns_computed_once,
    nested_literal,
)
from fareledger.operators.ordered import OrderedGroups
from fareledger.scratch import materialized

TOLERANCE = 0.005

# Sort keys are hex strings with three characters per radix digit. The first digit is the row's coordinate.
_DIGIT_WIDTH = 3
_NUM_CELLS = 16**_DIGIT_WIDTH
_HASH_LENGTH = 3 * _DIGIT_WIDTH
_TIE_BREAKERS = ("group", "id", "ordinal")
_POSITION_LENGTH = _DIGIT_WIDTH + len(_TIE_BREAKERS) * _HASH_LENGTH
_HIGH_SENTINEL = "~"


def assign_shards(
    df: DataFrame,
    size: Column | str,
    dimensions: Sequence[Column | str],
    target_bytes: int | None = None,
    shards: int | None = None,
    id_column: str = "doc_id",
    group: Column | str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add zero-based `shard` and `slot` (position in the shard by id). Pass either `target_bytes` or `shards`.

    Numeric `dimensions` are min-max scaled, and other types are hashed into the same range. Each node is split
    along its widest dimension (the first on a tie) at the median weighted by `size`. For an odd number of leaves,
    the split point is shifted proportionally. The split error is at most `tolerance` times the shard size, or
    half the size of the largest row.

    Coordinate ties are broken by hashes of `group`, id and row ordinal, so skewed values and duplicate rows are
    split like any other data. A group with equal coordinates stays in one shard unless that would exceed the
    error bound.

    Null and non-finite coordinates are treated as the minimum, and null or negative sizes as zero. Null ids sort
    first. Some shards stay empty if there are too few rows, and empty input gives empty output. Existing `shard`
    and `slot` columns are overwritten. All input columns are materialized, so pass only those needed downstream.
    """
    if (target_bytes is None) == (shards is None):
        raise ValueError("Give either target_bytes or shards.")
    axes = {f"axis_{i}": dimension for i, dimension in enumerate(dimensions)}
    group_hash = xxhash64(id_column if group is None else group)
    aliased = AliasedFrame(
        df,
        weight=greatest(size, lit(0)).cast("long"),
        id=id_column,
        group=group_hash,
        **axes,
    )
    numbered = aliased.rows.withColumn("ordinal", monotonically_increasing_id())
    tie_key = concat(
        *[
            substring(lpad(F.hex(xxhash64(c)), 16, "0"), 1, _HASH_LENGTH)
            for c in _TIE_BREAKERS
        ]
    )

    with materialized(numbered.withColumn("tie", tie_key), "points") as materialized_df:
        points, total_size, max_size = _with_cells(materialized_df, list(axes))
        shards = shards or max(1, math.ceil(total_size / target_bytes))
        # A node's id is the index of its first leaf, which is also the current `shard` of its rows.
        tree, leaves = [], {0: shards}
        while leaves := {node: count for node, count in leaves.items() if count > 1}:
            splits = _find_splits(
                _assign_tree_nodes(points, tree),
                leaves,
                tolerance * total_size / shards,
                max_size / 2,
            )
            tree.append(_index_by_node(splits))
            leaves = {
                **{node: leaves[node] // 2 for node in splits},
                **{
                    split["right"]: leaves[node] - leaves[node] // 2
                    for node, split in splits.items()
                },
            }
        sharded_df = _assign_tree_nodes(points, tree).drop(
            *axes, "cells", "tie", "group", "weight"
        )
        ordered = OrderedGroups(sharded_df, ["shard"], ["id", "ordinal"])
    result_df = ordered.with_neighbours(["ordinal"]).withColumn(
        "slot", (col("position") - 1).cast("long")
    )
    return aliased.restore(result_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot. Large shards are written by multiple tasks."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_cells(points: DataFrame, axes: Sequence[str]) -> tuple[DataFrame, int, int]:
    """Return the points with quantized coordinates as `cells`, along with their total and maximum weight."""
    numeric_axes = [
        axis for axis in axes if isinstance(points.schema[axis].dataType, NumericType)
    ]
    values = {axis: col(axis).cast("double") for axis in numeric_axes}
    finite = {
        axis: when(F.abs(value) < math.inf, value) for axis, value in values.items()
    }
    ranges = [
        array(F.min(value), F.max(value)).alias(axis) for axis, value in finite.items()
    ]
    stats = points.agg(
        F.sum("weight").alias("total"), F.max("weight").alias("largest"), *ranges
    ).first()

    def quantize(axis: str) -> Column:
        if axis not in finite:
            return when(isnull(axis), 0).otherwise(
                pmod(xxhash64(axis), lit(_NUM_CELLS))
            )
        low, high = stats[axis]
        scaled = (
            lit(0)
            if low == high
            else floor((finite[axis] - low) / (high - low) * (_NUM_CELLS - 1))
        )
        return coalesce(scaled, lit(0))

    return (
        with_columns_computed_once(points, cells=array(*map(quantize, axes))),
        stats.total or 0,
        stats.largest or 0,
    )


def _assign_tree_nodes(points: DataFrame, tree: list[list[dict | None]]) -> DataFrame:
    """Traverse the tree level by level and add the node that each point reaches as `shard`."""

    def descend(node: Column, level: Column) -> Column:
        split = get(level, node)
        return when(
            _sort_key(split["axis"]) >= split["boundary"], split["right"]
        ).otherwise(node)

    levels = nested_literal(
        tree, "array<array<struct<axis int, boundary string, right int>>>"
    )
    return with_columns_computed_once(points, shard=aggregate(levels, lit(0), descend))


def _find_splits(
    points: DataFrame, leaves: Mapping[int, int], tol: float, group_tol: float
) -> dict[int, dict]:
    """Return the widest `axis`, split `boundary` and `right` child for each given node with nonzero weight."""
    extents = (
        points.select("shard", "weight", posexplode("cells").alias("axis", "cell"))
        .groupBy("shard", "axis")
        .agg(
            F.sum("weight").alias("weight"),
            (F.max("cell") - F.min("cell")).alias("width"),
        )
    )
    searches = {
        node.shard: {
            "axis": node.axis,
            "prefix": "",
            "wanted": node.weight * (n_leaves // 2) // n_leaves,
        }
        for node in sorted(extents.collect(), key=lambda node: (node.width, -node.axis))
        if node.weight and (n_leaves := leaves.get(node.shard))
    }
    splits = {}
    while searches:
        for bucket in _median_digits(points, searches):
            search = searches.pop(bucket.shard)
            prefix = search["prefix"] + bucket.digit
            remaining_weight = search["wanted"] - bucket.before
            error = min(remaining_weight, bucket.weight - remaining_weight)
            if (
                error <= tol
                or bucket.is_one_group
                and error <= group_tol
                or len(prefix) == _POSITION_LENGTH
            ):
                boundary = (
                    prefix if error == remaining_weight else prefix + _HIGH_SENTINEL
                )
                right_child = bucket.shard + leaves[bucket.shard] // 2
                splits[bucket.shard] = {
                    "axis": search["axis"],
                    "boundary": boundary,
                    "right": right_child,
                }
            else:
                searches[bucket.shard] = {
                    **search,
                    "prefix": prefix,
                    "wanted": remaining_weight,
                }
    return splits


def _median_digits(points: DataFrame, searches: Mapping[int, dict]) -> list[Row]:
    """For each search, find the digit after `prefix` at which the cumulative weight exceeds the `wanted` target.

    The window runs over one row per digit, so each node has at most _NUM_CELLS rows regardless of its point count.
    """
    search = get(
        nested_literal(
            _index_by_node(searches),
            "array<struct<axis int, prefix string, wanted long>>",
        ),
        col("shard"),
    )
    sort_key = _sort_key(search["axis"])
    histogram = (
        points.filter(sort_key.startswith(search["prefix"]))
        .groupBy(
            "shard",
            substring(sort_key, length(search["prefix"]) + 1, _DIGIT_WIDTH).alias(
                "digit"
            ),
        )
        .agg(
            F.sum("weight").alias("weight"),
            (F.min("group") == F.max("group")).alias("is_one_group"),
        )
    )
    cumulative = histogram.withColumn(
        "until", F.sum("weight").over(Window.partitionBy("shard").orderBy("digit"))
    )
    cumulative = cumulative.withColumn("before", col("until") - col("weight"))
    return cumulative.filter(
        (col("before") <= search["wanted"]) & (search["wanted"] < col("until"))
    ).collect()


def _sort_key(axis: Column) -> Column:
    return concat(lpad(F.hex(get("cells", axis)), _DIGIT_WIDTH, "0"), "tie")


def _index_by_node(entries: Mapping[int, dict]) -> list[dict | None]:
    return [entries.get(node) for node in range(max(entries, default=0) + 1)]
