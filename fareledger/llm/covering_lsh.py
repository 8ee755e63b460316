"""Link 64-bit fingerprints within a Hamming radius using covering LSH, which has no false negatives.

See Pagh, "Locality-sensitive hashing without false negatives" (SODA 2016). Each bit position is assigned a vector
of r + 1 bits, and each non-zero vector v defines one mask: the positions whose vector has an odd dot product with
v. The vectors of any r positions span at most r dimensions, so some v is orthogonal to all of them. Its mask
excludes those positions, so two fingerprints that differ only there collide in its hash table.
"""

from __future__ import annotations

import random
from functools import partial
from itertools import count, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    explode,
    isnotnull,
    isnull,
    lit,
)

from fareledger.llm.frames import Columns, nested_literal, hash_bucket, map_groups
from fareledger.operators.frames import union_all
from fareledger.operators.joins import salted_join
from fareledger.scratch import materialize

BITS = 64
BUCKET_LIMIT = 4096

_ENTRIES_PER_GROUP = 50_000
_BUCKET_KEY = ["mask", "visible"]


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return a covering family of 2 ** (radius + 1) - 1 signed masks.

    Every mask includes `fixed_bits`, and any `radius` other bits are all excluded by at least one mask.
    """
    free_bits = [bit for bit in range(BITS) if not fixed_bits >> bit & 1]
    random.Random(fixed_bits).shuffle(free_bits)
    # Assign the unit vectors first so that every mask gains a bit as long as more than `radius` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    masks = [
        sum(
            1 << bit
            for bit, u in zip(free_bits, cycle(vectors))
            if (u & v).bit_count() % 2
        )
        for v in vectors
    ]
    return [fixed_bits | mask - (mask >> BITS - 1 << BITS) for mask in masks]


def find_spanning_edges(
    fingerprints_df: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges (`value`, `other`) between the distinct `value`s.

    The edges give the same connected components as all pairs within `radius` would, but only a spanning forest of
    each bucket is emitted. A bucket with more than `bucket_limit` values is split by another covering family over
    the bits that its mask excludes, so no pair is missed. Each split halves the excluded bits, and a bucket with k
    excluded bits holds at most 2 ** k values, so splitting terminates within a few iterations.
    """
    max_bucket_size = max(bucket_limit, 2**radius)
    n_tables = 2 ** (radius + 1) - 1
    edge_dfs, masks, pending_df = (
        [],
        [0],
        fingerprints_df.withColumn("mask", lit(0).cast("long")),
    )
    while masks:
        families = nested_literal(
            [covering_masks(radius, mask) for mask in masks], "array<array<long>>"
        )
        family = element_at(
            families,
            array_position(nested_literal(masks, "array<long>"), col("mask")).cast(
                "int"
            ),
        )
        entries_df = pending_df.select("value", explode(family).alias("mask"))
        entries_df = entries_df.withColumn(
            "visible", col("value").bitwiseAND(col("mask"))
        )
        group_id = hash_bucket(
            n_tables * pending_df.count(), _ENTRIES_PER_GROUP, *_BUCKET_KEY
        )

        oversized_df = materialize(
            entries_df.groupBy(_BUCKET_KEY)
            .count()
            .filter(col("count") > max_bucket_size),
            "crowded-buckets",
        )
        masks = sorted(
            row.mask for row in oversized_df.select("mask").distinct().collect()
        )
        if masks:
            joined_df = materialize(
                salted_join(entries_df, oversized_df, _BUCKET_KEY, "left"),
                "bucket-entries",
            )
            entries_df = joined_df.filter(isnull("count"))
            pending_df = joined_df.filter(isnotnull("count"))
        grouped_df = entries_df.select("value", "mask", group_id.alias("group"))
        edge_dfs.append(
            map_groups(
                grouped_df,
                "group",
                partial(_build_spanning_forest, radius=radius),
                "value long, other long",
            )
        )
    return union_all(edge_dfs)


def _build_spanning_forest(buckets: pa.Table, radius: int) -> Columns:
    """Compare all pairs in each bucket, by increasing row offset, and link each value to its component's root."""
    values = buckets["value"].to_numpy()
    masks = buckets["mask"].to_numpy()
    order = np.lexsort((values & masks, masks))
    values, masks = values[order], masks[order]
    is_bucket_end = np.append(
        (np.diff(masks) != 0) | (np.diff(values & masks) != 0), True
    )
    unique_values, nodes = np.unique(values, return_inverse=True)
    roots = np.arange(len(unique_values))
    active_rows = np.arange(len(values))
    for offset in count(1):
        active_rows = active_rows[~is_bucket_end[active_rows + offset - 1]]
        if not len(active_rows):
            break
        matches = active_rows[
            np.bitwise_count(
                (values[active_rows] ^ values[active_rows + offset]).view(np.uint64)
            )
            <= radius
        ]
        _union_components(roots, nodes[matches], nodes[matches + offset])
    has_parent = roots != np.arange(len(roots))
    return {
        "value": unique_values[has_parent],
        "other": unique_values[roots[has_parent]],
    }


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
