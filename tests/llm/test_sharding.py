import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from fareledger.llm.queries import shard_assignments
from fareledger.llm.sharding import assign_shards, write_shards
from tests.datasets import collect_sorted_rows
from tests.llm.corpus import records, table, with_clashing_columns

POINTS_SCHEMA = "doc_id long, size long, x double, y double, source string"


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in records(sharded_df, "shard", "slot"):
        shards[row["shard"]].append(row)
    assert all(
        [row["slot"] for row in rows] == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_shards_have_disjoint_bounding_boxes_and_approximate_target_size(spark):
    rng = random.Random(3)
    rows = [
        (i, rng.randint(1, 19), rng.randrange(1000), rng.randrange(1000) ** 2)
        for i in range(3000)
    ]
    total_bytes = sum(row[1] for row in rows)
    shards = group_by_shard(
        assign_shards(
            table(spark, rows, POINTS_SCHEMA), "size", ["x", "y"], target_bytes=4500
        )
    )
    assert list(shards) == list(range(math.ceil(total_bytes / 4500))) and sum(
        map(len, shards.values())
    ) == len(rows)
    assert all(
        abs(sum(row["size"] for row in shard) - total_bytes / len(shards)) < 60
        for shard in shards.values()
    )

    def precedes_on_any_axis(left, right):
        return any(
            max(row[axis] for row in left) <= min(row[axis] for row in right)
            for axis in "xy"
        )

    assert all(
        precedes_on_any_axis(left, right)
        for left, right in combinations(shards.values(), 2)
    )


def test_splits_widest_dimension_at_weighted_median(spark):
    rows = [
        (0, 2, 0, 0),
        (1, 1, 1, 9),
        (2, 1, 2, 8),
        (3, 1, 3, 4),
        (4, 1, 4, 5),
        (5, 2, 9, 4),
    ]
    sharded_df = assign_shards(
        table(spark, rows, POINTS_SCHEMA), "size", ["x", "y"], shards=4
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "shard") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
        (5, 3),
    ]


def test_balances_hot_key_and_duplicate_rows_across_shards(spark, tmp_path):
    rows = [(7, 10, 1, 1, "hot")] * 400 + [(i, 10, 1, 1, "hot") for i in range(400)]
    rows += [
        (None, 10, x, None, None) for x in (None, math.nan, math.inf, -1)
    ] * 100 + [(1, None), (2, -4)]
    points_df = with_clashing_columns(
        table(spark, rows, POINTS_SCHEMA), "shard", "weight", "position", "cells"
    )
    sharded_df = assign_shards(points_df, "size", ["source", "x", "y"], shards=6)
    assert all(
        190 <= len(shard) <= 210 for shard in group_by_shard(sharded_df).values()
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        written_df, "shard", "slot", "doc_id"
    ) == collect_sorted_rows(sharded_df, "shard", "slot", "doc_id")


def test_colocates_each_small_group_in_one_shard(spark):
    rows = [(i, 1, 0, 0, f"group {i // 4}") for i in range(400)] + [
        (400, 9, 0, 0, "large row")
    ]
    sharded_df = assign_shards(
        table(spark, rows, POINTS_SCHEMA), "size", ["x"], shards=5, group="source"
    )
    assert (
        len(set(collect_sorted_rows(sharded_df, "source", "shard"))) == 101
        and len(group_by_shard(sharded_df)) == 5
    )


def test_assigns_each_edge_case_row_exactly_once(spark, odd_dir, odd_rows):
    sharded_df = shard_assignments(spark, odd_dir)
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in odd_rows["documents"]
    ]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_docs
    ]
    assert Counter(collect_sorted_rows(sharded_df.drop("shard", "slot"))) == Counter(
        expected
    )
    assert group_by_shard(sharded_df).keys() <= set(range(40))


def test_empty_input(spark, no_rows_dir):
    assert shard_assignments(spark, no_rows_dir).isEmpty()
