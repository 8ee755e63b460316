"""Skew-safe operators match their standard equivalents and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    day,
    expr,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fareledger.operators.changes import get_changed_rows, skew_safe_except_all
from fareledger.operators.components import connected_components
from fareledger.operators.freshness import count_missed_by_cursor
from fareledger.operators.joins import broadcast_if_small, salted_join
from fareledger.operators.ordered import OrderedGroups
from fareledger.operators.sketches import find_heavy_hitters
from tests.datasets import collect_sorted_rows, collect_sorted_values
from tests.rows import utc


@pytest.fixture
def as_on_a_cluster(configured):
    """Disable automatic broadcast joins and partition coalescing, which would hide skew in small test tables."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows: half with one hot key, a sixth with a null key, and the rest spread over many keys."""
    key = expr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 != 0 THEN string(id % 401) END"
    )
    return spark.range(3000, numPartitions=5).select(
        "id", key.alias("key"), (xxhash64("id") % 2).alias("value")
    )


def get_max_partition_size(df):
    return max(
        collect_sorted_values(
            df.withColumn("part", spark_partition_id()).groupBy("part").count(), "count"
        )
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("7", 2), ("7", 3), (None, 4), ("absent", 5)],
        "key string, payload int",
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], how)
    expected_df = skewed.join(lookup_df, "key", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(expected_df)
    assert get_max_partition_size(salted_df) < 600


@pytest.mark.usefixtures("as_on_a_cluster")
def test_salted_join_distributes_identical_rows_across_partitions(spark):
    duplicates = spark.range(3200, numPartitions=64).select((col("id") * 0).alias("id"))
    assert (
        get_max_partition_size(salted_join(duplicates, spark.range(5), ["id"], "inner"))
        < 800
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_ordered_groups_match_window_functions_and_balance_partitions(skewed):
    def add_window_columns(df):
        window = Window.partitionBy("key").orderBy("id")
        value = struct("id", "value")
        window_functions = {
            "position": row_number(),
            "previous": lag(value),
            "following": lead(value),
        }
        return df.withColumns(
            {name: function.over(window) for name, function in window_functions.items()}
        )

    columns = ["key", "id", "position", "previous.id", "following.id"]
    groups = OrderedGroups(skewed, ["key"], ["id"])
    first_pass = groups.with_neighbours(["id", "value"])
    assert collect_sorted_rows(first_pass, *columns) == collect_sorted_rows(
        add_window_columns(skewed), *columns
    )
    assert get_max_partition_size(first_pass.filter("position > 0")) < 1500

    # This filter leaves some of the hot key's slices empty.
    predicate = expr("value != previous.value AND id NOT BETWEEN 300 AND 2700")
    second_pass = groups.with_neighbours(["id"], first_pass.filter(predicate))
    assert collect_sorted_rows(second_pass, *columns) == collect_sorted_rows(
        add_window_columns(add_window_columns(skewed).filter(predicate)), *columns
    )


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(100, 140), 40)
    edges = [
        *[(node, node + 1) for node in range(40)],
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(299, leaf) for leaf in range(200, 299)],
        *[(rng.randrange(400, 460), rng.randrange(400, 460)) for _ in range(45)],
        (500, 500),
    ]
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        spark.createDataFrame([*edges, (1, None)], "a int, b int"), "a", "b"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )


def test_heavy_hitter_bounds_hold_when_cardinality_exceeds_sketch_size(spark):
    value = expr(
        "CASE WHEN id % 100 = 0 THEN 'at' WHEN id % 120 = 1 THEN 'below' ELSE string(id) END"
    )
    df = spark.range(300_000, numPartitions=7)
    [(heavy_hitter, occurrences, total_rows)] = collect_sorted_rows(
        find_heavy_hitters(df, when(col("id") < 200_000, value), 0.01)
    )
    assert (heavy_hitter, total_rows) == ("at", 200_000) and 2000 <= occurrences <= 2200


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("rows", "is_broadcast"), [(1000, True), (10**9, False)])
def test_only_small_tables_are_broadcast(spark, capsys, rows, is_broadcast):
    spark.range(10).join(broadcast_if_small(spark.range(rows)), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_change_detection_is_null_safe(spark):
    old_df = spark.createDataFrame(
        [(None, 1), ("gone", None), ("same", None)], "key string, value int"
    )
    new_df = spark.createDataFrame(
        [(None, None), ("new", None), ("same", None)], "key string, value int"
    )
    changes = collect_sorted_rows(
        get_changed_rows(old_df, new_df, ["key"]), "key", "change"
    )
    assert changes == [("gone", "delete"), ("new", "insert"), (None, "update")]


def test_skew_safe_except_all_matches_builtin_and_balances_partitions(skewed):
    left_df = skewed.select("key")
    right_df = skewed.filter("id % 5 = 0 OR key = '7'").select("key")
    result_df = skew_safe_except_all(
        left_df, right_df.union(right_df), copies_per_chunk=7
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        left_df.exceptAll(right_df.union(right_df))
    )
    assert get_max_partition_size(result_df) < 400


def test_cursor_is_exclusive_and_run_cutoff_is_inclusive(spark):
    arrivals = [
        ("2026-05-01 01:00", "2026-05-01 02:00"),
        ("2026-05-01 01:00", "2026-05-01 02:00:00.000001"),
        ("2026-05-01 01:00:00.000001", "2026-05-01 03:00"),
        (None, "2026-05-02 02:00"),
    ]
    rows = [
        ("log", utc(event_time), utc(arrival_time))
        for event_time, arrival_time in arrivals
    ]
    events = spark.createDataFrame(
        rows, "source string, at timestamp, arrival timestamp"
    )
    runs = count_missed_by_cursor(events, "source", "at", "arrival", run_hour=2)
    counts = collect_sorted_rows(
        runs, day("run_date"), "arrived_rows", "untimed_rows", "missed_rows"
    )
    assert counts == [(1, 1, 0, 0), (2, 3, 1, 1)]
