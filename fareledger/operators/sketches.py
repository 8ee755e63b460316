"""Bounded-size sketches that are built independently per task and keep their error bounds when merged."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

# 2 ** 15 HyperLogLog registers take at most 32 KB and give a standard error of 0.6%.
HLL_PRECISION = 15

# A frequent-items sketch overcounts by at most 3.5 * rows / counters.
COUNTERS_PER_HITTER = 18

# Number of intermediate merge groups, so that no single task has to merge all the per-task sketches.
MERGE_GROUPS = 512


def find_heavy_hitters(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return each `value` that occurs in at least `min_share` of the non-null rows. Only sketches are shuffled.

    `total_rows` is exact. `occurrences` never undercounts and overcounts by at most a tenth of the threshold, so
    values just below the threshold may also be returned.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = lit(COUNTERS_PER_HITTER * top_k)
    sketch = call_function("approx_top_k_accumulate", "value", num_counters)
    merged_sketch = call_function("approx_top_k_combine", "sketch", num_counters)
    frequent_items = call_function("approx_top_k_estimate", merged_sketch, lit(top_k))
    summary_df = (
        df.filter(value.isNotNull())
        .select(
            value.alias("value"), (spark_partition_id() % MERGE_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant: without a grouping key, an empty task would try to merge zero sketches and fail.
        .groupBy(lit("all"))
        .agg(frequent_items.alias("frequent"), F.sum("rows").alias("total_rows"))
    )
    counts_df = summary_df.select(
        inline("frequent").alias("value", "occurrences"), "total_rows"
    )
    return counts_df.filter(col("occurrences") / col("total_rows") >= min_share)


def build_distinct_sketches(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return the non-null count (`events`) and a HyperLogLog `sketch` of `column` for each group."""
    # Hash the values first so that empty strings, which the sketch would otherwise skip, are counted.
    sketch = hll_sketch_agg(xxhash64(column), HLL_PRECISION)
    non_null_df = df.filter(col(column).isNotNull())
    return non_null_df.groupBy(*by).agg(
        count("*").alias("events"), sketch.alias("sketch")
    )


def cube_sketches(sketches_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cube `events` and the distinct count `estimate` over `by`. Null marks a rolled-up dimension."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches_df.cube(*by).agg(
        F.sum("events").alias("events"), estimate.alias("estimate")
    )
