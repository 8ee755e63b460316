"""A sort-merge range join that matches keys to their prefixes, using only built-in expressions.

Keys with a given prefix form one interval in sort order, and any two such intervals are nested or disjoint. A sweep
over the sorted keys and interval endpoints can therefore track the open intervals on a stack. The key space is
range-partitioned into slices of roughly equal size that are swept independently. Each interval is replicated to every
slice it overlaps, and the stack depth bounds how many intervals can cross a boundary. Neither side is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    create_map,
    desc,
    explode,
    get,
    last,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from fareledger.llm.frames import nested_literal, let
from fareledger.operators.frames import union_all
from fareledger.session import shuffle_partitions

# Slices are hash-partitioned, so several per partition are needed to balance the load.
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 16
_BOUNDARY_CHARS = 200

_PUSH, _LOOK, _POP = 1, 0, -1


def with_enclosing_prefixes(
    df: DataFrame, key: Column, prefixes: DataFrame, prefix_column: str
) -> DataFrame:
    """Add `stack`: the rows of `prefixes` whose `prefix_column` is a prefix of `key`, as structs, shortest first.

    Prefixes must be distinct, and prefixes and keys must be non-null. Rows with the same key are spread across slices
    by a hash of all their columns. Both inputs are read several times, so they should be materialized or cheap
    to recompute.
    """
    lookups = df.select(
        key.alias("position"),
        shiftrightunsigned(xxhash64("*"), 1).alias("tie"),
        lit(_LOOK).alias("step"),
        struct("*").alias("row"),
    )
    intervals = prefixes.select(
        col(prefix_column).alias("position"),
        lit(-1).cast("long").alias("tie"),
        struct("*").alias("entry"),
    )
    get_slice = _build_range_partitioner(union_all([lookups, intervals]))

    # UTF-8 never contains the byte FF, so the upper bound sorts after all keys with the prefix and before later keys.
    low = col("position")
    high = concat("position", unhex(lit("FF")).cast("string"))
    endpoints = create_map(lit(_PUSH), low, lit(_POP), high)
    replicated = intervals.withColumn(
        "slice", explode(sequence(get_slice(low), get_slice(high)))
    )
    edges = replicated.select(
        "slice", "entry", explode(endpoints).alias("step", "position")
    )

    window = (
        Window.partitionBy("slice")
        .orderBy("position", desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(window).cast("int")
    max_depth = edges.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1

    def last_pushed_at(level: int) -> Column:
        is_push = (col("step") == _PUSH) & (col("depth") == level)
        return last(when(is_push, col("entry")), ignorenulls=True).over(window)

    events = union_all(
        [lookups.withColumn("slice", get_slice(low)).drop("tie"), edges]
    ).withColumn("depth", depth)
    stack = F.slice(
        array(*map(last_pushed_at, range(1, max_depth + 1))), 1, col("depth")
    )
    return (
        events.withColumn("stack", stack)
        .filter(col("step") == _LOOK)
        .select("row.*", "stack")
    )


def _build_range_partitioner(events: DataFrame) -> Callable[[Column], Column]:
    """Return a function that maps a position to its slice. Boundaries are sampled and affect only load balancing."""
    n_slices = min(
        _SLICES_PER_PARTITION * shuffle_partitions(events.sparkSession), _MAX_SLICES
    )
    rate = min(1.0, _SAMPLES_PER_SLICE * n_slices / max(events.count(), 1))
    sample = sorted(
        events.select(substring("position", 1, _BOUNDARY_CHARS), "tie")
        .sample(rate, seed=0)
        .collect()
    )
    splits = [
        {"position": position, "tie": tie}
        for position, tie in sample[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]
    boundaries = nested_literal(splits, "array<struct<position string, tie long>>")
    strides = nested_literal(
        [1 << bit for bit in reversed(range(len(splits).bit_length()))], "array<int>"
    )

    def bisect_boundaries(sort_key: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(boundaries, index + stride - 1) <= sort_key, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return lambda position: let(
        struct(position.alias("position"), "tie"), bisect_boundaries
    )
