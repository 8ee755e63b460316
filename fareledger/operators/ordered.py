"""`lag`, `lead` and `row_number` for groups that are too large for one task.

A window function processes each group in a single task. This module first range-partitions the rows into slices
of roughly equal size, so a large group spans many partitions, and applies the window within each partition. The
few groups that cross a partition boundary are then corrected using a summary of at most two rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from fareledger.operators.joins import null_safe_join
from fareledger.scratch import materialize

_SLICE = "_slice"


class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order_by`, which must be unique within a group."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        # Spark resamples the range boundaries for every job, so the partition IDs must be materialized.
        partitioned_df = rows.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
        self.rows = materialize(partitioned_df, "slices")
        # Only a partition's last group can continue into the next: one row per partition, regardless of data size.
        last_groups_df = self.rows.groupBy(_SLICE).agg(
            F.max(struct(*keys)).alias("last")
        )
        self._crossing_groups = broadcast(last_groups_df.select("last.*"))

    def with_neighbours(
        self, columns: Sequence[str], rows: DataFrame | None = None
    ) -> DataFrame:
        """Add a 1-based `position`, plus `previous` and `following` structs holding the adjacent rows' `columns`.

        The structs are null at group boundaries. To number a subset of the rows, pass any selection from
        `self.rows` or from an earlier result.
        """
        rows = (self.rows if rows is None else rows).drop(
            "position", "previous", "following"
        )
        value_struct = struct(*columns)
        partition_window = Window.partitionBy(_SLICE, *self._keys).orderBy(*self._order)
        windowed_df = rows.withColumns(
            {
                "position": row_number().over(partition_window),
                "previous": lag(value_struct).over(partition_window),
                "following": lead(value_struct).over(partition_window),
            }
        )
        joined_df = null_safe_join(
            windowed_df,
            broadcast(self._seams(rows, columns)),
            [_SLICE, *self._keys],
            "left",
        )
        return joined_df.withColumns(
            {
                "position": col("position") + coalesce("_rows_before", lit(0)),
                "previous": coalesce("previous", "_last_before"),
                "following": coalesce("following", "_first_after"),
            }
        ).drop("_rows_before", "_last_before", "_first_after")

    def _seams(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return per-partition row offsets and adjacent values for groups that may cross a partition boundary.

        Only a partition's first and last groups can qualify, so the result is small enough to broadcast.
        """
        ordering_struct = struct(
            struct(*self._order).alias("order"), struct(*columns).alias("value")
        )
        partition_stats_df = (
            null_safe_join(rows, self._crossing_groups, self._keys, "left_semi")
            .groupBy(_SLICE, *self._keys)
            .agg(
                count("*").alias("_rows"),
                F.min(ordering_struct)["value"].alias("_first"),
                F.max(ordering_struct)["value"].alias("_last"),
            )
        )
        group_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        return partition_stats_df.select(
            _SLICE,
            *self._keys,
            (F.sum("_rows").over(group_window) - col("_rows")).alias("_rows_before"),
            lag("_last").over(group_window).alias("_last_before"),
            lead("_first").over(group_window).alias("_first_after"),
        )
