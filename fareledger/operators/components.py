"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows with
the logarithm of a component's size, not with its diameter, and no step collects a component into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from fareledger.operators.joins import salted_join
from fareledger.scratch import materialize


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Return each connected `node` with the smallest node in its component as `root`. Root nodes are omitted."""
    edges = _materialize_edges(df, src_column, dst_column)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _materialize_edges(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    edges = df.select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    )
    return materialize(edges.filter(col("high") != col("low")).distinct(), "edges")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("neighbours"), F.sum("is_high").alias("smaller")
    )
    return degrees.filter((col("smaller") > 0) & (col("neighbours") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node itself."""
    min_edges = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    relinked = salted_join(edges, min_edges, ["low"], "left").withColumn(
        "least", coalesce("least", "low")
    )
    return _materialize_edges(relinked, "high", "least")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_edges = edges.groupBy("high").agg(F.min("low").alias("least"))
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _materialize_edges(
        salted_join(edges, min_edges, ["high"], "inner").withColumn("node", node),
        "node",
        "least",
    )
