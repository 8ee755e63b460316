"""Detect drift between observed and declared feed schemas. Drift is only reported; schemas are never evolved."""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    regexp_count,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from fareledger.functions.variants import value_paths
from fareledger.operators.frames import create_literal_df, union_all
from fareledger.operators.joins import join_lookup
from fareledger.scratch import materialize
from fareledger.sources.exports import parse_json_objects
from fareledger.sources.schemas import BOOKING_FEEDS, EXPORT_SCHEMAS
from fareledger.sources.store import TableStore
from fareledger.sources.tables import ParquetTables

log = logging.getLogger(__name__)


def detect_field_drift(feed_lines: DataFrame) -> DataFrame:
    """Count JSON objects with each declared or observed top-level field per booking feed, and classify the drift."""
    # Append a null sentinel to each line's keys so that the same pass also counts lines per feed.
    keys = concat(array_distinct(map_keys("members")), array(lit(None)))
    observed_df = _parse_booking_objects(feed_lines).select(
        "source_name", explode(keys).alias("field")
    )
    declared_df = create_literal_df(
        feed_lines.sparkSession,
        [
            (feed, name, True)
            for feed in BOOKING_FEEDS
            for name in EXPORT_SCHEMAS[feed].fieldNames()
        ],
        "source_name string, field string, declared boolean",
    )
    counts_df = materialize(
        union_all([observed_df, declared_df])
        .groupBy("source_name", "field")
        .agg(
            count_if(isnull("declared")).alias("present_rows"),
            F.max("declared").alias("declared"),
        ),
        "field-counts",
    )
    field_counts_df = counts_df.filter(isnotnull("field"))
    line_counts_df = counts_df.filter(isnull("field"))

    absent_count = coalesce("lines", lit(0)) - col("present_rows")
    drift_type = (
        when(isnull("declared"), "unexpected")
        .when(col("present_rows") == 0, "missing")
        .when(absent_count > 0, "sometimes_absent")
        .otherwise("none")
    )
    return join_lookup(
        field_counts_df,
        line_counts_df,
        {"source_name": "source_name"},
        lines="present_rows",
    ).select(
        "source_name",
        "field",
        "present_rows",
        absent_count.alias("absent_rows"),
        drift_type.alias("drift"),
    )


def infer_observed_schema(feed_lines: DataFrame) -> DataFrame:
    """Return every observed path and JSON type per booking feed, with value and line counts."""
    opening_bracket_count = regexp_count("line_text", lit(r"[{\[]"))
    lines_df = _parse_booking_objects(feed_lines).withColumn(
        "paths", value_paths(col("members"), opening_bracket_count)
    )
    # List each line's paths twice: with duplicates to count values, and deduplicated to count lines.
    path_lists = create_map(lit(False), "paths", lit(True), array_distinct("paths"))
    counts_df = (
        lines_df.select("source_name", explode(path_lists).alias("per_line", "paths"))
        .select("source_name", "per_line", inline("paths"))
        .groupBy("source_name", "path", "json_type")
        .agg(
            count_if(~col("per_line")).alias("value_count"),
            count_if("per_line").alias("line_count"),
        )
    )
    type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy("source_name", "path")
    )
    return counts_df.withColumn("mixed", type_count > 1)


def diff_schemas(declared_schema: StructType, observed_schema: StructType) -> list[str]:
    """Describe each added field, removed field and type change, including in nested fields."""
    declared_types = _leaf_types(declared_schema)
    observed_types = _leaf_types(observed_schema)
    return [
        f"{path}: declared {declared_types.get(path, 'nowhere')}, found {observed_types.get(path, 'nowhere')}"
        for path in {**declared_types, **observed_types}
        if declared_types.get(path) != observed_types.get(path)
    ]


def schema_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log unexpected, missing and sometimes absent fields in the JSON exports, and save the report as a table."""
    drift_df = detect_field_drift(ParquetTables(spark, data_dir)["feed_lines"])
    report_df = TableStore(spark, output_dir).replace(drift_df, "schema_drift")
    drift_counts = Counter()
    for row in report_df.filter(col("drift") != "none").toLocalIterator():
        log.warning(
            "Field %r of %s is %s; %d lines have it",
            row.field,
            row.source_name,
            row.drift,
            row.present_rows,
        )
        drift_counts[row.source_name, row.drift] += 1
    for (source, drift_type), field_count in sorted(drift_counts.items()):
        log.warning("In all, %d fields of %s are %s", field_count, source, drift_type)
    return report_df


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the JSON exports, including nested fields, and flag paths with mixed types."""
    return infer_observed_schema(ParquetTables(spark, data_dir)["feed_lines"])


def _parse_booking_objects(feed_lines: DataFrame) -> DataFrame:
    return parse_json_objects(
        feed_lines.filter(col("source_name").isin(*BOOKING_FEEDS))
    )


def _leaf_types(data_type: DataType, path: str = "") -> dict[str, str]:
    if isinstance(data_type, StructType):
        child_types = [
            _leaf_types(field.dataType, f"{path}.{field.name}" if path else field.name)
            for field in data_type
        ]
        return {
            leaf_path: type_label
            for types_by_path in child_types
            for leaf_path, type_label in types_by_path.items()
        }
    if isinstance(data_type, ArrayType):
        return _leaf_types(data_type.elementType, f"{path}[]")
    return {path: f"as {data_type.simpleString()}"}
