"""Text exports of the event logs, parsed line by line so that invalid lines are quarantined instead of failing the job.

The booking feeds export NDJSON and the gateway exports CSV with a header. Each line's validation result is its `verdict`.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    floor,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    rtrim,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, DecimalType, TimestampType

from fareledger.functions import variants
from fareledger.functions.dates import parse_timestamp
from fareledger.functions.text import parse_csv_fields, is_blank
from fareledger.operators.frames import union_feeds
from fareledger.parallel import run_in_parallel
from fareledger.scratch import new_scratch_path
from fareledger.sources.schemas import EVENT_LOGS, EXPORT_SCHEMAS, PAYMENTS
from fareledger.sources.tables import Tables

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
BLANK = "blank"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

LINES_PER_PART = 100_000

_DECIMAL_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)\z"
_FILE_SPLIT_KEY = ["file_name", "split_start"]

# Matches a part file path from `write_export_files`, capturing the export's name and the part's line number offset.
_PART_FOLDER = r"/file_name=([^/]*)/line_offset=(\d+)/[^/]*\z"


@dataclass(frozen=True)
class LoadedExport:
    """An export's typed records, its rejected lines, and the files that lack the expected header."""

    records: DataFrame
    rejected: DataFrame
    wrong_headers: DataFrame


def parse_json_objects(lines: DataFrame) -> DataFrame:
    """Return the lines whose `line_text` is exactly one JSON object, with its `members` as a map of variants."""
    return _with_column_evaluated_once(
        lines, "members", variants.parse_object(col("line_text"))
    ).filter(isnotnull("members"))


def validate_lines(lines: DataFrame, source: str) -> DataFrame:
    """Validate each `line_text`, adding a `verdict` and a typed `record` that is only valid for ACCEPTED lines.

    A line is MALFORMED if it isn't a single JSON object or has the wrong number of CSV fields, and BAD_VALUE
    if a declared field doesn't match its type. Unknown keys, missing keys and nulls are allowed.
    """
    schema = EXPORT_SCHEMAS[source]
    text = col("line_text")
    parsed = col("parsed")
    record = col("record")
    if source == PAYMENTS:
        parse_expr = parse_csv_fields(text, len(schema))
        is_malformed = parsed.isNull()
        decode_expr = struct(
            *[
                _parse_csv_value(parsed[i], field.dataType).alias(field.name)
                for i, field in enumerate(schema)
            ]
        )
        matches_schema = reduce(
            and_,
            [
                parsed[i].isNull() | record[field.name].isNotNull()
                for i, field in enumerate(schema)
            ],
        )
    else:
        # Only the few rejected lines are parsed a second time, to distinguish MALFORMED from BAD_VALUE.
        parse_expr = variants.parse_object(text, variants.to_variant_schema(schema))
        is_malformed = variants.parse_object(text).isNull()
        decode_expr = variants.decode(parsed, schema)
        matches_schema = variants.matches_schema(parsed, record, schema)
    verdict = (
        when(parsed.isNotNull() & matches_schema, ACCEPTED)
        .when(is_blank(text), BLANK)
        .when(is_malformed, MALFORMED)
    )
    for name, expr in {
        "parsed": parse_expr,
        "record": decode_expr,
        "verdict": verdict.otherwise(BAD_VALUE),
    }.items():
        lines = _with_column_evaluated_once(lines, name, expr)
    return lines.drop("parsed")


def is_rejected() -> Column:
    return col("verdict").isin(MALFORMED, BAD_VALUE)


def load_export(
    spark: SparkSession, path: str, source: str, output_dir: str | None = None
) -> LoadedExport:
    """Parse the files under `path` once and stage the result in `output_dir` as Parquet partitioned by verdict.

    The first line of a CSV file is always treated as its header. Fields are mapped by position, so a header that
    doesn't list the declared columns in order is logged and reported. Part files from `write_export_files` are
    reported with the original export's name and line numbers, and other files by their path.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("ordinal"),
        rtrim("value", lit("\r")).alias("line_text"),
    )
    is_accepted = col("verdict") == ACCEPTED
    validated = validate_lines(lines, source).withColumns(
        {
            "line_text": when(~is_accepted, col("line_text")),
            "record": when(is_accepted, col("record")),
        }
    )
    output_dir = output_dir or new_scratch_path(spark, source)
    validated.write.partitionBy("verdict").parquet(output_dir)
    staged = spark.read.schema(validated.schema).parquet(output_dir)

    records = staged.filter(is_accepted)
    rejected = _add_line_numbers(staged.filter(is_rejected()), staged)
    invalid_headers = staged.limit(0)
    if source == PAYMENTS:
        rejected = rejected.filter(col("line_no") > 1)
        invalid_headers = _find_invalid_headers(
            staged, EXPORT_SCHEMAS[source].fieldNames()
        )
        if invalid_count := invalid_headers.count():
            log.warning(
                "%d files under %s don't start with the declared header",
                invalid_count,
                path,
            )
            records = records.join(
                invalid_headers, [*_FILE_SPLIT_KEY, "ordinal"], "left_anti"
            )
    return LoadedExport(
        records.select("record.*"),
        rejected.select(
            _export_name(),
            _export_line_no(),
            "line_text",
            col("verdict").alias("reason"),
        ),
        invalid_headers.select(_export_name()).distinct(),
    )


def load_exports(
    spark: SparkSession, folder: str, sources: Sequence[str]
) -> tuple[Tables, DataFrame]:
    """Load each `<folder>/<source>` and return the records by source and the union of all rejected lines."""
    exports = run_in_parallel(
        spark, sources, lambda source: load_export(spark, f"{folder}/{source}", source)
    )
    rejected = union_feeds(
        {source: export.rejected for source, export in exports.items()}, "source_name"
    )
    return {source: export.records for source, export in exports.items()}, rejected


def write_export_files(
    feed_lines: DataFrame,
    folder: str,
    sources: Sequence[str] = EVENT_LOGS,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write a table of export lines back to text files under `<folder>/<source>`.

    Large files are split into parts that are written in parallel. Each part of a CSV file starts with its header.
    """

    def write_source(source: str) -> None:
        lines = feed_lines.filter(col("source_name") == source).select(
            "file_name",
            floor((col("line_no") - 1) / lines_per_part).alias("part"),
            "line_no",
            "line_text",
        )
        if source == PAYMENTS:
            headerless_parts = (
                lines.filter(col("line_no") > lines_per_part)
                .select("file_name", "part")
                .distinct()
            )
            lines = lines.unionByName(
                headerless_parts.join(
                    lines.filter(col("line_no") == 1).drop("part"), "file_name"
                )
            )
        offset = greatest(
            col("part") * lines_per_part - int(source == PAYMENTS), lit(0)
        )
        partition_cols = ["file_name", "line_offset"]
        parts = (
            lines.withColumn("line_offset", offset)
            .repartition(*partition_cols)
            .sortWithinPartitions(*partition_cols, "line_no")
        )
        parts.drop("part", "line_no").write.partitionBy(*partition_cols).text(
            f"{folder}/{source}"
        )

    run_in_parallel(feed_lines.sparkSession, sources, write_source)


def _with_column_evaluated_once(lines: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a generator so that downstream filters don't re-evaluate it at every reference."""
    return lines.withColumn(name, explode_outer(array(expr)))


def _parse_csv_value(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return parse_timestamp(text)
    if isinstance(data_type, DecimalType):
        return when(text.rlike(_DECIMAL_NUMBER), text.try_cast(data_type))
    return text


def _export_name() -> Column:
    """Decode the export name, escaped both as a partition value and in the file URI. Neither encodes a space as `+`."""
    name = escaped = regexp_extract("file_name", _PART_FOLDER, 1)
    for _ in range(2):
        name = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(escaped != "", name).otherwise(col("file_name")).alias("file_name")


def _export_line_no() -> Column:
    offset = regexp_extract("file_name", _PART_FOLDER, 2).try_cast("bigint")
    return (col("line_no") + coalesce(offset, lit(0))).alias("line_no")


def _add_line_numbers(target_lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Add `line_no`: a line's position in its file split, plus the line count of the file's preceding splits."""
    splits = all_lines.groupBy(_FILE_SPLIT_KEY).agg(
        F.min("ordinal").alias("first"), count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    ) - col("lines")
    offsets = splits.select(
        *_FILE_SPLIT_KEY, (lines_before - col("first") + 1).alias("shift")
    )
    return target_lines.join(offsets, _FILE_SPLIT_KEY).withColumn(
        "line_no", col("ordinal") + col("shift")
    )


def _find_invalid_headers(staged: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Locate first lines that aren't the expected header. Headers fail validation, so they are among the rejected lines."""
    first_lines = (
        staged.filter(col("split_start") == 0)
        .groupBy(_FILE_SPLIT_KEY)
        .agg(F.min("ordinal").alias("ordinal"))
    )
    valid_headers = staged.filter(
        is_rejected()
        & (
            parse_csv_fields(col("line_text"), len(column_names))
            == lit(list(column_names))
        )
    )
    return first_lines.join(valid_headers, [*_FILE_SPLIT_KEY, "ordinal"], "left_anti")
