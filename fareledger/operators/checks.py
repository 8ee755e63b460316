"""Data quality checks. Each check returns its violating rows, so an empty result means that it passes."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from fareledger.operators.frames import create_literal_df
from fareledger.operators.joins import broadcast_if_small
from fareledger.parallel import run_in_parallel

PASS = "PASS"
WARN = "WARN"
ERROR = "ERROR"

# Column that lists the checks each violating row failed.
FAILED_CHECKS = "failed_checks"


@dataclass(frozen=True)
class Check:
    """A check that fails with `severity` (WARN or ERROR) if any `rows` match `offend`. By default, all rows match."""

    name: str
    rows: DataFrame
    severity: str = ERROR
    offend: Column = field(default_factory=lambda: lit(True))

    @property
    def violations(self) -> DataFrame:
        return self.rows.filter(self.offend)

    def result(self, failures: int) -> CheckResult:
        return CheckResult(
            self.name,
            self.severity.lower(),
            failures,
            self.severity if failures else PASS,
        )


class CheckResult(NamedTuple):
    check_name: str
    severity: str
    failures: int
    result: str


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return df.filter(col(column).isNull())


def composite_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of `columns` with their `num_rows`. Nulls are treated as equal."""
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("num_rows"))
        .filter(col("num_rows") > 1)
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values of `column` with their `num_rows`."""
    return composite_unique(df.filter(col(column).isNotNull()), [column])


def find_foreign_key_violations(
    df: DataFrame, column: str, lookup_df: DataFrame, lookup_column: str
) -> DataFrame:
    """Return the rows whose non-null `column` value is missing from the lookup table."""
    lookup_keys = broadcast_if_small(
        lookup_df.select(col(lookup_column).alias("_listed"))
    )
    return df.filter(col(column).isNotNull()).join(
        lookup_keys, col(column) == col("_listed"), "left_anti"
    )


def find_multi_source_keys(
    df: DataFrame, key: str, source_column: str, sources: Sequence[str]
) -> DataFrame:
    """Return the keys that appear in more than one of `sources`, with their `feed_count`."""
    feed_count = sum(
        bool_or(col(source_column).eqNullSafe(name)).cast("bigint") for name in sources
    )
    return (
        df.groupBy(key)
        .agg(feed_count.alias("feed_count"))
        .filter(col("feed_count") > 1)
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per `column` with `total_rows` and `null_rows`, computed in a single pass."""
    counts = df.agg(
        count("*").alias("total_rows"),
        *[count_if(isnull(name)).alias(name) for name in columns],
    )
    return counts.unpivot("total_rows", list(columns), "column", "null_rows")


def run_checks(
    checks: Sequence[Check],
    store_violations: Callable[[DataFrame, list[str]], DataFrame] | None = None,
) -> list[CheckResult]:
    """Count each check's violations. Checks on the same DataFrame share one pass, and all run even if some fail.

    The optional `store_violations` callback receives each pass's violating rows, including FAILED_CHECKS, and the
    names of its checks. It must return the stored rows.
    """
    checks_by_df: dict[int, list[Check]] = {}
    for check in checks:
        checks_by_df.setdefault(id(check.rows), []).append(check)

    def count_failures(df_id: int) -> dict[str, int]:
        group = checks_by_df[df_id]
        names = array(*[when(check.offend, check.name) for check in group])
        failed_df = (
            group[0]
            .rows.filter(reduce(or_, [check.offend for check in group]))
            .withColumn(FAILED_CHECKS, names)
        )
        if store_violations:
            failed_df = store_violations(failed_df, [check.name for check in group])
        counts = [
            count_if(array_contains(FAILED_CHECKS, check.name)).alias(check.name)
            for check in group
        ]
        return failed_df.agg(*counts).first().asDict()

    failures = ChainMap(
        *run_in_parallel(
            checks[0].rows.sparkSession, checks_by_df, count_failures
        ).values()
    )
    return [check.result(failures[check.name]) for check in checks]


def build_summary_table(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    """Return the results as a DataFrame with one row per check."""
    return create_literal_df(
        spark,
        results,
        "check_name string, severity string, failures bigint, result string",
    )
