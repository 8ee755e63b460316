"""Reconcile landed partitions against their source log and repair those with missing or surplus rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from fareledger.functions.dates import utc_date
from fareledger.operators.frames import union_feeds
from fareledger.operators.joins import broadcast_if_small, null_safe_join
from fareledger.parallel import run_in_parallel
from fareledger.scratch import materialize
from fareledger.sources.landing import LandingZone
from fareledger.sources.schemas import EVENT_LOGS
from fareledger.sources.tables import Tables, event_time


def audit_partitions(landed_df: DataFrame, log_df: DataFrame, source: str) -> DataFrame:
    """Count landed, missing and surplus rows per `created_date` in either input, comparing full rows as multisets."""
    combined_df = union_feeds(
        {"landed": landed_df, "logged": _with_created_date(log_df, source)}, "_side"
    )
    actual, expected = (count_if(col("_side") == side) for side in ("landed", "logged"))
    counts_df = combined_df.groupBy(*landed_df.columns).agg(
        actual.alias("_held"), (expected - actual).alias("_lacking")
    )
    partitions_df = counts_df.groupBy("created_date").agg(
        F.sum("_held").alias("rows_before"),
        F.sum(greatest("_lacking", lit(0))).alias("missing_rows"),
        F.sum(greatest(-col("_lacking"), lit(0))).alias("surplus_rows"),
    )
    return partitions_df.withColumn(
        "repaired", col("missing_rows") + col("surplus_rows") > 0
    )


def repair_source(zone: LandingZone, source: str, log_df: DataFrame) -> DataFrame:
    """Overwrite the date partitions that differ from the log, and return the audit with `rows_after` added.

    Matching partitions are left untouched. Each run audits the stored data, so an interrupted run is safe to retry.
    """
    audit_df = materialize(
        audit_partitions(zone.read(source, schema=log_df.schema), log_df, source),
        "audit",
    )
    mismatched_df = audit_df.filter("repaired").select("created_date")
    if days := [
        day
        for (day,) in mismatched_df.select(col("created_date").cast("string")).collect()
    ]:
        expected_df = null_safe_join(
            _with_created_date(log_df, source),
            broadcast_if_small(mismatched_df),
            ["created_date"],
            "left_semi",
        )
        zone.replace_days(expected_df, source, days)
    counts_df = (
        zone.read(source).groupBy("created_date").agg(count("*").alias("rows_after"))
    )
    return materialize(
        null_safe_join(audit_df, counts_df, ["created_date"], "left").fillna(
            0, ["rows_after"]
        ),
        "repairs",
    )


def repair_zone(zone: LandingZone, logs: Tables) -> DataFrame:
    """Repair the partitions of all three event logs and return a per-partition report."""
    reports = run_in_parallel(
        zone.spark, EVENT_LOGS, lambda source: repair_source(zone, source, logs[source])
    )
    return union_feeds(reports, "source_name")


def _with_created_date(log_df: DataFrame, source: str) -> DataFrame:
    return log_df.withColumn("created_date", utc_date(event_time(source)))
