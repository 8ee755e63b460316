"""A build that quarantines invalid bookings, so that a few bad records don't block publishing the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from fareledger.functions.money import total
from fareledger.operators.checks import Check, composite_unique, run_checks
from fareledger.operators.joins import join_lookup
from fareledger.parallel import run_in_parallel
from fareledger.plans.bookings import has_status
from fareledger.plans.models import Models
from fareledger.plans.net_bookings import (
    MART,
    MEASURES,
    MART_GRAIN,
    sort_mart,
    aggregate_net_metrics,
)
from fareledger.plans.vocabulary import CONFIRMED
from fareledger.quality.suite import find_unknown_airlines
from fareledger.scratch import materialized
from fareledger.sources.lookups import require_unique_keys
from fareledger.sources.schemas import LOOKUPS
from fareledger.sources.store import TableStore

QUARANTINE = "quarantined_bookings"
PUBLISHED = "published"


def assign_dispositions(bookings: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return confirmed bookings with a `disposition`: the first quarantine rule they match, or 'published' if none."""
    quarantine_rules = {
        "null_reference": isnull("pnr"),
        "double_counted": col("_copies") > 1,
        "unknown_airline": isnull("_listed"),
        "no_departure_date": isnull("departure_date_local"),
        "no_rate": col("fx_rate_missing"),
        "no_fare": isnull("fare_amount"),
        "no_pax": isnull("pax_count"),
    }
    disposition = coalesce(
        *[when(rule, name) for name, rule in quarantine_rules.items()], lit(PUBLISHED)
    )
    # A booking reference has at most one row per feed, so window partitions stay small.
    with_counts = bookings.withColumn(
        "_copies", count("*").over(Window.partitionBy("pnr"))
    )
    confirmed = with_counts.filter(has_status(CONFIRMED))
    joined = join_lookup(
        confirmed, airlines, {"airline_code": "carrier"}, _listed="airline_code"
    )
    return joined.select(*bookings.columns, disposition.alias("disposition"))


def verify_mart(mart: DataFrame, airlines: DataFrame) -> None:
    """Raise `ValueError` if the mart contains nulls, duplicate keys or unknown airlines."""
    checks = [
        *[
            Check(f"not_null:{column}", mart, offend=isnull(column))
            for column in mart.columns
        ],
        Check("composite_unique", composite_unique(mart, MART_GRAIN)),
        Check("airline_relationship", find_unknown_airlines(mart, airlines)),
    ]
    if failed := [check.check_name for check in run_checks(checks) if check.failures]:
        raise ValueError(f"The mart fails these checks: {', '.join(sorted(failed))}")


def publish_clean_mart(
    bookings: DataFrame, airlines: DataFrame, store: TableStore
) -> None:
    """Atomically replace the mart and the quarantine table once the mart passes validation."""
    revision = store.begin()
    is_valid = col("disposition") == PUBLISHED
    with materialized(
        assign_dispositions(bookings, airlines), "dispositions"
    ) as labeled:
        outputs = {
            MART: sort_mart(aggregate_net_metrics(labeled.filter(is_valid))),
            QUARANTINE: labeled.filter(~is_valid),
        }
        written = run_in_parallel(
            store.spark, outputs, lambda name: revision.replace(outputs[name], name)
        )
    verify_mart(written[MART], airlines)
    revision.commit()


def quarantined_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a clean mart, and return published and quarantined bookings, passengers and revenue by disposition."""
    models = Models.open(spark, data_dir)
    store = TableStore(spark, output_dir)
    require_unique_keys(models.tables, LOOKUPS)
    publish_clean_mart(models.bookings_fx_converted, models.tables["airlines"], store)
    published = store.read(MART).select(lit(PUBLISHED).alias("disposition"), *MEASURES)
    combined = published.unionByName(
        aggregate_net_metrics(store.read(QUARANTINE), ["disposition"])
    )
    return (
        combined.groupBy("disposition")
        .agg(*map(total, MEASURES))
        .toDF("disposition", "bookings", "pax", "revenue_pkr")
    )
