"""Net bookings and revenue reports for the commercial team."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from fareledger.functions.dates import utc_month, utc_week
from fareledger.functions.money import total
from fareledger.operators.frames import union_feeds
from fareledger.operators.joins import join_lookup
from fareledger.operators.state import fold
from fareledger.plans.bookings import (
    FEED_STATES,
    to_event_states,
    has_status,
    is_unmapped,
    to_bookings,
)
from fareledger.plans.models import Models
from fareledger.plans.net_bookings import MEASURES, aggregate_net_metrics
from fareledger.plans.vocabulary import CANCELLED, CONFIRMED, PENDING
from fareledger.scratch import materialize
from fareledger.sources.schemas import BOOKING_FEEDS
from fareledger.sources.tables import ParquetTables, Tables, event_index, register_view


def sum_measures(mart: DataFrame, *by: str) -> DataFrame:
    """Sum the mart's measures per group, or into a single row if `by` is empty. Empty sums are 0."""
    return mart.groupBy(*by).agg(
        *[total(measure).alias(measure) for measure in MEASURES]
    )


def roll_up(mart: DataFrame, airlines: DataFrame) -> DataFrame:
    """Roll up the mart to airline-month, airline and total levels, with each row's share of its parent's revenue."""
    mart_with_month = mart.withColumn(
        "departure_month", trunc("departure_date_local", "month")
    )
    airline_revenue = F.sum("net_revenue_pkr").over(Window.partitionBy("airline_code"))
    total_revenue = mart.agg(F.sum("net_revenue_pkr")).scalar()
    levels = {
        "month": sum_measures(
            mart_with_month, "airline_code", "departure_month"
        ).withColumn("parent_pkr", airline_revenue),
        "airline": sum_measures(mart, "airline_code").withColumn(
            "parent_pkr", total_revenue
        ),
        "total": sum_measures(mart),
    }
    rollup = union_feeds(levels, "level")
    share = try_divide(
        col("net_revenue_pkr").cast("double"), col("parent_pkr").cast("double")
    )
    return join_lookup(
        rollup, airlines, {"airline_code": "airline_code"}, airline_name="airline_name"
    ).select(
        "level",
        "airline_code",
        "departure_month",
        "airline_name",
        *MEASURES,
        share.alias("revenue_share"),
    )


def build_gross_to_net_bridge(bookings: DataFrame) -> DataFrame:
    """Break down bookings and revenue into gross, each deduction and net, per airline and booking month."""
    step_conditions = {
        "gross": lit(True),
        "cancelled": has_status(CANCELLED),
        "pending": has_status(PENDING),
        "unmapped": is_unmapped(),
        "net": has_status(CONFIRMED),
    }
    month = utc_month("booking_made_at").alias("booking_month")
    return bookings.groupBy(col("carrier").alias("airline_code"), month).agg(
        *[
            count_if(condition).alias(f"{step}_bookings")
            for step, condition in step_conditions.items()
        ],
        *[
            total("fare_amount_pkr", condition).alias(f"{step}_pkr")
            for step, condition in step_conditions.items()
        ],
    )


def compute_net_movements(
    tables: Tables, period: Column, by: Sequence[str]
) -> DataFrame:
    """Compute the change in the mart's measures per group and `period`, which is derived from event arrival time.

    The logs are scanned once rather than once per period. A booking has one state for each period in which it
    received events. Each state is added in its own period and subtracted when the next state supersedes it.
    """
    logs = {
        feed: tables[feed].withColumn("known_from", period) for feed in BOOKING_FEEDS
    }
    period_states = fold(
        to_event_states(logs, carry=["known_from"]),
        ["pnr", "known_from"],
        FEED_STATES.rules,
    )
    booking_window = Window.partitionBy("pnr").orderBy("known_from")
    cumulative_states = period_states.select(
        "pnr",
        "known_from",
        lead("known_from").over(booking_window).alias("known_until"),
        *[
            agg_func(name).over(booking_window).alias(name)
            for name, agg_func in FEED_STATES.rules.items()
        ],
    )
    intervals = aggregate_net_metrics(
        to_bookings(cumulative_states, tables), [*by, "known_from", "known_until"]
    )
    boundaries = intervals.unpivot(
        [*by, *MEASURES], ["known_from", "known_until"], "end", "period"
    ).dropna(subset="period")
    is_start = col("end") == "known_from"
    deltas = boundaries.withColumns(
        {name: when(is_start, col(name)).otherwise(-col(name)) for name in MEASURES}
    )
    return sum_measures(deltas, *by, "period")


def compute_weekly_positions(tables: Tables) -> DataFrame:
    """Compute each airline's net measures as of every Monday at 00:00 UTC, using the events received by then."""
    next_monday = date_add(utc_week("received_at"), 7)
    last_monday = event_index(tables, BOOKING_FEEDS).agg(F.max(next_monday)).scalar()
    airline_window = Window.partitionBy("airline_code").orderBy("period")
    positions = compute_net_movements(tables, next_monday, ["airline_code"]).select(
        "airline_code",
        "period",
        coalesce(date_sub(lead("period").over(airline_window), 7), last_monday).alias(
            "holds_until"
        ),
        *[F.sum(measure).over(airline_window).alias(measure) for measure in MEASURES],
    )
    mondays = sequence("period", "holds_until", expr("INTERVAL 7 DAYS"))
    return positions.filter(col("net_confirmed_bookings") > 0).select(
        explode(mondays).alias("as_of_date"), "airline_code", *MEASURES
    )


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the grand totals of net bookings, passengers and PKR revenue."""
    totals = sum_measures(
        aggregate_net_metrics(Models.open(spark, data_dir).bookings_fx_converted, by=[])
    )
    return totals.toDF("total_bookings", "total_pax", "total_revenue_pkr")


def commercial_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly measures, subtotals and shares. Registers the `commercial_rollup` and `net_bookings_mart` views."""
    models = Models.open(spark, data_dir)
    mart = register_view(
        materialize(models.net_bookings_mart, "mart"), "net_bookings_mart"
    )
    return register_view(roll_up(mart, models.tables["airlines"]), "commercial_rollup")


def gross_to_net_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross-to-net breakdown of bookings and revenue per airline and booking month."""
    return build_gross_to_net_bridge(Models.open(spark, data_dir).bookings_fx_converted)


def weekly_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's point-in-time net position as it would have been reported on each past Monday."""
    return compute_weekly_positions(ParquetTables(spark, data_dir))
