"""Forecast final net passengers per airline and departure date with the additive pickup method.

The forecast is the passengers already booked plus the recent pickup over the same lead time, net of
cancellations. All airlines share one pickup curve, scaled by each airline's share of recent sales,
because most have too little volume to fit a stable curve individually.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    get,
    greatest,
    lit,
    posexplode,
    try_divide,
)

from fareledger.functions.dates import utc_date
from fareledger.functions.money import total
from fareledger.learning.scores import record_quality
from fareledger.plans.net_bookings import MART_GRAIN
from fareledger.reports.commercial import compute_net_movements
from fareledger.scratch import materialize
from fareledger.sources.store import TableStore
from fareledger.sources.tables import ParquetTables, Tables

CUTOFF = date(2026, 2, 1)
HORIZON_DAYS = 28
LEARNING_DAYS = 56


def backtest_pickup(
    tables: Tables, cutoff: date = CUTOFF, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast from `cutoff` onwards using only data received before it, and return forecasts with actuals."""
    movements_df = compute_net_movements(
        tables, utc_date("received_at"), MART_GRAIN
    ).select(*MART_GRAIN, "period", "net_pax")
    movements_df = materialize(movements_df, "movements")
    is_before_cutoff = col("period") < cutoff
    totals_df = movements_df.groupBy(*MART_GRAIN).agg(
        total("net_pax", is_before_cutoff).alias("booked_pax"),
        total("net_pax").alias("actual_pax"),
    )

    recent_df = movements_df.filter(
        is_before_cutoff & (col("period") >= cutoff - timedelta(LEARNING_DAYS))
    )
    sales_df = recent_df.groupBy("airline_code").agg(total("net_pax").alias("intake"))
    pickup = get(
        _fit_pickup_curve(recent_df, cutoff, horizon_days), col("days_away")
    ) * col("intake")
    forecast = greatest(col("booked_pax") + coalesce(pickup, lit(0.0)), lit(0.0))

    dates = lit([cutoff + timedelta(days) for days in range(horizon_days)])
    return (
        tables["airlines"]
        .select(
            "airline_code", posexplode(dates).alias("days_away", "departure_date_local")
        )
        .join(totals_df, list(MART_GRAIN), "left")
        .join(sales_df, "airline_code", "left")
        .fillna(0, ["booked_pax", "actual_pax"])
        .select(*MART_GRAIN, "booked_pax", "actual_pax", forecast.alias("forecast_pax"))
    )


def backtest_errors(forecast_df: DataFrame) -> Row:
    """Return the total absolute error of the `model` and of a zero-pickup `baseline`."""
    return forecast_df.agg(
        total(F.abs(col("forecast_pax") - col("actual_pax"))).alias("model"),
        total(F.abs(col("booked_pax") - col("actual_pax"))).alias("baseline"),
    ).first()


def net_pax_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return booked, forecast and actual net passengers per airline for each of the 28 days from `cutoff`."""
    forecast_df = materialize(
        backtest_pickup(ParquetTables(spark, data_dir), cutoff), "forecast"
    )
    store = TableStore(spark, output_dir)
    record_quality(
        store,
        "demand",
        "absolute error in passengers",
        forecast_df.count(),
        *backtest_errors(forecast_df),
    )
    return forecast_df


def _fit_pickup_curve(recent_df: DataFrame, cutoff: date, horizon_days: int) -> Column:
    """Return an array whose entry n is the expected pickup n days before departure, as a share of recent net sales.

    A departure n days away has one selling day left at each lead time up to n, so its pickup is the recent average
    daily net sales for all lead times up to n.
    """
    days_ahead = datediff("departure_date_local", "period").alias("days_ahead")
    by_lead_time_df = recent_df.groupBy(days_ahead).agg(
        F.sum("net_pax").alias("pax"), F.min("period").alias("since")
    )
    denominator = total("pax") * datediff(lit(cutoff), F.min("since"))
    pickup_rates = [
        try_divide(total("pax", col("days_ahead") <= days), denominator)
        for days in range(horizon_days)
    ]
    return by_lead_time_df.agg(array(*pickup_rates)).scalar()
