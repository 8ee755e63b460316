"""Root-cause reports for variances between a booking's settlement and its fare."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, row_number, when

from fareledger.functions.dates import utc_date
from fareledger.functions.money import MONEY_CONVERTED, convert_total
from fareledger.operators.enrich import add_fx_rate
from fareledger.operators.joins import salted_join
from fareledger.operators.ordered import OrderedGroups
from fareledger.plans.models import Models
from fareledger.plans.settlement import (
    REPORT_AMOUNTS,
    REPORT_KEY,
    TOLERANCE_PKR,
    filter_settlement_variances,
    has_payment_status,
    is_variance,
)
from fareledger.plans.vocabulary import CAPTURED, REFUNDED

SPOT_CHECKS_PER_AIRLINE = 20

_CHARGE_KEY = ("booking_ref", "currency", "amount")


def classify_variances(
    reconciled: DataFrame, tolerance: Decimal = TOLERANCE_PKR
) -> DataFrame:
    """Count and sum the variances per feed and likely cause."""
    cause = (
        when(col("currency_was_defaulted"), "defaulted_currency")
        .when(col("difference_pkr") == col("fare_amount_pkr"), "double_capture")
        .otherwise("other")
    )
    return (
        reconciled.filter(is_variance(tolerance))
        .groupBy("source_feed", cause.alias("cause"))
        .agg(
            count("*").alias("bookings"),
            F.sum("difference_pkr").alias("net_difference_pkr"),
            F.sum(F.abs("difference_pkr")).alias("absolute_difference_pkr"),
        )
    )


def get_top_variances(reconciled_bookings: DataFrame, per_airline: int) -> DataFrame:
    """Return each airline's largest settlement variances. Each task keeps only its local top N before the shuffle."""
    rank_window = Window.partitionBy("carrier").orderBy(
        F.abs("difference_pkr").desc(), *REPORT_KEY
    )
    ranked = filter_settlement_variances(reconciled_bookings).withColumn(
        "variance_rank", row_number().over(rank_window)
    )
    return ranked.filter(col("variance_rank") <= per_airline).select(
        col("carrier").alias("airline_code"),
        "variance_rank",
        *REPORT_KEY,
        *REPORT_AMOUNTS,
    )


def find_duplicate_captures(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return captures that repeat an earlier one's reference, currency and amount, each with the preceding capture.

    A redelivered event is not a duplicate capture. `equals_fare` flags amounts equal to the booking's full fare.
    """
    captures = payments.filter(has_payment_status(CAPTURED) & (col("amount") > 0))
    captures = (
        captures.select("payment_id", *_CHARGE_KEY, "event_at_utc").dropna().distinct()
    )
    charge_groups = OrderedGroups(captures, _CHARGE_KEY, ["event_at_utc", "payment_id"])
    duplicates = (
        charge_groups.with_neighbours(["payment_id", "event_at_utc"])
        .filter(col("previous").isNotNull())
        .select(
            *captures.columns,
            col("previous.payment_id").alias("previous_payment_id"),
            col("previous.event_at_utc").alias("previous_at"),
        )
    )
    fares = (
        bookings.select("pnr", "fare_currency", "fare_amount")
        .toDF(*_CHARGE_KEY)
        .distinct()
    )
    joined = salted_join(
        duplicates,
        fares.withColumn("is_fare", lit(True)),
        _CHARGE_KEY,
        "left",
        skew_of=charge_groups.rows,
    )
    return joined.select(*duplicates.columns, isnotnull("is_fare").alias("equals_fare"))


def compute_fx_effects(
    reconciled_bookings: DataFrame, payments: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Recompute each paid booking's settlement, converting captures and refunds per currency at two sets of FX rates.

    The reconciled amount minus the total at booking-date rates is the error from summing mixed currencies. The total
    at payment-date rates minus that at booking-date rates is the FX gain. A total is null if any part is unconvertible.
    """
    transactions = payments.filter(
        (has_payment_status(CAPTURED) | has_payment_status(REFUNDED))
        & col("amount").isNotNull()
    )
    signed_amount = when(has_payment_status(CAPTURED), col("amount")).otherwise(
        -col("amount")
    )
    currency_totals = (
        add_fx_rate(
            transactions, fx_rates, "currency", utc_date("event_at_utc"), "payment_rate"
        )
        .groupBy("booking_ref", "currency")
        .agg(
            F.sum(signed_amount).alias("net"),
            _null_propagating_sum(signed_amount * col("payment_rate")).alias(
                "received_pkr"
            ),
        )
    )
    paid_bookings = reconciled_bookings.join(currency_totals, "booking_ref")
    totals = (
        add_fx_rate(
            paid_bookings,
            fx_rates,
            "currency",
            utc_date("booking_made_at"),
            "booking_rate",
        )
        .groupBy(*REPORT_KEY, "net_settled_pkr")
        .agg(
            _null_propagating_sum(convert_total(col("net"), col("booking_rate"))).alias(
                "at_booking_rate_pkr"
            ),
            _null_propagating_sum(col("received_pkr")).alias("at_payment_rate_pkr"),
        )
    )
    booked_pkr = col("at_booking_rate_pkr").cast(MONEY_CONVERTED)
    received_pkr = col("at_payment_rate_pkr").cast(MONEY_CONVERTED)
    fx_effects = {
        "currency_error_pkr": col("net_settled_pkr") - booked_pkr,
        "fx_gain_pkr": received_pkr - booked_pkr,
    }
    return totals.withColumns(fx_effects)


def variance_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize settlement variances by cause: defaulted currency, double capture or other."""
    return classify_variances(Models.open(spark, data_dir).payment_reconciliation)


def largest_variances(
    spark: SparkSession, data_dir: str, per_airline: int = SPOT_CHECKS_PER_AIRLINE
) -> DataFrame:
    """Return each airline's largest settlement variances, ranked for spot checks."""
    return get_top_variances(
        Models.open(spark, data_dir).reconciled_bookings, per_airline
    )


def double_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gateway events that charged a booking the same amount again."""
    models = Models.open(spark, data_dir)
    return find_duplicate_captures(models.stage_payments, models.bookings_deduped)


def settlement_fx_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reconciled booking's mixed-currency error and its FX gain between booking and payment."""
    models = Models.open(spark, data_dir)
    return compute_fx_effects(
        models.reconciled_bookings, models.stage_payments, models.tables["fx_rates"]
    )


def _null_propagating_sum(value: Column) -> Column:
    """Sum `value`, returning null if any input is null."""
    return when(count(value) == count("*"), F.sum(value))
