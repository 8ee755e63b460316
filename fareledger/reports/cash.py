"""Cash reports: receipts, payment allocation, outstanding refunds and receivables aging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, datediff, lit, when

from fareledger.functions.dates import utc_date
from fareledger.functions.money import MONEY, MONEY_TOTAL
from fareledger.operators.enrich import add_fx_rate
from fareledger.plans.bookings import BOOKING_KEY, has_status
from fareledger.plans.models import Models
from fareledger.plans.settlement import (
    is_billed,
    has_payment_status,
    aggregate_payments,
)
from fareledger.plans.vocabulary import (
    CANCELLED,
    CAPTURED,
    CONFIRMED,
    PENDING,
    REFUNDED,
)
from fareledger.sources.schemas import PAYMENTS


def last_received_date(raw_df: DataFrame) -> Column:
    """Return the UTC date of a log's latest arrival, used as the as-of date to keep aging reproducible on reruns."""
    return raw_df.agg(utc_date(F.max("received_at"))).scalar()


def aggregate_daily_cash(payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Sum captures and refunds per day and currency, with net PKR cash at that day's rate and its running total."""
    transactions_df = payments.filter(
        (has_payment_status(CAPTURED) | has_payment_status(REFUNDED))
        & col("event_at_utc").isNotNull()
    )
    daily_totals_df = aggregate_payments(
        transactions_df, [utc_date("event_at_utc").alias("payment_date"), "currency"]
    )
    net_cash = (col("captured") - col("refunded")).cast(MONEY) * col("rate")
    running_total = F.sum(net_cash).over(
        Window.partitionBy("currency").orderBy("payment_date")
    )
    return add_fx_rate(
        daily_totals_df, fx_rates, "currency", "payment_date", "rate"
    ).select(
        "payment_date",
        "currency",
        col("captured").cast(MONEY),
        col("refunded").cast(MONEY),
        net_cash.alias("net_cash_pkr"),
        coalesce(running_total, lit(0)).alias("running_cash_pkr"),
    )


def allocate_payments(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Aggregate gateway events and amounts by currency and booking status bucket, counting each event once."""
    # Buckets are in priority order: a reference with two records gets the first bucket that either one matches.
    bucket_conditions = {
        "reconciled": is_billed(),
        "unpriced": has_status(CONFIRMED),
        "cancelled": has_status(CANCELLED),
        "pending": has_status(PENDING),
    }
    bucket = coalesce(
        *[
            when(bool_or(condition), name)
            for name, condition in bucket_conditions.items()
        ],
        lit("unmapped"),
    )
    booking_buckets_df = bookings.groupBy(col("pnr").alias("booking_ref")).agg(
        bucket.alias("bucket")
    )
    return (
        aggregate_payments(payments, ["booking_ref", "currency"])
        .join(booking_buckets_df, "booking_ref", "left")
        .groupBy(coalesce("bucket", lit("orphan")).alias("bucket"), "currency")
        .agg(
            F.sum("events").alias("events"),
            *[
                F.sum(name).cast(MONEY_TOTAL).alias(name)
                for name in ("captured", "refunded")
            ],
        )
    )


def find_outstanding_refunds(
    bookings: DataFrame, payments: DataFrame, report_date: Column
) -> DataFrame:
    """Return the captured but unrefunded balance and days outstanding per cancelled booking and payment currency."""
    balances_df = aggregate_payments(
        payments, [col("booking_ref").alias("pnr"), "currency"]
    )
    credit_balances_df = balances_df.filter(col("captured") > col("refunded"))
    return (
        bookings.filter(has_status(CANCELLED))
        .join(credit_balances_df, "pnr")
        .select(
            *BOOKING_KEY,
            "currency",
            "carrier",
            col("latest_event_at").alias("cancelled_at"),
            col("captured").cast(MONEY),
            col("refunded").cast(MONEY),
            (col("captured") - col("refunded")).cast(MONEY).alias("outstanding"),
            datediff(report_date, utc_date("latest_event_at")).alias("days_open"),
        )
    )


def build_unpaid_aging(
    reconciled_bookings_df: DataFrame, report_date: Column
) -> DataFrame:
    """Return the count and PKR value of bookings without a capture, by airline, age band and departure status."""
    unpaid_df = reconciled_bookings_df.filter(~col("has_any_captured")).withColumn(
        "report_date", report_date
    )
    age_days = datediff("report_date", utc_date("booking_made_at"))
    aging_df = unpaid_df.select(
        col("carrier").alias("airline_code"),
        when(age_days <= 7, "0-7")
        .when(age_days <= 30, "8-30")
        .when(age_days <= 90, "31-90")
        .otherwise("91+")
        .alias("age_band"),
        (col("departure_date_local") < col("report_date")).alias("departed"),
        "fare_amount_pkr",
    )
    grouped = aging_df.groupBy("airline_code", "age_band", "departed")
    return grouped.agg(
        count("*").alias("bookings"), F.sum("fare_amount_pkr").alias("unpaid_pkr")
    )


def cash_received_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cash received per day and currency, converted at the payment date's exchange rate."""
    models = Models.open(spark, data_dir)
    return aggregate_daily_cash(models.stage_payments, models.tables["fx_rates"])


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the allocation of all gateway events, including those that are neither reconciled nor orphaned."""
    models = Models.open(spark, data_dir)
    return allocate_payments(models.stage_payments, models.bookings_fx_converted)


def refunds_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancelled bookings whose captured payments have not been fully refunded."""
    models = Models.open(spark, data_dir)
    return find_outstanding_refunds(
        models.bookings_deduped,
        models.stage_payments,
        last_received_date(models.tables[PAYMENTS]),
    )


def unpaid_bookings_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unpaid confirmed bookings by airline and age."""
    models = Models.open(spark, data_dir)
    return build_unpaid_aging(
        models.reconciled_bookings, last_received_date(models.tables[PAYMENTS])
    )
