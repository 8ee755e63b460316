"""Normalize failed rows from all checks to a common schema so that they can be queried together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fareledger.plans.net_bookings import MART, MART_GRAIN
from fareledger.sources.schemas import GDS, LCC, PAYMENTS
from fareledger.sources.tables import event_time

_COLUMNS = {
    "record_id": "string",
    "booking_ref": "string",
    "source_feed": "string",
    "airline_code": "string",
    "departure_date_local": "date",
    "event_at": "timestamp",
    "amount": "decimal(38,8)",
}


def normalize_failed_rows(
    failed_df: DataFrame, check_name: str, severity: str
) -> DataFrame:
    """Return the identifiers and affected amount for each failed row. Columns that don't apply are null."""
    column_exprs = {
        name: col(value) if isinstance(value, str) else value
        for name, value in _get_column_mapping(check_name).items()
    }
    columns = [
        column_exprs.get(name, lit(None)).cast(data_type).alias(name)
        for name, data_type in _COLUMNS.items()
    ]
    return failed_df.select(
        lit(check_name).alias("check_name"), lit(severity).alias("severity"), *columns
    )


def _get_column_mapping(check_name: str) -> dict[str, Column | str]:
    check_prefix, _, column = check_name.partition(".")
    if check_prefix.startswith("unique:"):
        return {"record_id": column}
    grain_mapping = dict(zip(MART_GRAIN, MART_GRAIN))
    mart_mapping = {**grain_mapping, "amount": "net_revenue_pkr"}
    booking_mapping = dict(
        booking_ref="pnr",
        source_feed="source_feed",
        event_at="booking_made_at",
        amount="fare_amount",
    )
    payment_mapping = dict(
        record_id="payment_id",
        booking_ref="booking_ref",
        event_at=event_time(PAYMENTS),
        amount="amount",
    )
    return {
        f"not_null:{PAYMENTS}": payment_mapping,
        f"not_null:{GDS}": dict(
            airline_code="carrier", event_at=event_time(GDS), amount="fare.base"
        ),
        f"not_null:{LCC}": dict(
            airline_code="airline_code", event_at=event_time(LCC), amount="amount"
        ),
        **dict.fromkeys([f"not_null:{MART}", "airline_relationship"], mart_mapping),
        **dict.fromkeys(
            ["composite_unique", "cancelled_leak", "pending_leak"], grain_mapping
        ),
        **dict.fromkeys(["fx_complete", "defaulted_currency"], booking_mapping),
        "cross_feed_double_count": dict(booking_ref="pnr"),
        "settlement_tolerance": dict(
            booking_ref="booking_ref",
            source_feed="source_feed",
            amount="difference_pkr",
        ),
    }.get(check_prefix, {})
