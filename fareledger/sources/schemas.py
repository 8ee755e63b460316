"""Explicit schemas for all input tables. Schemas are never inferred, so a batch can't change a column's type."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

GDS = "gds_bookings"
LCC = "lcc_bookings"
PAYMENTS = "payments"
REFERENCE_DATA = "reference_data"

BOOKING_FEEDS = (GDS, LCC)
EVENT_LOGS = (GDS, LCC, PAYMENTS)

# Maps each source that uses cursor-based ingestion to its input table.
SOURCE_TABLES = {
    GDS: GDS,
    LCC: LCC,
    PAYMENTS: PAYMENTS,
    REFERENCE_DATA: "reference_changes",
}

LOOKUP_KEYS = {
    "airlines": ("airline_code",),
    "airports": ("iata_code",),
    "fx_rates": ("rate_date", "currency"),
    "status_codes": ("feed", "raw_status"),
}
LOOKUPS = tuple(LOOKUP_KEYS)

_STRING = StringType()
_INTEGER = LongType()
_MONEY = DecimalType(18, 2)
_TIMESTAMP = TimestampType()
_RECEIVED_AT = StructField("received_at", _TIMESTAMP)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_FLIGHT = {
    "flight_no": _STRING,
    "origin": _STRING,
    "destination": _STRING,
    "departure_local": TimestampNTZType(),
}
FLIGHT_FIELDS = tuple(_FLIGHT)

# Event log schemas as exported by the source systems. Stored logs add the `received_at` arrival timestamp.
EXPORT_SCHEMAS = {
    GDS: _struct(
        pnr=_STRING,
        record_created_utc=_TIMESTAMP,
        status=_STRING,
        carrier=_STRING,
        pax_count=_INTEGER,
        fare=_struct(base=_MONEY, tax=_MONEY, currency=_STRING),
        channel=_STRING,
        **_FLIGHT,
        segments=ArrayType(_struct(seq=_INTEGER, **_FLIGHT)),
    ),
    LCC: _struct(
        booking_reference=_STRING,
        created_ts=_INTEGER,
        state=_STRING,
        airline_code=_STRING,
        flight=_STRING,
        route=_STRING,
        departure_utc=_INTEGER,
        passengers=_INTEGER,
        amount=_MONEY,
        src=_STRING,
        currency=_STRING,
    ),
    PAYMENTS: _struct(
        payment_id=_STRING,
        booking_ref=_STRING,
        event_ts_utc=_TIMESTAMP,
        amount=_MONEY,
        currency=_STRING,
        method=_STRING,
        status=_STRING,
    ),
}

LOOKUP_SCHEMAS = {
    "airlines": _struct(airline_code=_STRING, airline_name=_STRING, feed=_STRING),
    "airports": _struct(
        iata_code=_STRING,
        airport_name=_STRING,
        city=_STRING,
        country_code=_STRING,
        timezone=_STRING,
    ),
    "fx_rates": _struct(
        rate_date=DateType(), currency=_STRING, pkr_per_unit=DecimalType(18, 6)
    ),
    "status_codes": _struct(
        feed=_STRING, raw_status=_STRING, canonical_status=_STRING, notes=_STRING
    ),
}

_LOOKUP_FIELDS = {
    field.name: field.dataType for schema in LOOKUP_SCHEMAS.values() for field in schema
}
LOOKUP_COLUMNS = tuple(_LOOKUP_FIELDS)

SCHEMAS = {
    **{
        name: StructType([*fields, _RECEIVED_AT])
        for name, fields in EXPORT_SCHEMAS.items()
    },
    **LOOKUP_SCHEMAS,
    "feed_lines": _struct(
        line_id=_INTEGER,
        source_name=_STRING,
        file_name=_STRING,
        line_no=_INTEGER,
        line_text=_STRING,
    ),
    "reference_changes": _struct(
        change_id=_INTEGER, lookup_name=_STRING, changed_at=_TIMESTAMP, **_LOOKUP_FIELDS
    ),
    "ingest_cursors": _struct(source_name=_STRING, last_processed_at=_TIMESTAMP),
}
