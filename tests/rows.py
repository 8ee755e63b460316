"""Builders for input rows, with defaults that produce a valid booking. All values are synthetic test data."""

from datetime import date, datetime, timezone
from decimal import Decimal

from fareledger.sources.schemas import GDS, LCC


def utc(text):
    return (
        None
        if text is None
        else datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    )


def to_epoch_seconds(text):
    return None if text is None else int(utc(text).timestamp())


def to_decimal(value):
    return None if value is None else Decimal(str(value))


def leg(seq, origin, destination, departure, flight_no="AA1"):
    departure = departure and datetime.fromisoformat(departure)
    return dict(
        seq=seq,
        flight_no=flight_no,
        origin=origin,
        destination=destination,
        departure_local=departure,
    )


def gds(
    pnr,
    at="2026-05-01 10:00",
    status="OK",
    carrier="AA",
    fare=(900, 100, "PKR"),
    segments=None,
    **fields,
):
    flight = (
        leg(None, "KHI", "DXB", fields.pop("departs", "2026-06-11 09:00"))
        if segments is None
        else {}
    )
    return {
        "pnr": pnr,
        "record_created_utc": utc(at),
        "status": status,
        "carrier": carrier,
        "pax_count": 1,
        "fare": fare
        and dict(base=to_decimal(fare[0]), tax=to_decimal(fare[1]), currency=fare[2]),
        **{name: value for name, value in flight.items() if name != "seq"},
        "segments": segments,
        "received_at": utc(fields.pop("received", at or "2026-05-01")),
        **fields,
    }


def lcc(
    pnr,
    at="2026-05-01 10:00",
    state="BOOKED",
    carrier="LL",
    amount=1000,
    currency="PKR",
    **fields,
):
    return {
        "booking_reference": pnr,
        "created_ts": to_epoch_seconds(at),
        "state": state,
        "airline_code": carrier,
        "flight": "LL1",
        "route": "KHI-DXB",
        "departure_utc": to_epoch_seconds(fields.pop("departs", "2026-06-11 04:00")),
        "passengers": 1,
        "amount": to_decimal(amount),
        "currency": currency,
        "received_at": utc(fields.pop("received", at or "2026-05-01")),
        **fields,
    }


def payment(
    payment_id,
    reference,
    amount=1000,
    currency="PKR",
    status="CAPTURED",
    at="2026-05-01 10:05",
    **fields,
):
    return {
        "payment_id": payment_id,
        "booking_ref": reference,
        "event_ts_utc": utc(at),
        "amount": to_decimal(amount),
        "currency": currency,
        "method": "card",
        "status": status,
        "received_at": utc(fields.pop("received", at or "2026-05-01")),
        **fields,
    }


def rate(rate_date, currency, pkr_per_unit):
    return dict(
        rate_date=date.fromisoformat(rate_date),
        currency=currency,
        pkr_per_unit=to_decimal(pkr_per_unit),
    )


def make_feed_lines(files):
    """Build `feed_lines` rows from {(source, file name): [line, ...]}."""
    numbered_lines = [
        (*file_key, line_no, text)
        for file_key, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [
        dict(
            line_id=line_id,
            source_name=source,
            file_name=file_name,
            line_no=line_no,
            line_text=text,
        )
        for line_id, (source, file_name, line_no, text) in enumerate(numbered_lines)
    ]


LOOKUPS = {
    "airlines": [
        dict(airline_code=code, airline_name=f"Airline {code}", feed=feed)
        for code, feed in [
            ("AA", GDS),
            ("BB", GDS),
            ("LL", LCC),
            ("MM", LCC),
            ("NN", LCC),
            ("ZZ", None),
        ]
    ],
    "airports": [
        dict(iata_code=code, timezone=zone)
        for code, zone in [
            ("KHI", "Asia/Karachi"),
            ("DXB", "Asia/Dubai"),
            ("LHR", "Europe/London"),
            ("NOZ", None),
        ]
    ],
    "fx_rates": [
        rate("2026-05-01", "PKR", 1),
        rate("2026-05-01", "AED", "76.5"),
        rate("2026-05-01", "USD", "280.123456"),
        rate("2026-05-02", "PKR", 1),
        rate("2026-05-02", "AED", "77"),
        rate("2026-05-02", "USD", "281.5"),
    ],
    "status_codes": [
        dict(feed=feed, raw_status=code, canonical_status=status)
        for feed, codes in [
            (GDS, ["OK", "NO", "WAIT"]),
            (LCC, ["BOOKED", "DROPPED", "HELD"]),
        ]
        for code, status in zip(codes, ["CONFIRMED", "CANCELLED", "PENDING"])
    ],
}

# A small agency dataset that exercises each business rule once. It passes all error-level checks and triggers both warnings.
AGENCY = {
    **LOOKUPS,
    GDS: [
        gds(
            "G1",
            "2026-05-01 10:00",
            fare=(100, 20, "USD"),
            pax_count=2,
            departs="2026-06-10 23:30",
        ),
        gds(
            "G1",
            "2026-05-02 09:00",
            fare=(110, 20, "USD"),
            pax_count=2,
            departs="2026-06-11 01:00",
        ),
        gds(
            "G2",
            fare=(20000, 3000, "PKR"),
            segments=[
                leg(2, "DXB", "LHR", "2026-06-12 08:00"),
                leg(1, "KHI", "DXB", "2026-06-11 22:00"),
            ],
        ),
        gds("G3", "2026-05-01 12:00", carrier="BB"),
        gds("G3", "2026-05-02 12:00", "NO", carrier="BB"),
        gds("G4", status="WAIT"),
    ],
    LCC: [
        lcc("G3", "2026-05-02 13:00", carrier="BB"),
        lcc(
            "L1",
            "2026-05-01 23:30",
            amount=500,
            currency="AED",
            route="DXB-KHI",
            departs="2026-06-10 21:00",
        ),
        lcc(
            "L2",
            carrier="MM",
            amount=15000,
            currency=None,
            departure_utc=to_epoch_seconds("2026-06-10 19:30") * 1000,
        ),
        lcc(
            "L3",
            "2026-05-02",
            carrier="NN",
            amount=200,
            currency="USD",
            route="LHR-DXB",
            departs="2026-07-01 23:30",
        ),
    ],
    "payments": [
        payment("p1", "G1", 130, "USD"),
        payment("p2", "L1", 500, "AED"),
        payment("p3", "L1", 500, "AED", at="2026-05-02 00:10"),
        payment("p4", "G2", 23000, status="FAILED"),
        payment("p5", "G3"),
        payment("p6", "G3", status="REFUNDED", at="2026-05-02 12:30"),
        payment("p7", "XX", 1),
        payment("p8", "L2", 15000),
        payment("p9", "L2", 5000, status="REFUNDED"),
    ],
}

AGENCY_MART = [
    ("AA", date(2026, 6, 11), 2, 3, Decimal("59416.04928")),
    ("LL", date(2026, 6, 11), 1, 1, Decimal("38250")),
    ("MM", date(2026, 6, 11), 1, 1, Decimal("15000")),
    ("NN", date(2026, 7, 2), 1, 1, Decimal("56300")),
]
