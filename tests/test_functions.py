from datetime import date, datetime
from decimal import Decimal, localcontext

import pytest
from pyspark.sql.functions import lit, unix_seconds

from fareledger.functions import dates, text
from fareledger.functions.money import convert_total
from tests.datasets import collect_sorted_values
from tests.rows import utc


@pytest.fixture
def evaluate(spark):
    return lambda column: collect_sorted_values(
        spark.range(1, numPartitions=1).select(column.alias("value")), "value"
    )[0]


@pytest.mark.parametrize(
    ("instant", "day"),
    [
        ("2026-03-01 00:00:00", date(2026, 3, 1)),
        ("2026-02-28 23:59:59.999999", date(2026, 2, 28)),
        ("1969-12-31 23:59:59.5", date(1969, 12, 31)),
    ],
)
def test_utc_date(evaluate, instant, day):
    assert evaluate(dates.utc_date(lit(utc(instant)))) == day


@pytest.mark.parametrize(
    ("instant", "zone", "day"),
    [
        ("2026-07-01 23:30", "Europe/London", date(2026, 7, 2)),
        ("2026-01-01 23:30", "Europe/London", date(2026, 1, 1)),
        ("2026-01-01 18:15", "Asia/Kathmandu", date(2026, 1, 2)),
        ("2026-01-01 18:14", "Asia/Kathmandu", date(2026, 1, 1)),
        ("2026-01-01 18:14", None, None),
    ],
)
def test_local_date(evaluate, instant, zone, day):
    assert evaluate(dates.local_date(lit(utc(instant)), lit(zone))) == day


@pytest.mark.parametrize(
    ("epoch", "seconds"),
    [
        (10**11, 10**11),
        (10**11 + 1, 10**8),
        (1_780_000_000_999, 1_780_000_000),
        (0, 0),
        (-5, -5),
        (2**62, None),
    ],
)
def test_normalize_epoch_treats_values_above_threshold_as_milliseconds(
    evaluate, epoch, seconds
):
    assert (
        evaluate(unix_seconds(dates.normalize_epoch(lit(epoch).cast("bigint"))))
        == seconds
    )


@pytest.mark.parametrize(
    ("written", "instant"),
    [
        ("2026-03-08T02:30:00", "2026-03-08 02:30"),
        ("2026-03-08T02:30:00.123456Z", "2026-03-08 02:30:00.123456"),
        ("2026-03-08T02:30+05:00", "2026-03-07 21:30"),
        ("2026-03-08 02:30:00-0330", "2026-03-08 06:00"),
        ("2026-03-08T02:30:00+05", "2026-03-07 21:30"),
        ("2026-03-08", "2026-03-08 00:00"),
        ("20260105T101500Z", "2026-01-05 10:15"),
        ("20260105T1015", "2026-01-05 10:15"),
        ("20260105T101530.25+0500", "2026-01-05 05:15:30.25"),
        ("20260105", "2026-01-05 00:00"),
        ("2026-01-05T10Z", "2026-01-05 10:00"),
        ("2026-01-05T10:15:00,5Z", "2026-01-05 10:15:00.5"),
        ("2026-01-05T10:15.5", "2026-01-05 10:15:30"),
        ("2026-01-05T10,25-01", "2026-01-05 11:15"),
        ("2026-01-05T24:00", "2026-01-06 00:00"),
        ("2016-12-31T23:59:60Z", "2017-01-01 00:00"),
        ("2026-W01-1T08:00Z", "2025-12-29 08:00"),
        ("2026W537", "2027-01-03 00:00"),
        ("2024-366T08", "2024-12-31 08:00"),
        *[
            (invalid_date, None)
            for invalid_date in (
                "20260230T1015",
                "2026-366",
                "2025-W53-1",
                "2026-W00-1",
                "20261301",
            )
        ],
        *[
            (f"2026-01-05T{invalid_time}", None)
            for invalid_time in ("25", "24:01", "10:60", "10:15:60", "1", "10:15,", "")
        ],
        ("2026-02-30T00:00:00Z", None),
        ("2026-03-08T02:30+99:00", None),
        *[(malformed, None) for malformed in ("2026", "now", " 2026-03-08", "")],
    ],
)
def test_parse_timestamp(evaluate, written, instant):
    assert evaluate(dates.parse_timestamp(lit(written))) == utc(instant)


def test_parse_timestamp_ntz_ignores_utc_offset(evaluate):
    assert evaluate(
        dates.parse_timestamp_ntz(lit("2026-03-08T02:30:00+05:00"))
    ) == datetime(2026, 3, 8, 2, 30)


@pytest.mark.parametrize("amount", ["1.11", "-0.01", "123456789012345678901.23"])
def test_convert_total_preserves_precision(evaluate, amount):
    converted_total = convert_total(
        lit(amount).cast("decimal(29,2)"), lit("281.234567").cast("decimal(18,6)")
    )
    with localcontext(prec=50):
        assert evaluate(converted_total) == Decimal(amount) * Decimal("281.234567")


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ('a,"b, ""c""", d ', ["a", 'b, "c"', " d "]),
        (',"",', [None, None, None]),
        ('a"b,\\,é', ['a"b', "\\", "é"]),
        pytest.param(
            'a,b,"' + '""' * 50_000 + '"', ["a", "b", '"' * 50_000], id="many quotes"
        ),
        *[(malformed, None) for malformed in ("a,b", "a,b,c,", 'a,b,"c', 'a,"b"x,c')],
    ],
)
def test_parse_csv_fields(evaluate, line, fields):
    assert evaluate(text.parse_csv_fields(lit(line), 3)) == fields


def test_normalize_reference_uppercases_ascii_only(evaluate):
    assert evaluate(text.normalize_reference(lit("  aßé z\t "))) == "Aßé Z\t"
