"""Check report output against hand-calculated values at the boundaries of each business rule."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from fareledger.catalog import QUERIES
from fareledger.sources.schemas import GDS, LCC, PAYMENTS, REFERENCE_DATA
from tests.datasets import collect_sorted_rows, write_tables
from tests.rows import AGENCY, LOOKUPS, gds, lcc, leg, payment, rate, utc

MAY_1, MAY_2, MAY_3 = (date(2026, 5, day) for day in (1, 2, 3))


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, *columns, **tables):
        return collect_sorted_rows(
            QUERIES[name](spark, write_tables(tmp_path, {**LOOKUPS, **tables})),
            *columns,
        )

    return run_report


def test_feed_profile(report):
    assert report("feed_profile", **AGENCY) == [
        (
            GDS,
            6,
            4,
            0,
            0,
            0,
            2,
            1,
            1,
            0,
            0,
            1,
            utc("2026-05-01 10:00"),
            utc("2026-05-01 12:00"),
        ),
        (
            LCC,
            4,
            4,
            1,
            1,
            1,
            3,
            0,
            0,
            0,
            0,
            1,
            utc("2026-05-01 10:00"),
            utc("2026-05-02"),
        ),
    ]


def test_difference_of_exactly_one_rupee_is_within_tolerance(report):
    paid_amounts = {
        "within": 1001,
        "over": "1001.01",
        "under": "998.99",
        "double": 2000,
        "assumed": 2000,
    }
    tables = {
        GDS: [gds(pnr) for pnr in ("within", "over", "under", "double", "unpaid")],
        LCC: [lcc("assumed", currency=None)],
        PAYMENTS: [payment(pnr, pnr, amount) for pnr, amount in paid_amounts.items()],
    }
    assert report("variance_causes", **tables) == [
        (GDS, "double_capture", 1, 1000, 1000),
        (GDS, "other", 2, 0, Decimal("2.02")),
        (LCC, "defaulted_currency", 1, 1000, 1000),
    ]


def test_tie_at_rank_twenty_is_broken_by_booking_ref(report):
    paid_amounts = {
        **{f"G{n:02}": 1100 - n for n in range(19)},
        "tie b": 1005,
        "tie a": 995,
    }
    tables = {
        GDS: list(map(gds, paid_amounts)),
        PAYMENTS: [payment(pnr, pnr, amount) for pnr, amount in paid_amounts.items()],
    }
    expected = [*[(n + 1, f"G{n:02}", 100 - n) for n in range(19)], (20, "tie a", -5)]
    assert (
        report(
            "largest_variances",
            "variance_rank",
            "booking_ref",
            "difference_pkr",
            **tables,
        )
        == expected
    )


def test_double_captures_exclude_redelivered_payments(report):
    payments = [
        payment("a", "G"),
        payment("a", "G"),
        payment("b", "G"),
        payment("c", "G", at="2026-05-02"),
    ]
    payments += [
        payment("d", "G", 5),
        payment("e", "G", 5),
        payment("f", "G", 5, "AED"),
        payment("g", "G", status="X"),
    ]
    columns = ["payment_id", "previous_payment_id", "equals_fare"]
    actual = report(
        "double_captures", *columns, gds_bookings=[gds("G")], payments=payments
    )
    assert actual == [("b", "a", True), ("c", "b", True), ("e", "d", False)]


def test_fx_effects_distinguish_mixed_currencies_from_rate_changes(report):
    payments = [
        payment("1", "L", 10, "AED", at="2026-05-02"),
        payment("2", "L", 100, status="REFUNDED"),
    ]
    payments += [payment("3", "M", 10, "AED", at="2026-05-03")]
    bookings = [lcc(pnr, amount=10, currency="AED") for pnr in "LM"]
    assert report(
        "settlement_fx_effects", lcc_bookings=bookings, payments=payments
    ) == [
        ("L", LCC, -90, 665, 670, -755, 5),
        ("M", LCC, 765, 765, None, 0, None),
    ]


def test_daily_cash_splits_at_midnight_and_carries_running_total_over_missing_rate(
    report,
):
    transactions = [
        (10, "CAPTURED", "2026-05-01 23:59:59.999999"),
        (4, "REFUNDED", "2026-05-02"),
        (9, "FAILED", "2026-05-02"),
    ]
    transactions += [(1, "CAPTURED", "2026-05-03"), (7, "CAPTURED", None)]
    payments = [
        payment("p", "G", amount, "AED", status, event_time)
        for amount, status, event_time in transactions
    ]
    assert report("cash_received_daily", payments=payments) == [
        (MAY_1, "AED", 10, 0, 765, 765),
        (MAY_2, "AED", 0, 4, -308, 457),
        (MAY_3, "AED", 1, 0, None, 457),
    ]


def test_every_payment_is_allocated_once(report):
    assert report("payment_allocation", **AGENCY) == [
        ("cancelled", "PKR", 2, 1000, 1000),
        ("orphan", "PKR", 1, 1, 0),
        ("reconciled", "AED", 2, 1000, 0),
        ("reconciled", "PKR", 3, 15000, 5000),
        ("reconciled", "USD", 1, 130, 0),
    ]


def test_refund_is_outstanding_per_currency_until_fully_paid(report):
    bookings = [
        gds("owed", "2026-05-02 23:59", "NO"),
        gds("settled", status="NO"),
        gds("confirmed"),
    ]
    payments = [payment(booking["pnr"], booking["pnr"]) for booking in bookings]
    payments += [
        payment("1", "owed", "999.99", status="REFUNDED"),
        payment("2", "owed", 5, "AED", "REFUNDED"),
    ]
    payments += [payment("3", "settled", status="REFUNDED", received="2026-05-10")]
    columns = ["pnr", "currency", "outstanding", "days_open"]
    actual = report(
        "refunds_outstanding", *columns, gds_bookings=bookings, payments=payments
    )
    assert actual == [("owed", "PKR", Decimal("0.01"), 8)]


def test_age_bands_end_at_7_30_and_90_days(report):
    booking_date_by_age = {
        age: str(date(2026, 6, 11) - timedelta(age))
        for age in (0, 7, 8, 30, 31, 90, 91)
    }
    bookings = [
        gds(day, day, fare=(age, 0, "PKR")) for age, day in booking_date_by_age.items()
    ]
    tables = {
        GDS: [
            *bookings,
            gds("flown", booking_date_by_age[7], departs="2026-06-10 23:59"),
        ],
        PAYMENTS: [payment("p", "other", received="2026-06-11 23:59")],
        "fx_rates": [rate(day, "PKR", 1) for day in booking_date_by_age.values()],
    }
    assert report(
        "unpaid_bookings_aging",
        "age_band",
        "departed",
        "bookings",
        "unpaid_pkr",
        **tables,
    ) == [
        ("0-7", False, 2, 7),
        ("0-7", True, 1, 1000),
        ("31-90", False, 2, 121),
        ("8-30", False, 2, 38),
        ("91+", False, 1, 91),
    ]


def test_event_received_at_monday_midnight_counts_in_next_weekly_snapshot(report):
    events = [
        gds("A", received="2026-05-03 23:59:59.999999"),
        gds("B", received="2026-05-04", pax_count=2),
    ]
    events += [gds("A", "2026-05-18", "NO")]
    assert report("weekly_net_position", gds_bookings=events) == [
        (date(2026, 5, 4), "AA", 1, 1, 1000),
        (date(2026, 5, 11), "AA", 2, 3, 2000),
        (date(2026, 5, 18), "AA", 2, 3, 2000),
        (date(2026, 5, 25), "AA", 1, 2, 1000),
    ]


def test_bridge_reconciles_gross_to_net(report):
    events = [
        gds(code, status=code, fare=(2**n, 0, "PKR"))
        for n, code in enumerate(["OK", "NO", "WAIT", "??"])
    ]
    assert report(
        "gross_to_net_bridge",
        gds_bookings=[*events, gds("no rate", "2026-04-30 23:59:59")],
    ) == [
        ("AA", date(2026, 4, 1), 1, 0, 0, 0, 1, 0, 0, 0, 0, 0),
        ("AA", MAY_1, 4, 1, 1, 1, 1, 15, 2, 4, 8, 1),
    ]


def test_version_is_valid_until_tracked_column_changes(report):
    events = [
        gds("G", "2026-05-01", "WAIT"),
        gds("G", "2026-05-02", "WAIT", carrier="BB"),
        gds("G", None, "NO"),
    ]
    events += [
        gds("G", "2026-05-03", "NO"),
        gds("G", "2026-05-03"),
        gds("G", "2026-05-04", pax_count=2),
    ]
    columns = [
        "version_no",
        "valid_from",
        "valid_to",
        "canonical_status",
        "previous_status",
        "pax_count",
    ]
    assert report("booking_state_history", *columns, gds_bookings=events) == [
        (1, utc("2026-05-01"), utc("2026-05-03"), "PENDING", None, 1),
        (2, utc("2026-05-03"), utc("2026-05-04"), "CONFIRMED", "PENDING", 1),
        (3, utc("2026-05-04"), None, "CONFIRMED", "CONFIRMED", 2),
    ]


def test_cross_feed_comparison_reports_each_deduplication_outcome(report):
    carriers = {
        "both": ("AA", "LL"),
        "gds": ("AA", "AA"),
        "lcc": ("LL", "LL"),
        "neither": ("LL", "AA"),
    }
    tables = {
        GDS: [
            gds("alone"),
            *[
                gds(outcome, carrier=gds_carrier)
                for outcome, (gds_carrier, _) in carriers.items()
            ],
        ],
        LCC: [
            lcc(outcome, carrier=lcc_carrier, passengers=len(outcome) - 2)
            for outcome, (_, lcc_carrier) in carriers.items()
        ],
    }
    expected = [
        (outcome, *carrier_pair, outcome, True, False, len(outcome) == 3, True)
        for outcome, carrier_pair in carriers.items()
    ]
    assert report("cross_feed_comparison", **tables) == expected


def test_totals_under_each_dedup_rule(report):
    tables = {
        GDS: [gds("X", carrier="LL")],
        LCC: [lcc("X", amount=10), lcc("Y", amount=1)],
    }
    assert report("dedup_rule_impact", **tables) == [
        ("home_feed", "LL", 2, 2, 11),
        ("keep_both", "LL", 3, 3, 1011),
        ("prefer_gds", "LL", 2, 2, 1001),
    ]


def test_fare_with_defaulted_currency_is_repriced_in_first_capture_currency(report):
    payments = [
        payment("1", "L", 10, "USD", at=None),
        payment("2", "L", 10, "USD", "FAILED", "2026-05-01"),
    ]
    payments += [
        payment("3", "L", 10, "AED"),
        payment("4", "L", 10, "USD", at="2026-05-02"),
    ]
    bookings = [
        lcc("L", amount=10, currency=None),
        lcc("unpaid", amount=10, currency=None),
        lcc("stated"),
    ]
    assert report(
        "defaulted_currency_impact", lcc_bookings=bookings, payments=payments
    ) == [
        ("L", "LL", 10, 10, "AED", 765, 755),
        ("unpaid", "LL", 10, 10, None, None, None),
    ]


def test_defects_are_counted_per_client_and_week(report):
    events = [
        lcc(
            "A", "2026-05-03 23:59:59", src="app", departure_utc=10**11, route="khi-dxb"
        )
    ]
    events += [
        lcc("A", "2026-05-04", src="app", departure_utc=10**11 + 1, currency=None)
    ] * 2
    assert report(
        "lcc_defects_by_client", lcc_bookings=[*events, lcc("B", None, route=None)]
    ) == [
        ("app", date(2026, 4, 27), 1, 0, 0, 1),
        ("app", date(2026, 5, 4), 2, 2, 2, 0),
        (None, None, 1, 0, 0, 1),
    ]


def test_reports_unmapped_status_codes_and_affected_bookings(report):
    events = [gds("lost"), gds("lost", "2026-05-02", "ok"), gds("never", status="ok")]
    events += [gds("back", status="ok"), gds("back", "2026-05-02")]
    actual = report(
        "check_unmapped_status",
        gds_bookings=events,
        lcc_bookings=[lcc("L", state=None)],
    )
    assert actual == [(GDS, "ok", 3, 2, 1), (LCC, None, 1, 1, 0)]


def test_flags_events_with_both_or_neither_itinerary_shape(report):
    legs = [leg(2, "DXB", "LHR", None), leg(1, "KHI", "DXB", None)]
    events = [gds("flat"), gds("nested", segments=legs), gds("neither", segments=[])]
    events += [gds("both", segments=legs, origin="KHI", destination="LHR")]
    actual = report(
        "check_shape_conflicts", "pnr", "shape", "differing_fields", gds_bookings=events
    )
    assert actual == [("both", "both", 1), ("neither", "neither", 0)]


def test_only_corrections_after_cursor_restate_mart(report):
    def make_change(change_id, lookup_name, changed_at, **row):
        return dict(
            change_id=change_id,
            lookup_name=lookup_name,
            changed_at=utc(changed_at),
            **row,
        )

    tables = {
        LCC: [
            lcc("L", amount=10, currency="AED"),
            lcc("M", carrier="MM", route="DXB-KHI"),
            lcc("N", carrier="NN"),
        ],
        "ingest_cursors": [
            dict(source_name=REFERENCE_DATA, last_processed_at=utc("2026-05-05"))
        ],
        "reference_changes": [
            make_change(1, "fx_rates", "2026-05-05", **rate("2026-05-01", "PKR", 2)),
            make_change(2, "fx_rates", "2026-05-06", **rate("2026-05-01", "AED", 80)),
            make_change(
                3, "airports", "2026-05-06", iata_code="DXB", timezone="America/Chicago"
            ),
        ],
    }
    columns = [
        "airline_code",
        "departure_date_local",
        "change",
        "old_revenue_pkr",
        "new_revenue_pkr",
    ]
    assert report("restate_after_reference_sync", *columns, **tables) == [
        ("LL", date(2026, 6, 11), "update", 765, 800),
        ("MM", date(2026, 6, 10), "insert", None, 1000),
        ("MM", date(2026, 6, 11), "delete", 1000, None),
    ]


def test_row_exactly_one_day_behind_cursor_needs_two_day_lookback(report):
    late_event_times = [
        "2026-05-03 12:00:01",
        "2026-05-03 12:00",
        "2026-05-02 12:00:00.000001",
        "2026-05-02 12:00",
        "2026-04-29",
    ]
    payments = [payment("p", "G", at="2026-05-03 12:00", received="2026-05-04 02:00")]
    payments += [
        payment("late", "G", at=event_time, received="2026-05-04 02:00:01")
        for event_time in late_event_times
    ]
    expected = [(PAYMENTS, 1, 2, 0.5), (PAYMENTS, 2, 3, 0.75), (PAYMENTS, 5, 4, 1)]
    assert report("lookback_recovery", payments=payments) == expected
