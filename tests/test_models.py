"""Business rule tests for the booking models and reconciliation, on datasets small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareledger.plans.models import Models
from fareledger.plans.queries import net_bookings_mart, orphaned_payments
from fareledger.plans.staging import explode_itinerary_legs
from fareledger.sources.schemas import GDS, LCC
from fareledger.sources.store import TableStore
from tests.datasets import (
    make_input_dataframes,
    collect_sorted_rows,
    collect_sorted_values,
    write_tables,
)
from tests.rows import AGENCY, AGENCY_MART, gds, lcc, leg, payment, utc


@pytest.fixture(scope="module")
def models(spark):
    return lambda **rows: Models(make_input_dataframes(spark, **rows))


def test_net_bookings_mart(models):
    assert collect_sorted_rows(models(**AGENCY).net_bookings_mart) == AGENCY_MART


def test_payment_reconciliation(models):
    report = models(**AGENCY).payment_reconciliation
    assert collect_sorted_rows(
        report, "booking_ref", "net_settled_pkr", "difference_pkr", "has_any_captured"
    ) == [
        ("G1", Decimal("36416.04928"), 0, True),
        ("G2", 0, -23000, False),
        ("L1", 76500, 38250, True),
        ("L2", 10000, -5000, True),
        ("L3", 0, -56300, False),
    ]


def test_stored_mart_is_sorted_and_overwritten_on_rerun(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {**AGENCY, GDS: [gds("G0", carrier=None), *AGENCY[GDS]]}
    )
    expected = [*AGENCY_MART, (None, date(2026, 6, 11), 1, 1, 1000)]
    for _ in range(2):
        assert (
            net_bookings_mart(spark, data_dir, str(tmp_path / "out")).collect()
            == expected
        )
    assert (
        collect_sorted_rows(
            TableStore(spark, str(tmp_path / "out")).read("net_bookings_mart")
        )
        == expected
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(
                st.none() | st.integers(0, 3), st.sampled_from([None, "A", "B", "a"])
            )
        ),
        min_size=8,
    )
)
def test_first_leg_uses_lowest_numbered_segment_with_non_null_field(models, journeys):
    events = [
        gds(
            f"{i:04d}",
            segments=[leg(seq, origin, None, None) for seq, origin in journey],
        )
        for i, journey in enumerate(journeys)
    ]
    expected_origins = [
        min((pair for pair in journey if None not in pair), default=(None, None))[1]
        for journey in journeys
    ]
    staged = collect_sorted_rows(
        models(gds_bookings=events).stage_gds_bookings, "pnr", "origin", "leg_count"
    )
    assert [row[1:] for row in staged] == [
        (origin, max(len(legs), 1)) for origin, legs in zip(expected_origins, journeys)
    ]


def test_top_level_values_override_segment_values_per_field(models):
    staged = models(
        gds_bookings=[gds("G", segments=[leg(1, "DXB", "LHR", None)], origin="KHI")]
    ).stage_gds_bookings
    assert collect_sorted_rows(staged, "origin", "destination") == [("KHI", "LHR")]


def test_legs_are_numbered_in_travel_order_with_nulls_last(spark):
    segments = [
        leg(None, "D", "E", "2026-06-01"),
        leg(20, "C", "D", None),
        leg(20, "B", "C", "2026-06-12"),
        leg(10, "A", "B", None),
    ]
    legs = explode_itinerary_legs(
        make_input_dataframes(
            spark, gds_bookings=[gds("G", segments=segments), gds("H")]
        )[GDS]
    )
    assert collect_sorted_rows(
        legs, "pnr", "leg_no", "origin", "journey_destination"
    ) == [
        *[("G", leg_no, origin, "E") for leg_no, origin in enumerate("ABCD", 1)],
        ("H", 1, "KHI", "DXB"),
    ]


def test_latest_state_uses_entire_latest_event_and_breaks_ties_deterministically(
    models,
):
    events = [
        gds("G", None, pax_count=9),
        gds("G", "2026-05-01", pax_count=8),
        gds("G", "2026-05-02", "NO", pax_count=7),
        gds("G", "2026-05-02", "OK", pax_count=None),
        gds(None, pax_count=1),
        gds(None, pax_count=2),
    ]
    for input_events in (events, events[::-1], events * 2):
        latest = models(gds_bookings=input_events).gds_latest_state
        assert collect_sorted_rows(
            latest, "pnr", "booking_made_at", "canonical_status", "pax_count"
        ) == [
            ("G", utc("2026-05-01"), "CONFIRMED", None),
            (None, utc("2026-05-01 10:00"), "CONFIRMED", 2),
        ]


def test_unknown_latest_status_does_not_fall_back(models):
    result = models(
        gds_bookings=[gds("G"), gds("G", "2026-05-02", "ok"), gds("H", status="BOOKED")]
    )
    assert collect_sorted_values(result.booking_copies, "canonical_status") == [
        None,
        None,
    ]
    assert collect_sorted_rows(result.net_bookings_mart) == []


def test_only_null_lcc_currency_is_defaulted(spark):
    lcc_events = [lcc("L1", currency=None), lcc("L2", currency="")]
    tables = make_input_dataframes(
        spark, gds_bookings=[gds("G", fare=(1, 1, None))], lcc_bookings=lcc_events
    )
    copies = Models(tables, default_currency="AED").booking_copies
    assert collect_sorted_rows(
        copies, "pnr", "fare_currency", "currency_was_defaulted"
    ) == [
        ("G", None, False),
        ("L1", "AED", True),
        ("L2", "", False),
    ]


def test_routes_split_without_trimming(models):
    events = [
        lcc(str(i), route=route)
        for i, route in enumerate(["KHI", "A-B-C", " a - b", None])
    ]
    parsed_routes = collect_sorted_rows(
        models(lcc_bookings=events).lcc_latest_state, "pnr", "origin", "destination"
    )
    assert parsed_routes == [
        ("0", "KHI", ""),
        ("1", "A", "B"),
        ("2", " a ", " b"),
        ("3", None, None),
    ]


def test_deduplication_checks_each_record_against_its_carriers_primary_feed(models):
    carriers = {
        "home": "AA AA",
        "unknown": "?? ??",
        "homeless": "ZZ ZZ",
        "own": "AA LL",
        "swapped": "LL AA",
        None: "LL LL",
    }
    result = models(
        gds_bookings=[gds(pnr, carrier=pair[:2]) for pnr, pair in carriers.items()],
        lcc_bookings=[
            lcc("alone", carrier="AA"),
            *[lcc(pnr, carrier=pair[3:]) for pnr, pair in carriers.items()],
        ],
    )
    assert collect_sorted_rows(result.bookings_deduped, "pnr", "source_feed") == [
        ("alone", LCC),
        ("home", GDS),
        *[(pnr, feed) for pnr in ("homeless", "own", "unknown") for feed in (GDS, LCC)],
        (None, LCC),
    ]


def test_only_lcc_bookings_require_timezone_for_local_departure_date(models):
    result = models(
        gds_bookings=[gds("G", origin="NOZ")], lcc_bookings=[lcc("L", route="NOZ-KHI")]
    )
    assert collect_sorted_values(
        result.bookings_local_departure, "departure_date_local"
    ) == [date(2026, 6, 11), None]


def test_booking_without_fx_rate_or_fare_is_counted_with_null_revenue(models):
    result = models(
        gds_bookings=[
            gds("no rate", "2026-05-03"),
            gds("no tax", fare=(900, None, "PKR")),
        ]
    )
    assert collect_sorted_rows(
        result.bookings_fx_converted, "pnr", "fx_rate_missing"
    ) == [("no rate", True), ("no tax", False)]
    assert collect_sorted_rows(result.net_bookings_mart) == [
        ("AA", date(2026, 6, 11), 2, 2, None)
    ]
    assert collect_sorted_rows(result.payment_reconciliation) == []


def test_settlement_uses_max_currency_code_across_all_payments(models):
    payments = [
        payment("1", "A", "1.11", "AED"),
        payment("2", "A", 5, "USD", "FAILED"),
        payment("3", "B", 1, "XXX"),
    ]
    report = models(
        gds_bookings=[gds("A"), gds("B")], payments=payments
    ).payment_reconciliation
    assert collect_sorted_rows(report, "net_settled_pkr", "difference_pkr") == [
        (Decimal("310.93703616"), Decimal("-689.06296384")),
        (None, None),
    ]


def test_null_booking_references_do_not_match(models):
    result = models(gds_bookings=[gds(None)], payments=[payment("1", None)] * 2)
    assert collect_sorted_rows(
        result.payment_reconciliation, "net_settled_pkr", "has_any_captured"
    ) == [(0, False)]
    assert collect_sorted_values(result.orphaned_payments, "payment_id") == ["1", "1"]


def test_orphaned_payments_can_be_queried_with_sql(spark, tmp_path):
    orphaned_payments(spark, write_tables(tmp_path, AGENCY))
    assert collect_sorted_rows(
        spark.sql("SELECT payment_id FROM orphaned_payments")
    ) == [("p7",)]
