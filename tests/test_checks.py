"""Tests for data quality checks. Each is also run on invalid input, since an empty result does not prove it works."""

import pytest

from fareledger.operators.checks import run_checks
from fareledger.plans.models import StoredModels
from fareledger.plans.net_bookings import aggregate_net_metrics
from fareledger.quality.audits import check_composite_keys, check_zone_coverage
from fareledger.quality.suite import build_checks, check_not_null
from fareledger.sources.schemas import GDS, LCC
from tests.datasets import (
    make_input_dataframes,
    collect_sorted_rows,
    collect_sorted_values,
    write_tables,
)
from tests.rows import AGENCY, LOOKUPS, gds, lcc, payment

EXPECTED_WARNINGS = {
    "defaulted_currency": (1, "WARN"),
    "settlement_tolerance": (1, "WARN"),
}


def get_non_passing_checks(models):
    summary = run_checks(build_checks(models))
    assert len(summary) == 22
    return {
        name: (failures, result)
        for name, _, failures, result in summary
        if result != "PASS"
    }


def with_extra_rows(**extra_rows):
    return {name: rows + extra_rows.get(name, []) for name, rows in AGENCY.items()}


def test_valid_data_produces_only_warnings(spark):
    assert (
        get_non_passing_checks(StoredModels(make_input_dataframes(spark, **AGENCY)))
        == EXPECTED_WARNINGS
    )


def test_invalid_inputs_fail_expected_checks(spark):
    invalid_tables = with_extra_rows(
        gds_bookings=[
            gds(None),
            gds("twice"),
            gds("blank", None, carrier=None, pax_count=None, departs=None),
        ],
        lcc_bookings=[lcc(None, carrier="AA"), lcc("twice", carrier="??")],
        payments=[payment(None, None), payment("p7", "XX")],
        airlines=[{}, {"airline_code": "ZZ"}],
        airports=[{}, {"iata_code": "NOZ"}],
    )
    key_columns = ["payments.payment_id", "airports.iata_code", "airlines.airline_code"]
    errors = [
        *[
            f"{check}:{column}"
            for check in ("not_null", "unique")
            for column in key_columns
        ],
        "not_null:payments.booking_ref",
        "not_null:gds_bookings.pnr",
        "not_null:lcc_bookings.booking_reference",
        "not_null:net_bookings_mart.airline_code",
        "not_null:net_bookings_mart.departure_date_local",
        "not_null:net_bookings_mart.net_pax",
        "not_null:net_bookings_mart.net_revenue_pkr",
        "airline_relationship",
        "cross_feed_double_count",
        "fx_complete",
    ]
    assert get_non_passing_checks(
        StoredModels(make_input_dataframes(spark, **invalid_tables))
    ) == {**dict.fromkeys(errors, (1, "ERROR")), **EXPECTED_WARNINGS}


@pytest.mark.parametrize("status", ["CANCELLED", "PENDING"])
def test_detects_unconfirmed_bookings_in_mart(spark, status):
    models = StoredModels(make_input_dataframes(spark, **AGENCY))
    models.net_bookings_mart = aggregate_net_metrics(
        models.bookings_fx_converted.replace(status, "CONFIRMED")
    )
    assert get_non_passing_checks(models) == {
        f"{status.lower()}_leak": (1, "ERROR"),
        **EXPECTED_WARNINGS,
    }


def test_detects_duplicate_key_and_null_booking_count_in_mart(spark):
    models = StoredModels(make_input_dataframes(spark, **AGENCY))
    mart_df = models.net_bookings_mart
    models.net_bookings_mart = mart_df.union(
        mart_df.filter("airline_code = 'NN'").replace(1, None, "net_confirmed_bookings")
    )
    errors = ["composite_unique", "not_null:net_bookings_mart.net_confirmed_bookings"]
    assert get_non_passing_checks(models) == {
        **dict.fromkeys(errors, (1, "ERROR")),
        **EXPECTED_WARNINGS,
    }


def test_rows_failing_not_null_check_are_queryable(spark, tmp_path):
    check_not_null(
        spark, write_tables(tmp_path, with_extra_rows(payments=[payment("lost", None)]))
    )
    assert collect_sorted_values(
        spark.table("not_null_payments_booking_ref"), "payment_id"
    ) == ["lost"]


def test_detects_duplicate_lookup_keys(spark, tmp_path):
    tables_with_duplicates = with_extra_rows(
        fx_rates=LOOKUPS["fx_rates"][:1], status_codes=LOOKUPS["status_codes"][:1]
    )
    assert collect_sorted_rows(
        check_composite_keys(spark, write_tables(tmp_path, tables_with_duplicates))
    ) == [
        ("fx_rates", "PKR", "2026-05-01", 2),
        ("status_codes", GDS, "OK", 2),
    ]


def test_reports_reason_for_each_missing_timezone(spark, tmp_path):
    tables_with_missing_timezones = with_extra_rows(
        gds_bookings=[gds("A", origin="NOZ")],
        lcc_bookings=[lcc("B", route="khi"), lcc("C", route=None)],
    )
    assert collect_sorted_rows(
        check_zone_coverage(
            spark, write_tables(tmp_path, tables_with_missing_timezones)
        )
    ) == [
        (GDS, "NOZ", "no_zone", 1, 0),
        (LCC, "khi", "unknown_airport", 1, 1),
        (LCC, None, "no_origin", 1, 1),
    ]
