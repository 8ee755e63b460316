"""Incremental tables match a full rebuild, regardless of how events are batched or where a run fails."""

import re
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fareledger.incremental.booking_state import upsert_booking_state
from fareledger.incremental.net_bookings import incremental_net_bookings, update_mart
from fareledger.incremental.reconciliation import (
    build_account_entries,
    incremental_reconciliation,
)
from fareledger.incremental.revenue_journal import (
    revenue_journal,
    find_unbalanced_slices,
)
from fareledger.plans.bookings import to_event_states
from fareledger.plans.models import Models
from fareledger.sources.schemas import GDS, LCC, PAYMENTS
from fareledger.sources.store import Revision, TableStore
from fareledger.sources.tables import ParquetTables
from tests.datasets import (
    make_arrow_table,
    make_input_dataframes,
    collect_sorted_rows,
    write_tables,
)
from tests.rows import LOOKUPS, make_feed_lines, gds, lcc, payment, rate, utc

MAY, JUNE, JULY = (date(2026, month, 1) for month in (5, 6, 7))
FLIGHT_DAY = date(2026, 6, 11)
NEXT_DAY = date(2026, 6, 12)


def patch_second_commit_to_fail():
    original_commit = Revision.commit

    def commit_or_fail(revision, batch=None):
        if revision.number == 2:
            raise OSError
        original_commit(revision, batch)

    return patch.object(Revision, "commit", commit_or_fail)


def test_each_retraction_type_is_logged_once_after_failed_commit(spark, tmp_path):
    tables = {
        **LOOKUPS,
        GDS: [
            gds("moved"),
            gds("moved", "2026-06-02", departs="2026-06-12 09:00"),
            gds("displaced", status="NO", carrier="BB", received="2026-07-05"),
        ],
        LCC: [
            lcc("displaced", carrier="BB"),
            lcc("repriced", "2026-05-02", amount=10, currency="AED"),
            lcc("repriced", "2026-05-01", received="2026-06-20"),
            lcc("unpriced", carrier="MM", amount=None),
            lcc("cancelled", carrier="MM"),
            lcc("cancelled", carrier="MM", received="2026-06-01"),
            lcc("cancelled", "2026-07-01", "DROPPED", carrier="MM"),
        ],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    with patch_second_commit_to_fail(), pytest.raises(OSError):
        incremental_net_bookings(spark, data_dir, output_dir)
    for _ in range(2):
        assert collect_sorted_rows(
            incremental_net_bookings(spark, data_dir, output_dir).drop("net_pax")
        ) == [
            (MAY, "insert", "AA", FLIGHT_DAY, 1, 1000),
            (MAY, "insert", "BB", FLIGHT_DAY, 1, 1000),
            (MAY, "insert", "LL", FLIGHT_DAY, 1, 770),
            (MAY, "insert", "MM", FLIGHT_DAY, 2, 1000),
            (JUNE, "delete", "AA", FLIGHT_DAY, None, None),
            (JUNE, "insert", "AA", NEXT_DAY, 1, 1000),
            (JUNE, "update", "LL", FLIGHT_DAY, 1, 765),
            (JULY, "delete", "BB", FLIGHT_DAY, None, None),
            (JULY, "update", "MM", FLIGHT_DAY, 1, None),
        ]


def test_resumed_reconciliation_does_not_double_count_payments(spark, tmp_path):
    tables = {
        **LOOKUPS,
        GDS: [
            *[gds("back"), gds("back", "2026-06-01", "NO"), gds("back", "2026-07-01")],
            *[gds("gone"), gds("gone", "2026-07-01", "NO")],
            *[
                gds("paid first", received="2026-07-01"),
                gds("paid later"),
                gds("steady"),
            ],
        ],
        PAYMENTS: [
            payment("1", "paid first"),
            payment("2", "paid later", at="2026-06-03"),
            payment("3", "steady", status="FAILED", at="2026-07-03"),
        ],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    with patch_second_commit_to_fail(), pytest.raises(OSError):
        incremental_reconciliation(spark, data_dir, output_dir)
    report = incremental_reconciliation(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        report, "booking_ref", "net_settled_pkr", "last_changed_month"
    ) == [
        ("back", 0, JULY),
        ("paid first", 1000, JULY),
        ("paid later", 1000, JUNE),
        ("steady", 0, MAY),
    ]


def test_account_entries_prune_gds_itinerary_columns(
    spark, empty_dir, configured, capsys
):
    configured({"spark.sql.maxMetadataStringLength": "2000"})
    build_account_entries(ParquetTables(spark, empty_dir)).explain()
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", capsys.readouterr().out))
    assert "fare" in read_schemas and not re.search(
        r"segments|flight_no|origin|destination|departure_local", read_schemas
    )


def test_reconciliation_matches_rebuild_for_tied_events_with_different_itineraries(
    spark, tmp_path
):
    tables = {
        **LOOKUPS,
        GDS: [
            gds("G", fare=(1, 1, "PKR"), departs="2026-06-13 09:00"),
            gds("G", departs="2026-06-12 09:00"),
            gds("G"),
        ],
        LCC: [lcc("L", amount=7, route="ZZZ-KHI"), lcc("L", amount=9, route="AAA-KHI")],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    report = incremental_reconciliation(spark, data_dir).drop("last_changed_month")
    assert collect_sorted_rows(report, "booking_ref", "fare_amount_pkr") == [
        ("G", 1000),
        ("L", 7),
    ]
    assert collect_sorted_rows(report) == collect_sorted_rows(
        Models.open(spark, data_dir).payment_reconciliation
    )


def test_reconciliation_resumes_partial_month(spark, tmp_path):
    payments = [payment("1", "G", 400), payment("2", "G", 600, at="2026-05-20")]
    for payment_count, expected_settled in [(1, 400), (2, 1000)]:
        data_dir = write_tables(
            tmp_path / str(payment_count),
            {**LOOKUPS, GDS: [gds("G")], PAYMENTS: payments[:payment_count]},
        )
        report = incremental_reconciliation(spark, data_dir, str(tmp_path / "out"))
        assert collect_sorted_rows(report, "net_settled_pkr") == [(expected_settled,)]


@pytest.mark.parametrize("as_new_files", [False, True])
def test_lagging_source_and_equal_timestamps_do_not_drop_rows(
    spark, tmp_path, as_new_files
):
    late_payment = payment("1", "G", 600, at="2026-05-01 11:00")
    tied_payment = payment("2", "G", 200, at="2026-05-01 12:00")
    data_dir = write_tables(
        tmp_path / "in", {**LOOKUPS, GDS: [gds("G", "2026-05-01 12:00")]}
    )
    payments_path = tmp_path / "in" / "payments.parquet"
    all_payments = []
    if as_new_files:
        payments_path.unlink()
        payments_path.mkdir()
    for i, (batch, expected_difference) in enumerate(
        [([tied_payment], -800), ([late_payment, tied_payment], 0), ([], 0)]
    ):
        all_payments += batch
        rows, file_path = (
            (batch, payments_path / f"[{i}] of may.parquet")
            if as_new_files
            else (all_payments, payments_path)
        )
        pq.write_table(make_arrow_table(PAYMENTS, rows), file_path)
        report = incremental_reconciliation(spark, data_dir, str(tmp_path / "out"))
        assert collect_sorted_rows(report, "difference_pkr") == [(expected_difference,)]


def test_mart_and_reconciliation_match_rebuild_after_lookup_changes(spark, tmp_path):
    tables = {
        **LOOKUPS,
        GDS: [
            gds("A", "2026-05-03", fare=(9, 1, "USD")),
            gds("B"),
            gds("shared"),
            gds("waiting", status="WAIT"),
        ],
        LCC: [
            lcc("shared", carrier="AA", amount=7),
            lcc("L", "2026-05-02", currency="AED"),
            lcc("Z", route="NOZ-KHI"),
        ],
        PAYMENTS: [payment("1", "L", 3, "USD")],
    }
    late_rate = rate("2026-05-03", "USD", 282)
    corrected_rate = rate("2026-05-02", "USD", 300)
    changes = [
        {},
        {
            "fx_rates": [*LOOKUPS["fx_rates"], late_rate],
            GDS: [*tables[GDS], gds("A", "2026-05-04", "NO")],
        },
        {
            "fx_rates": [*LOOKUPS["fx_rates"][:-1], corrected_rate],
            "airlines": [dict(airline_code="AA", feed=LCC), *LOOKUPS["airlines"][1:]],
            "airports": [
                *LOOKUPS["airports"][:-1],
                dict(iata_code="NOZ", timezone="UTC"),
            ],
        },
        {
            "status_codes": [
                {**code, "canonical_status": "CONFIRMED"}
                for code in LOOKUPS["status_codes"]
            ]
        },
    ]
    mart_store = TableStore(spark, str(tmp_path / "mart"))
    for i, change in enumerate(changes):
        tables |= change
        data_dir = write_tables(tmp_path / str(i), tables)
        incremental_net_bookings(spark, data_dir, mart_store.root)
        report = incremental_reconciliation(spark, data_dir, str(tmp_path / "report"))
        rebuilt = Models.open(spark, data_dir)
        assert collect_sorted_rows(
            mart_store.read("net_bookings_mart")
        ) == collect_sorted_rows(rebuilt.net_bookings_mart)
        assert collect_sorted_rows(
            report.drop("last_changed_month")
        ) == collect_sorted_rows(rebuilt.payment_reconciliation)


def test_journal_records_each_cause_once_after_failed_commit(spark, tmp_path):
    change = dict(
        change_id=1,
        lookup_name="fx_rates",
        changed_at=utc("2026-06-30"),
        **rate("2026-05-01", "AED", 80),
    )
    events = [
        lcc("L", amount=10, currency="AED"),
        lcc("L", "2026-06-02", amount=20, currency="AED"),
        lcc("steady"),
    ]
    tables = {
        **LOOKUPS,
        LCC: [*events, lcc("L", "2026-07-01", "DROPPED")],
        "reference_changes": [change],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    with patch_second_commit_to_fail(), pytest.raises(OSError):
        revenue_journal(spark, data_dir, output_dir)
    journal = revenue_journal(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        journal, "batch_month", "cause", "pnr", "entry", "revenue_pkr"
    ) == [
        (MAY, "events", "L", "posting", 765),
        (MAY, "events", "steady", "posting", 1000),
        (JUNE, "events", "L", "posting", 1530),
        (JUNE, "events", "L", "reversal", -765),
        (JUNE, "lookups", "L", "posting", 1600),
        (JUNE, "lookups", "L", "reversal", -1530),
        (JULY, "events", "L", "reversal", -1600),
    ]
    partial_journal = journal.filter("cause = 'events'")
    mart = Models.open(spark, data_dir).net_bookings_mart
    assert collect_sorted_rows(find_unbalanced_slices(partial_journal, mart)) == [
        ("LL", FLIGHT_DAY, 0, 0, -70)
    ]


_references = st.sampled_from(["A", "B", "C", None])
_times = st.sampled_from(["2026-05-01", "2026-05-02", "2026-05-03", None])
_carriers = st.sampled_from(["AA", "LL", None])
_batches = st.fixed_dictionaries(
    {
        GDS: st.lists(
            st.builds(
                gds, _references, _times, st.sampled_from(["OK", "NO"]), _carriers
            ),
            min_size=2,
        ),
        LCC: st.lists(
            st.builds(
                lcc,
                _references,
                _times,
                carrier=_carriers,
                currency=st.sampled_from(["AED", None]),
            )
        ),
    }
)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(_batches, min_size=3, max_size=3))
def test_mart_matches_rebuild_for_any_batch_sequence(spark, batches):
    store = TableStore(spark)
    for batch in batches:
        revision = store.begin()
        tables = make_input_dataframes(spark, **batch)
        update_mart(
            revision,
            to_event_states(tables),
            tables,
            lit(revision.number).alias("batch"),
        )
        revision.commit()
    full_inputs = make_input_dataframes(
        spark,
        **{
            feed: [event for batch in batches for event in batch[feed]]
            for feed in (GDS, LCC)
        },
    )
    assert collect_sorted_rows(store.read("net_bookings_mart")) == collect_sorted_rows(
        Models(full_inputs).net_bookings_mart
    )


def test_backfill_breaks_ties_on_raw_values_and_is_idempotent(spark, tmp_path):
    def make_json_line(pnr, day, base, tax):
        fare = f'{{"base": {base}, "tax": {tax}, "currency": "AED"}}'
        common_fields = '"status": "OK", "carrier": "AA", "pax_count": 1'
        return f'{{"pnr": "{pnr}", "record_created_utc": "{day}T10:00:00Z", {common_fields}, "fare": {fare}}}'

    # The last line is intentionally truncated.
    lines = [
        make_json_line("tie lost", "2026-05-01", 899, 999),
        make_json_line("older", "2026-04-01", 1, 1),
        make_json_line("new", "2026-05-01", 1, 1),
        "{",
    ]
    tables = {
        **LOOKUPS,
        GDS: [gds("tie lost"), gds("older")],
        "feed_lines": make_feed_lines({(GDS, "late.json"): lines}),
    }
    data_dir = write_tables(tmp_path / "in", tables)
    store = TableStore(spark, str(tmp_path / "out"))

    first_run, rerun = (
        upsert_booking_state(spark, data_dir, store.root) for _ in range(2)
    )
    assert collect_sorted_rows(first_run, "pnr", "fare_amount", "action") == [
        ("new", 2, "inserted"),
        ("older", 1000, "updated"),
        ("tie lost", 1000, "unchanged"),
    ]
    assert collect_sorted_rows(rerun) == collect_sorted_rows(
        first_run.withColumn("action", lit("unchanged"))
    )
    assert store.begin().read("booking_state_versions", slice(-1, None)).count() == 0
    assert collect_sorted_rows(store.read("rejected_lines"), "line_no", "reason") == [
        (4, "malformed")
    ]
