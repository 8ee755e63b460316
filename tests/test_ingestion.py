"""Failure and retry tests for cursor-based ingestion, the reference data sync and the daily job."""

import os
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from fareledger.jobs.daily import DailyJob, days_without_success
from fareledger.jobs.ingest import ingest, land_new_rows
from fareledger.jobs.lookback import catch_up, run_totals
from fareledger.jobs.reference_data import sync_reference_data
from fareledger.jobs.repair import repair_source
from fareledger.sources.landing import LandingZone
from fareledger.sources.schemas import GDS, LCC, PAYMENTS, REFERENCE_DATA
from tests.datasets import (
    make_arrow_table,
    make_input_dataframes,
    collect_sorted_rows,
    collect_sorted_values,
    write_tables,
)
from tests.rows import (
    AGENCY,
    AGENCY_MART,
    LOOKUPS,
    to_epoch_seconds,
    gds,
    lcc,
    leg,
    payment,
    utc,
)

CURSOR = to_epoch_seconds("2026-05-01 12:00") * 1_000_000
EVENTS = [
    gds("old", "2026-05-01 11:00"),
    gds("on the cursor", "2026-05-01 12:00"),
    gds("untimed", None),
    *[
        gds(
            "repeated",
            "2026-05-01 12:00:00.000001",
            segments=[leg(1, "KHI", None, None)],
        )
    ]
    * 3,
    gds("newest", "2026-05-03 00:00", fare=None),
]
NEW = ["newest", "repeated", "repeated", "repeated"]


@pytest.fixture
def zone(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "zone"))
    zone.advance(GDS, CURSOR)
    return zone


@pytest.fixture
def log(spark):
    return lambda events: make_input_dataframes(spark, gds_bookings=events)[GDS]


def test_new_rows_are_ingested_once_into_date_partitions(zone, log):
    assert [ingest(zone, GDS, log(EVENTS)).new_records for _ in range(2)] == [4, 0]
    assert collect_sorted_values(zone.read(GDS), "pnr") == NEW
    assert {"created_date=2026-05-01", "created_date=2026-05-03"} < set(
        os.listdir(zone.folder(GDS))
    )
    assert zone.cursor(GDS) == to_epoch_seconds("2026-05-03") * 1_000_000


def test_failure_between_write_and_cursor_advance_creates_no_duplicates(zone, log):
    land_new_rows(zone, GDS, log(EVENTS))
    assert zone.cursor(GDS) == CURSOR
    assert (
        ingest(zone, GDS, log([*EVENTS, gds("since", "2026-05-02")])).new_records == 1
    )
    assert collect_sorted_values(zone.read(GDS), "pnr") == [*NEW, "since"]


def test_retry_completes_partial_write_preserving_duplicate_counts(zone, log):
    zone.land(log(EVENTS[3:4]), GDS)
    ingest(zone, GDS, log(EVENTS))
    assert collect_sorted_values(zone.read(GDS), "pnr") == NEW


def test_retry_does_not_commit_files_staged_by_killed_write(zone, log):
    staging_dir = Path(
        zone.folder(GDS),
        "_temporary/0/task_202605030200_0001_m_000000/created_date=2026-05-03",
    )
    staging_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(GDS, EVENTS[-1:]), staging_dir / "part-00000.parquet"
    )
    ingest(zone, GDS, log(EVENTS))
    assert collect_sorted_values(zone.read(GDS), "pnr") == NEW


def test_failed_write_does_not_advance_cursor(zone, log):
    with patch.object(zone, "land", side_effect=OSError), pytest.raises(OSError):
        ingest(zone, GDS, log(EVENTS))
    assert zone.cursor(GDS) == CURSOR


def test_lookback_ingests_late_arriving_rows_once(zone, log):
    ingest(zone, GDS, log(EVENTS))
    updated_log = log([*EVENTS, gds("tardy", "2026-05-02 12:00")])
    assert [
        ingest(zone, GDS, updated_log, timedelta(days)).new_records
        for days in (0, 1, 1)
    ] == [0, 1, 0]
    assert collect_sorted_values(zone.read(GDS), "pnr") == [*NEW, "tardy"]


def test_catch_up_with_lookback_resumes_after_success_or_failure(spark, log):
    zone = LandingZone(spark)
    first_event = gds("first", "2026-05-10 12:00")
    late_events = [
        gds("too late", "2026-05-03 12:00"),
        *[gds("in reach", "2026-05-03 12:00:00.000001")] * 2,
        first_event,
    ]
    events = log(
        [
            first_event,
            *[{**event, "received_at": utc("2026-05-12")} for event in late_events],
            gds("next", "2026-05-20"),
        ]
    )
    catch_up(zone, GDS, events, until=date(2026, 5, 11))
    assert collect_sorted_values(zone.read(GDS), "pnr") == ["first"]
    with patch.object(zone, "advance", side_effect=OSError), pytest.raises(OSError):
        catch_up(zone, GDS, events)
    assert [catch_up(zone, GDS, events).new_records for _ in range(2)] == [0, 0]
    assert collect_sorted_rows(run_totals(zone.read(GDS), GDS)) == [
        (date(2026, 5, 11), date(2026, 5, 10), 1, 0, 900, utc("2026-05-10 12:00")),
        (date(2026, 5, 12), date(2026, 5, 3), 2, 2, 1800, utc("2026-05-10 12:00")),
        (date(2026, 5, 12), date(2026, 5, 10), 1, 1, 900, utc("2026-05-10 12:00")),
        (date(2026, 5, 20), date(2026, 5, 20), 1, 0, 900, utc("2026-05-20")),
    ]


def test_interrupted_repair_can_be_retried_and_skips_valid_partitions(zone, log):
    zone.land(
        log([EVENTS[0], EVENTS[0], *EVENTS[4:], gds("never sent", "2026-05-09")]), GDS
    )
    valid_files = zone.read(GDS, date(2026, 5, 3), date(2026, 5, 3)).inputFiles()
    original_move = zone._move_if_present

    def fail_between_moves(folder, destination):
        if "/new/created_date=2026-05-01" in folder:
            raise OSError
        original_move(folder, destination)

    with patch.object(zone, "_move_if_present", fail_between_moves), pytest.raises(
        OSError
    ):
        repair_source(zone, GDS, log(EVENTS))
    assert collect_sorted_rows(repair_source(zone, GDS, log(EVENTS)))[0] == (
        date(2026, 5, 1),
        0,
        5,
        0,
        True,
        5,
    )
    assert (
        collect_sorted_values(repair_source(zone, GDS, log(EVENTS)), "repaired")
        == [False] * 3
    )
    assert collect_sorted_values(zone.read(GDS), "pnr") == sorted(
        event["pnr"] for event in EVENTS
    )
    assert set(valid_files) < set(zone.read(GDS).inputFiles())


def test_out_of_range_epochs_are_counted_and_logged(spark, zone, caplog):
    zone.advance(LCC, CURSOR)
    events = [
        lcc("new", "2026-05-02"),
        *[lcc("odd", created_ts=seconds) for seconds in (None, 10**15, -(10**15))],
    ]
    result = ingest(zone, LCC, make_input_dataframes(spark, lcc_bookings=events)[LCC])
    assert (result.new_records, result.impossible_times) == (1, 2)
    assert "2 rows of lcc_bookings have an impossible event time" in caplog.text


def test_subsecond_cursor_ingests_only_later_lcc_events(spark, zone):
    zone.advance(LCC, CURSOR + 500_000)
    ingest(
        zone,
        LCC,
        make_input_dataframes(
            spark,
            lcc_bookings=[
                lcc("A", "2026-05-01 12:00"),
                lcc("B", "2026-05-01 12:00:01"),
            ],
        )[LCC],
    )
    assert collect_sorted_values(zone.read(LCC), "booking_reference") == ["B"]


def test_date_range_read_prunes_partitions(zone, log):
    zone.land(log(EVENTS), GDS)
    in_range = zone.read(GDS, date(2026, 5, 2), date(2026, 5, 3))
    assert [file.split("/")[-2] for file in in_range.inputFiles()] == [
        "created_date=2026-05-03"
    ]
    assert (zone.read(GDS).count(), zone.read(GDS, last=date(2026, 4, 30)).count()) == (
        len(EVENTS),
        0,
    )


def test_reference_changes_apply_once_after_failed_commit(spark, tmp_path):
    updates = [
        ("AA", "2026-05-03", "first"),
        ("AA", "2026-05-03", None),
        ("AA", "2026-05-02", "stale"),
    ]
    updates += [
        ("CC", "2026-05-02", "new"),
        (None, "2026-05-02", "keyless"),
        ("BB", None, "untimed"),
    ]
    changes = [
        dict(
            change_id=i,
            lookup_name="airlines",
            changed_at=utc(changed_at),
            airline_code=code,
            airline_name=name,
        )
        for i, (code, changed_at, name) in enumerate(updates)
    ]
    data_dir = write_tables(tmp_path / "in", {**LOOKUPS, "reference_changes": changes})
    root = str(tmp_path / "zone")
    with patch(
        "fareledger.sources.store.Revision.commit", side_effect=OSError
    ), pytest.raises(OSError):
        sync_reference_data(spark, data_dir, root)

    first_run, rerun = (sync_reference_data(spark, data_dir, root) for _ in range(2))
    changed_rows = collect_sorted_rows(
        first_run.filter("action != 'unchanged'"),
        "airline_code",
        "airline_name",
        "feed",
        "action",
    )
    assert changed_rows == [
        ("AA", None, None, "updated"),
        ("CC", "new", None, "inserted"),
    ]
    assert collect_sorted_rows(
        rerun.filter("action = 'unchanged'").drop("action")
    ) == collect_sorted_rows(first_run.drop("action"))
    assert collect_sorted_values(
        LandingZone(spark, root).read(REFERENCE_DATA), "change_id"
    ) == [0, 1, 2, 3, 4]


@pytest.fixture
def job(spark, tmp_path):
    return DailyJob(
        spark, write_tables(tmp_path / "in", AGENCY), str(tmp_path / "home")
    )


def test_failed_build_is_recorded_and_retried_without_new_data(job):
    with patch(
        "fareledger.jobs.daily.build", side_effect=OSError("disk full")
    ), pytest.raises(OSError):
        job.run()
    assert (
        job.runs.last().items()
        >= {"status": "failed", "step": "build", "cause": "OSError: disk full"}.items()
    )

    retry = job.run()
    assert (
        {result.new_records for result in retry.deliveries.values()},
        retry.verdict,
    ) == ({0}, "WARN")
    assert collect_sorted_rows(job.warehouse.read("net_bookings_mart")) == AGENCY_MART
    assert (job.run().verdict, job.runs.last()["status"]) == (None, "skipped")

    missed_days = days_without_success(
        job.runs, datetime.now(timezone.utc) + timedelta(days=2)
    )
    assert collect_sorted_rows(missed_days, "events", "stale_windows")[:2] == [
        (0, 1),
        (0, 2),
    ]


def test_run_after_repair_rebuilds_without_new_data(job):
    assert all(collect_sorted_values(job.repair(), "repaired"))
    assert {result.new_records for result in job.run().deliveries.values()} == {0}
    assert collect_sorted_rows(job.warehouse.read("net_bookings_mart")) == AGENCY_MART


def test_schema_drift_is_logged_and_failed_checks_block_marts(job, tmp_path, caplog):
    drifted_table = make_arrow_table(PAYMENTS, [payment(None, "G1")]).append_column(
        "risk", [[0.5]]
    )
    pq.write_table(drifted_table, tmp_path / "in" / "payments.parquet")
    assert job.run().verdict == "ERROR"
    assert "risk: declared nowhere, found as double" in caplog.text
    assert "risk" not in job.zone.read(PAYMENTS).columns
    assert job.runs.last()["cause"] == "Failed checks: not_null:payments.payment_id"
    assert not job.warehouse.has("net_bookings_mart")
