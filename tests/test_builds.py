"""Tests for the quality-gated build and the other commands, as invoked from the CLI."""

import csv
import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql.functions import udf

from fareledger.catalog import QUERIES
from fareledger.cli import main, parse_arguments
from fareledger.jobs.build import build
from fareledger.jobs.daily import open_run_log
from fareledger.jobs.quarantine import quarantined_build, verify_mart
from fareledger.jobs.warehouse import Warehouse
from fareledger.plans.models import Models
from fareledger.sources.files import write_lookup_files
from fareledger.sources.schemas import (
    BOOKING_FEEDS,
    EXPORT_SCHEMAS,
    GDS,
    LOOKUP_SCHEMAS,
    PAYMENTS,
)
from fareledger.sources.store import TableStore
from tests.datasets import (
    make_input_dataframes,
    collect_sorted_rows,
    collect_sorted_values,
    write_tables,
)
from tests.rows import AGENCY, AGENCY_MART, gds, payment

AGENCY_WITH_MISSING_FX_RATE = {**AGENCY, GDS: [*AGENCY[GDS], gds("G9", "2026-05-09")]}


@pytest.fixture
def run(spark):
    def run_command(*argv):
        args = parse_arguments([str(arg) for arg in argv])
        return args.run(spark, args)

    return run_command


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "out"))


def test_build_publishes_on_warnings_and_keeps_previous_marts_on_failure(
    spark, run, store, tmp_path
):
    assert (
        run(
            "build",
            "--input",
            write_tables(tmp_path / "good", AGENCY),
            "--output",
            store.root,
        )
        == 0
    )
    published_dirs = [
        store.begin().folders(name)
        for name in ("net_bookings_mart", "payment_reconciliation")
    ]

    assert (
        run(
            "build",
            "--input",
            write_tables(tmp_path / "bad", AGENCY_WITH_MISSING_FX_RATE),
            "--output",
            store.root,
        )
        == 1
    )
    assert collect_sorted_values(
        store.read("check_results").filter("result = 'ERROR'"), "check_name"
    ) == ["fx_complete"]
    assert collect_sorted_rows(
        spark.sql("SELECT pnr FROM bookings_fx_converted WHERE fx_rate_missing")
    ) == [("G9",)]

    with patch("fareledger.jobs.build.run_checks", side_effect=OSError), pytest.raises(
        OSError
    ):
        run("build", "--input", tmp_path / "good", "--output", store.root)
    assert [
        store.begin().folders(name)
        for name in ("net_bookings_mart", "payment_reconciliation")
    ] == published_dirs
    assert collect_sorted_rows(store.read("net_bookings_mart")) == AGENCY_MART


def test_new_session_reads_last_published_marts_and_failing_rows_per_build(
    spark, run, store, tmp_path
):
    invalid_tables = {
        **AGENCY_WITH_MISSING_FX_RATE,
        PAYMENTS: [payment(None, None, 5), payment("p", None, 7)],
    }
    for tables in (AGENCY, invalid_tables):
        run(
            "build",
            "--input",
            write_tables(tmp_path / "in", tables),
            "--output",
            store.root,
        )
    write_tables(tmp_path / "in", {})

    def query_warehouse(*argv):
        args = parse_arguments(
            [
                *argv,
                "--warehouse",
                store.root,
                "--output",
                str(tmp_path / str(abs(hash(argv)))),
            ]
        )
        assert args.run(spark.newSession(), args) == 0
        return spark.read.parquet(args.output)

    assert (
        collect_sorted_rows(query_warehouse("sql", "SELECT * FROM net_bookings_mart"))
        == AGENCY_MART
    )
    assert collect_sorted_values(query_warehouse("failures", "fx_complete"), "pnr") == [
        "G9"
    ]
    assert query_warehouse("failures", "fx_complete", "--build", "1").isEmpty()
    assert collect_sorted_rows(
        query_warehouse("failures", "not_null:payments.payment_id"), "amount", "method"
    ) == [(5, "card")]
    assert collect_sorted_values(
        query_warehouse("failures", "not_null:payments.booking_ref"), "amount"
    ) == [5, 7]
    assert (Warehouse(store).published_build, Warehouse(store).last_build) == (1, 2)
    assert store.begin().names == [
        "check_results",
        "net_bookings_mart",
        "payment_reconciliation",
    ]


@pytest.mark.parametrize(
    ("command", "lookup"),
    [("build", "fx_rates"), ("load", "status_codes"), ("daily", "fx_rates")],
)
def test_rejects_duplicate_lookup_key_and_keeps_previous_mart(
    spark, run, tmp_path, caplog, command, lookup
):
    tables_with_duplicates = {**AGENCY, lookup: [*AGENCY[lookup], AGENCY[lookup][0]]}
    data_dir = write_tables(tmp_path / "in", tables_with_duplicates)
    write_lookup_files(
        spark, make_input_dataframes(spark, **tables_with_duplicates), data_dir
    )
    store = TableStore(spark, str(tmp_path / "warehouse"))
    store.replace(spark.range(1), "net_bookings_mart")
    assert (
        run(
            command,
            "--input",
            data_dir,
            "--output",
            tmp_path if command == "daily" else store.root,
        )
        == 1
    )
    assert f"{lookup} repeats 1 keys" in caplog.text and collect_sorted_rows(
        store.read("net_bookings_mart")
    ) == [(0,)]


def test_build_and_report_scan_payments_three_times(spark, store):
    tables = make_input_dataframes(spark, **AGENCY)
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    build(
        {**tables, PAYMENTS: tables[PAYMENTS].filter(count_row_udf())}, store
    ).model_report().collect()
    assert rows_read.value == 3 * len(AGENCY[PAYMENTS])


def test_build_from_json_and_csv_files(run, store, tmp_path):
    def to_json_value(value):
        return float(value) if isinstance(value, Decimal) else value.isoformat()

    for feed in BOOKING_FEEDS:
        (tmp_path / f"{feed}.json").write_text(
            "\n".join(json.dumps(row, default=to_json_value) for row in AGENCY[feed])
        )
    for name, schema in {PAYMENTS: EXPORT_SCHEMAS[PAYMENTS], **LOOKUP_SCHEMAS}.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, schema.fieldNames(), extrasaction="ignore")
            writer.writeheader()
            writer.writerows(AGENCY[name])

    assert run("build", "--text", "--input", tmp_path, "--output", store.root) == 0
    assert collect_sorted_rows(store.read("net_bookings_mart")) == AGENCY_MART
    assert collect_sorted_values(
        store.read("payment_reconciliation"), "difference_pkr"
    ) == [-56300, -23000, -5000, 0, 38250]


def test_quarantined_build_publishes_valid_bookings(spark, store, tmp_path):
    totals_df = quarantined_build(
        spark, write_tables(tmp_path / "in", AGENCY_WITH_MISSING_FX_RATE), store.root
    )
    assert collect_sorted_rows(totals_df, "disposition", "bookings") == [
        ("no_rate", 1),
        ("published", 5),
    ]
    assert collect_sorted_rows(
        store.read("quarantined_bookings"), "pnr", "disposition"
    ) == [("G9", "no_rate")]
    assert collect_sorted_rows(store.read("net_bookings_mart")) == AGENCY_MART


def test_invalid_mart_fails_verification(spark):
    tables = make_input_dataframes(
        spark, gds_bookings=[gds("G", carrier="??", departs=None)]
    )
    with pytest.raises(
        ValueError, match="airline_relationship, not_null:departure_date_local"
    ):
        verify_mart(Models(tables).net_bookings_mart, tables["airlines"])


def test_query_and_sql_commands_print_or_write_results(spark, run, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "in", AGENCY)
    run(
        "query", "headline_totals", "--input", data_dir, "--output", tmp_path / "totals"
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "totals"))) == [
        (5, 6, Decimal("168966.04928"))
    ]
    run(
        "sql",
        "SELECT airline_name FROM net_bookings_mart JOIN airlines USING (airline_code)",
        "--input",
        data_dir,
    )
    assert "Airline NN" in capsys.readouterr().out


def test_missed_day_is_reported_even_if_no_run_was_attempted(spark, run, tmp_path):
    def log_run(days_ago, status):
        run_time = datetime.now(timezone.utc) - timedelta(days_ago)
        open_run_log(spark, str(tmp_path)).append(
            {"at": run_time.isoformat(), "status": status}
        )

    log_run(3, "published")
    assert run("missed", "--output", tmp_path) == 1
    log_run(1, "skipped")
    assert run("missed", "--output", tmp_path) == 0


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    assert (
        dict(
            line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
        ).keys()
        == QUERIES.keys()
    )
