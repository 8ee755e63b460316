"""Tests for reading text exports. All input lines, including the corrupt ones, are synthetic."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from fareledger.jobs.text_files import (
    build_from_files,
    read_gds_files,
    read_reference_files,
    rejected_lines,
)
from fareledger.quality.drift import infer_feed_schema, schema_drift
from fareledger.sources.exports import validate_lines, load_export, write_export_files
from fareledger.sources.files import read_csv, read_ndjson
from fareledger.sources.schemas import (
    BOOKING_FEEDS,
    EXPORT_SCHEMAS,
    GDS,
    LCC,
    LOOKUP_SCHEMAS,
    PAYMENTS,
)
from fareledger.sources.store import TableStore
from tests.datasets import (
    make_input_dataframes,
    read_tables,
    collect_sorted_rows,
    collect_sorted_values,
    write_tables,
)
from tests.rows import make_feed_lines, utc

HEADER = ",".join(EXPORT_SCHEMAS[PAYMENTS].fieldNames())

LINES_BY_PARSE_OUTCOME = {
    GDS: {
        "accepted": [
            "{}",
            ' {"pnr": null, "fare": null, "segments": [null, {}]} ',
            '{"PNR": 5, "error": 1, "seal": [], "fare": {"base": 1e3, "extra": "x"}}',
            '{"pax_count": -9223372036854775808, "departure_local": "2026-06-11T09:00"}',
        ],
        "blank": [None, "", "   "],
        "malformed": [
            *[
                "[]",
                "[{}]",
                "null",
                "7",
                '"text"',
                "retry later",
                "\t",
                "{'pnr': 'A'}",
                '{"a": NaN}',
            ],
            *[
                '{"pnr": "A"',
                '{"pnr": "A",}',
                '{"pnr": "A"} x',
                "{}{}",
                "{},{}",
                "{}]",
                '{}],"seal":1}',
            ],
            '{"fare": "wrong, and then cut off", "pnr',
        ],
        "bad_value": [
            *['{"pnr": 5}', '{"pnr": true}', '{"pnr": {}}', '{"p\\u006er": []}'],
            *[
                '{"pax_count": "2"}',
                '{"pax_count": 2.0}',
                '{"pax_count": true}',
                '{"pax_count": 9223372036854775808}',
            ],
            *[
                '{"fare": ""}',
                '{"fare": []}',
                '{"fare": {"base": "12"}}',
                '{"fare": {"tax": 1e16}}',
            ],
            *[
                '{"segments": {}}',
                '{"segments": [1]}',
                '{"segments": [[]]}',
                '{"segments": [{}, {"seq": "1"}]}',
            ],
            *[
                '{"record_created_utc": 1777629600}',
                '{"record_created_utc": "2026-02-30T10:00:00Z"}',
            ],
            '{"segments": [{"departure_local": "soon"}]}',
        ],
    },
    PAYMENTS: {
        "accepted": [
            ",,,,,,",
            'p,A,2026-05-01T10:00:00+05:00,-.5,PKR,"card, ""saved""",x',
            '#,"","","",,,',
        ],
        "blank": [None, "", " "],
        "malformed": ["p,A", ",,,,,,,", 'p,A,,1,PKR,card,"CAPT'],
        "bad_value": [
            HEADER,
            "p,A,not set,1,,,",
            *[f"p,A,,{amount},,," for amount in ("n/a", " 1", '"1,000"', 10**16)],
        ],
    },
}


@pytest.mark.parametrize("source", LINES_BY_PARSE_OUTCOME)
def test_classifies_lines_by_parse_outcome(spark, source):
    expected = {
        line: outcome
        for outcome, lines in LINES_BY_PARSE_OUTCOME[source].items()
        for line in lines
    }
    lines_df = make_input_dataframes(
        spark, feed_lines=make_feed_lines({(source, "file"): list(expected)})
    )["feed_lines"]
    assert (
        dict(
            collect_sorted_rows(
                validate_lines(lines_df, source), "line_text", "verdict"
            )
        )
        == expected
    )


def test_values_are_decoded_exactly(spark, tmp_path):
    line = (
        '{"fare": {"tax": 1.005, "base": 1234567890123456.78}, "pnr": "\\u00e9 ", "Status": "OK", "record_created_utc":'
        ' "2026-05-01T03:00:00+05:00", "segments": [{"seq": 1, "departure_local": "2026-03-08T02:30:00"}]}'
    )
    data_dir = write_tables(
        tmp_path,
        {"feed_lines": make_feed_lines({(GDS, "a: b/c*.json"): [line, "", line]})},
    )
    columns = [
        "pnr",
        "status",
        "fare_base",
        "fare_tax",
        "record_created_utc",
        "departure_local_raw",
    ]
    timestamps = (utc("2026-04-30 22:00"), datetime(2026, 3, 8, 2, 30))
    expected = (
        "é ",
        None,
        Decimal("1234567890123456.78"),
        Decimal("1.01"),
        *timestamps,
    )
    assert (
        collect_sorted_rows(read_gds_files(spark, data_dir), *columns) == [expected] * 2
    )


def test_parses_iso_8601_variants_from_json_and_csv(spark):
    timestamp_cases = {
        "20260105T101500Z": "2026-01-05 10:15",
        "20260105T1016": "2026-01-05 10:16",
        "2026-01-05T10Z": "2026-01-05 10:00",
        "2026-01-05T10:15:00,5Z": "2026-01-05 10:15:00.5",
    }
    source_formats = {
        GDS: (
            "record_created_utc",
            '{{"record_created_utc": "{0}", "segments": [{{"departure_local": "{0}"}}]}}',
        ),
        PAYMENTS: ("event_ts_utc", 'p,A,"{0}",1,,,'),
    }
    for source, (timestamp_col, template) in source_formats.items():
        lines = make_feed_lines(
            {
                (source, "file"): [
                    template.format(raw_ts)
                    for raw_ts in [*timestamp_cases, "20260230T1015"]
                ]
            }
        )
        accepted_df = validate_lines(
            make_input_dataframes(spark, feed_lines=lines)["feed_lines"], source
        ).filter("verdict = 'accepted'")
        assert collect_sorted_values(accepted_df, f"record.{timestamp_col}") == sorted(
            map(utc, timestamp_cases.values())
        )


def test_rejected_lines_keep_line_numbers_across_input_splits(
    spark, configured, tmp_path
):
    configured(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [
        HEADER,
        *[
            "cut off" if line_no % 97 == 0 else f"p{line_no},A,,1,PKR,card,X"
            for line_no in range(2, 400)
        ],
    ]
    (tmp_path / "export.csv").write_text("\r\n".join(lines))
    export = load_export(spark, str(tmp_path), PAYMENTS)
    assert collect_sorted_values(export.rejected, "line_no") == [97, 194, 291, 388]
    assert collect_sorted_values(export.records, "status") == ["X"] * 394
    assert collect_sorted_rows(export.wrong_headers) == []


def test_always_skips_first_csv_line_and_reports_invalid_headers(
    spark, tmp_path, caplog
):
    first_lines = {
        "good": HEADER,
        "renamed": HEADER.upper(),
        "headless": "lost,A,,1,,,",
        "blank": "",
    }
    for file_name, first_line in first_lines.items():
        (tmp_path / file_name).write_text(f"{first_line}\n{file_name},A,,1,,,\n")
    export = load_export(spark, str(tmp_path), PAYMENTS)
    assert collect_sorted_values(export.records, "payment_id") == [
        "blank",
        "good",
        "headless",
        "renamed",
    ]
    reported_files = [
        path.split("/")[-1]
        for path in collect_sorted_values(export.wrong_headers, "file_name")
    ]
    assert reported_files == ["blank", "headless", "renamed"]
    assert collect_sorted_rows(export.rejected) == []
    assert "3 files" in caplog.text


def test_splits_large_csv_into_part_files_with_headers(spark, tmp_path):
    lines = make_feed_lines(
        {
            (PAYMENTS, "long.csv"): [
                HEADER,
                *[f"{payment_id},A,,1,,," for payment_id in range(10)],
            ]
        }
    )
    write_export_files(
        make_input_dataframes(spark, feed_lines=lines[::-1])["feed_lines"],
        str(tmp_path),
        [PAYMENTS],
        lines_per_part=4,
    )
    assert [
        part.read_text().splitlines()[0] for part in tmp_path.rglob("part-*.txt")
    ] == [HEADER] * 3
    assert collect_sorted_values(
        load_export(spark, str(tmp_path), PAYMENTS).records, "payment_id"
    ) == list("0123456789")


@pytest.mark.parametrize(("source", "sound"), [(PAYMENTS, "p,A,,1,,,"), (GDS, "{}")])
def test_rejected_lines_keep_file_name_and_line_number_across_part_files(
    spark, tmp_path, source, sound
):
    file_name = "2026/05 é+50%=x.txt"
    first_line = HEADER if source == PAYMENTS else sound
    lines = make_feed_lines(
        {
            (source, file_name): [
                first_line,
                *["cut" if n in (5, 6, 7, 11) else sound for n in range(2, 14)],
            ]
        }
    )
    write_export_files(
        make_input_dataframes(spark, feed_lines=lines)["feed_lines"],
        str(tmp_path),
        [source],
        lines_per_part=5,
    )
    rejected_df = load_export(spark, str(tmp_path), source).rejected
    assert collect_sorted_rows(rejected_df, "file_name", "line_no") == [
        (file_name, 5),
        (file_name, 6),
        (file_name, 7),
        (file_name, 11),
    ]


def test_rejected_lines_is_idempotent_and_matches_build_from_files(
    spark, dirty_dir, tmp_path
):
    first_run, second_run = (
        collect_sorted_rows(rejected_lines(spark, dirty_dir, str(tmp_path / "a")))
        for _ in range(2)
    )
    assert first_run == second_run != []
    build_from_files(spark, dirty_dir, str(tmp_path / "b"))
    store = TableStore(spark, str(tmp_path / "b"))
    assert collect_sorted_rows(store.read("rejected_lines")) == sorted(
        row[1:] for row in first_run
    )
    assert store.read("payment_reconciliation").filter("has_any_captured").count() > 0


def test_lookup_tables_round_trip_through_csv(spark, tmp_path):
    names = [
        ' a, "b" ',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#1",
        "null",
        "NA",
        "007",
        "کراچی",
    ]
    names += ["lone\rreturn", "\ttab", '"', " ", None, ""]
    airlines = [
        dict(airline_code=f"#{i:02d}", airline_name=name)
        for i, name in enumerate(names)
    ]
    reference_df = read_reference_files(
        spark, write_tables(tmp_path, {"airlines": airlines})
    )
    assert [
        name
        for _, name in collect_sorted_rows(reference_df, "airline_code", "airline_name")
    ] == [name or None for name in names]


def test_strict_readers_fail_on_invalid_header_or_malformed_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text("airline_name,airline_code,feed\nA,AA,x\n")
    (tmp_path / "b.json").write_text('{"passengers": "two"}\n')
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path / "a.csv"), LOOKUP_SCHEMAS["airlines"]).collect()
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_ndjson(spark, str(tmp_path / "b.json"), EXPORT_SCHEMAS[LCC]).collect()


def test_strict_readers_can_infer_a_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,text\n1,"a, b"\n')
    (tmp_path / "b.json").write_text('{"a": 1}\n{"b": 0.1}\n')
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "a.csv"))) == [
        (1, "a, b")
    ]
    assert collect_sorted_rows(read_ndjson(spark, str(tmp_path / "b.json"))) == [
        (1, None),
        (None, Decimal("0.1")),
    ]


@pytest.fixture(scope="module")
def json_exports(data_root, tmp_path_factory):
    """Return a directory of sample and edge-case lines, plus each feed's records parsed with json.loads."""
    deeply_nested_json = '{"d":' * 40 + '[[], [1.5, {"x": null}, "s"]]' + "}" * 40
    special_keys_json = '{"": {"": true}, "a.b": 1, "a": {"b": "x"}}'
    edge_case_lines = make_feed_lines(
        {
            (LCC, "odd"): [
                deeply_nested_json,
                special_keys_json,
                "{}",
                "[{}]",
                '{"cut',
                None,
            ]
        }
    )
    lines = read_tables(f"{data_root}/sf0.01")["feed_lines"] + edge_case_lines
    records_by_feed = {feed: [] for feed in BOOKING_FEEDS}
    for line in lines:
        try:
            value = json.loads(line["line_text"] or "")
        except ValueError:
            continue
        if isinstance(value, dict) and line["source_name"] in records_by_feed:
            records_by_feed[line["source_name"]].append(value)
    return (
        write_tables(tmp_path_factory.mktemp("exports"), {"feed_lines": lines}),
        records_by_feed,
    )


def test_schema_drift_matches_python_reference(spark, json_exports, caplog):
    data_dir, records_by_feed = json_exports
    expected = []
    for feed, records in records_by_feed.items():
        declared_fields = EXPORT_SCHEMAS[feed].fieldNames()
        field_counts = Counter(key for record in records for key in record)
        for field in {*declared_fields, *field_counts}:
            absent_count = len(records) - field_counts[field]
            drift = (
                "missing"
                if not field_counts[field]
                else "sometimes_absent" if absent_count else "none"
            )
            expected.append(
                (
                    feed,
                    field,
                    field_counts[field],
                    absent_count,
                    drift if field in declared_fields else "unexpected",
                )
            )
    assert collect_sorted_rows(schema_drift(spark, data_dir)) == sorted(expected)
    assert "'a.b' of lcc_bookings is unexpected" in caplog.text


def test_every_drifted_field_is_logged_and_stored(spark, tmp_path, caplog):
    lines = [json.dumps({f"new_{i}": 1 for i in range(83)}), '{"pnr": "A"}']
    data_dir = write_tables(
        tmp_path / "in", {"feed_lines": make_feed_lines({(GDS, "wide.json"): lines})}
    )
    report_df = schema_drift(spark, data_dir, str(tmp_path / "out"))
    assert (
        caplog.text.count("is unexpected") == 83
        and "'pnr' of gds_bookings is sometimes_absent" in caplog.text
    )
    assert "83 fields of gds_bookings are unexpected" in caplog.text
    assert collect_sorted_rows(
        TableStore(spark, str(tmp_path / "out")).read("schema_drift")
    ) == collect_sorted_rows(report_df)


def test_empty_input_reports_all_declared_fields_as_missing(spark, empty_dir):
    expected = [
        (feed, field, 0, 0, "missing")
        for feed in BOOKING_FEEDS
        for field in EXPORT_SCHEMAS[feed].fieldNames()
    ]
    assert collect_sorted_rows(schema_drift(spark, empty_dir)) == sorted(expected)


def test_inferred_schema_matches_python_reference(spark, json_exports):
    json_type_names = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
    }

    def walk_json(path, value):
        yield path, json_type_names.get(type(value), "null")
        if isinstance(value, dict):
            for key, member in value.items():
                yield from walk_json(f"{path}.{key}", member)
        if isinstance(value, list):
            for element in value:
                yield from walk_json(f"{path}[]", element)

    data_dir, records_by_feed = json_exports
    value_counts, line_counts = Counter(), Counter()
    for feed, records in records_by_feed.items():
        for record in records:
            nodes = [
                (feed, *node)
                for key, value in record.items()
                for node in walk_json(key, value)
            ]
            value_counts.update(nodes)
            line_counts.update(set(nodes))
    type_counts = Counter(node[:2] for node in value_counts if node[2] != "null")
    expected = [
        (*node, value_counts[node], line_counts[node], type_counts[node[:2]] > 1)
        for node in value_counts
    ]
    assert collect_sorted_rows(infer_feed_schema(spark, data_dir)) == sorted(expected)
