"""Tests for reading and writing WARC archives. All archive corruption here is synthetic."""

import gzip
import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareledger.llm.queries import archived_pages
from fareledger.llm.warc import read_archives, resolve_revisits, write_archives
from fareledger.llm.warc_format import (
    Gap,
    Record,
    build_compressed_record,
    scan_archive,
)
from fareledger.sql_definitions import get_sql
from tests.datasets import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import table, with_clashing_columns


def member(payload):
    return build_compressed_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:test>", "WARC-Date": "2026"},
        payload,
    )


def plain(payload):
    return gzip.decompress(member(payload))


def read(data, **limits):
    entries = list(scan_archive(pa.BufferReader(data), **limits))
    byte_ranges = sorted({(entry.start, entry.end) for entry in entries})
    assert [0, *(end for _, end in byte_ranges)] == [
        *(start for start, _ in byte_ranges),
        len(data),
    ]
    return [
        entry.payload if isinstance(entry, Record) else entry.fault for entry in entries
    ]


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (member(b"lost")[:-6] + b"\0" * 6, "corrupt member"),
        (b"\x1f\x8b\x08 WARC/1.1\r\n" + b"junk" * 9000, "corrupt member"),
        (b"junk", "no record here"),
        (gzip.compress(b""), "empty member"),
        (plain(b"lost").replace(b"lost", b"LOST"), "wrong digest"),
        (gzip.compress(plain(b"lost").replace(b"lost", b"LOST")), "wrong digest"),
        (plain(b"lost").replace(b"Length: 4", b"Length: 9"), "wrong length"),
        (plain(b"lost").replace(b"Length: 4", b"Length: -4"), "bad header"),
        (plain(b"lost")[:50], "bad header"),
        (b"WARC/1.1\r\n" * 5000, "bad header"),
        (member(b"\0" * 200_000), "oversized record"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
@pytest.mark.parametrize("record", [member, plain])
def test_scan_resumes_after_each_corruption_type(record, damaged, fault):
    archive = record(b"before") + damaged + record(b"after")
    assert read(archive, max_record_bytes=100_000) == [b"before", fault, b"after"]


def test_archive_nested_in_payload_is_not_parsed():
    nested = plain(b"inner") + member(b"inner")
    assert read(plain(nested) + member(nested) + member(b"cut")[:-3])[:3] == [
        nested,
        nested,
        "truncated member",
    ]
    assert read(gzip.compress(plain(b"one") + b"junk" + plain(b"two"))) == [
        b"one",
        "no record here",
        b"two",
    ]
    assert read(b"") == []


@settings(deadline=None)
@given(
    st.sampled_from([member, plain]),
    st.integers(0, 30_000),
    st.integers(0, 900),
    st.binary(max_size=30),
)
def test_recovers_all_intact_records(build_record, start, length, replacement):
    payloads = [random.Random(i).randbytes(i**4).hex().encode() for i in range(11)]
    encoded_records = list(map(build_record, payloads))
    data = b"".join(encoded_records)
    byte_ranges = pairwise(accumulate(map(len, encoded_records), initial=0))
    intact = {
        payload
        for payload, (lo, hi) in zip(payloads, byte_ranges)
        if hi <= start or lo >= start + length
    }
    entries = read(data[:start] + replacement + data[start + length :])
    recovered = {entry for entry in entries if isinstance(entry, bytes)}
    assert intact <= recovered <= set(payloads)


def test_edge_case_rows_match_sql(spark, odd_dir):
    assert_matches_sql(
        archived_pages(spark, odd_dir), get_sql("archived_pages"), odd_dir
    )


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [
        (1, "http://a/é b", "<p>é</p>"),
        (2, None, "<p>é</p>"),
        (3, "http://c", "x"),
        (4, "http://d", "x"),
    ]
    archive_dir = str(tmp_path / "with space")
    write_archives(
        with_clashing_columns(table(spark, rows, "pages"), "size", "payload"),
        archive_dir,
        min_revisit_bytes=2,
    )
    resolved_df = resolve_revisits(read_archives(spark, archive_dir).records)
    assert collect_sorted_rows(
        resolved_df, "page_id", "url", "payload", "refers_to"
    ) == [
        ("1", "http://a/%C3%A9%20b", None, "2"),
        ("2", "about:blank", "<p>é</p>".encode(), None),
        ("3", "http://c", b"x", None),
        ("4", "http://d", b"x", None),
    ]
    with pytest.raises(FileExistsError):
        write_archives(table(spark, rows, "pages"), archive_dir)


def test_gaps_are_listed_and_logged(spark, tmp_path, caplog):
    first_record = member(b"first")
    (tmp_path / "damaged.warc.gz").write_bytes(
        first_record + b"0123456789" + member(b"second")
    )
    (tmp_path / "empty.warc").touch()
    (tmp_path / ".draft-of-a-lost-task").write_bytes(first_record)
    result = read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(result.records, "payload") == [(b"first",), (b"second",)]
    assert collect_sorted_rows(result.gaps.drop("file")) == [
        Gap(len(first_record), len(first_record) + 10, "no record here")
    ]
    assert "1 gaps of 10 bytes" in caplog.text


def test_empty_input(spark, no_rows_dir):
    assert archived_pages(spark, no_rows_dir).isEmpty()
