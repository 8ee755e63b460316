"""Helpers for building test DataFrames and input directories, and for collecting and comparing results."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from fareledger.sources.schemas import EVENT_LOGS, GDS, LCC, PAYMENTS, SCHEMAS
from fareledger.sources.tables import REFERENCE_COLUMN
from tests.rows import LOOKUPS


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def make_input_dataframes(spark, **rows):
    """Build a DataFrame for each input table. Omitted lookups use the default rows; other omitted tables are empty."""
    rows = {**LOOKUPS, **rows}
    return {
        name: spark.createDataFrame(
            make_arrow_table(name, rows.get(name, [])), SCHEMAS[name]
        )
        for name in SCHEMAS
    }


def write_tables(folder, rows):
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_tables(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def write_dirty_copy(source_dir, folder):
    """Copy the tables, adding nulls, duplicates, late rows, reference collisions and a hot key on a third of events."""
    rng = random.Random(7)
    tables = read_tables(source_dir)
    references = [row["pnr"] for row in tables[GDS]]
    for name in EVENT_LOGS:
        for row in tables[name]:
            if (draw := rng.random()) < 0.45:
                row[REFERENCE_COLUMN[name]] = (
                    "HOTREF" if draw < 0.33 else rng.choice(references)
                )
            if rng.random() < 0.15:
                row[
                    rng.choice([column for column in row if column != "received_at"])
                ] = None
            if rng.random() < 0.1:
                row["received_at"] += timedelta(days=rng.randrange(70))
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 10)

    for i, row in enumerate(rng.choices(tables[LCC][:15], k=60)):
        if row["created_ts"]:
            shifted_ts = row["created_ts"] + rng.choice([1, 900, 901, 1800])
            tables[LCC].append(
                {**row, "booking_reference": f"AGAIN{i}", "created_ts": shifted_ts}
            )
    for i, row in enumerate(rng.choices(tables[PAYMENTS][:30], k=240)):
        if row["event_ts_utc"]:
            shifted_ts = row["event_ts_utc"] + timedelta(
                minutes=rng.choice([0, 5, 10, 20, 31])
            )
            status = rng.choice(["FAILED", "FAILED", "CAPTURED"])
            tables[PAYMENTS].append(
                {
                    **row,
                    "payment_id": f"retry{i}",
                    "event_ts_utc": shifted_ts,
                    "status": status,
                }
            )
    for row in tables[PAYMENTS][30:90]:
        if reference := row["booking_ref"]:
            mistyped = rng.choice(
                [
                    f" {reference.lower()}",
                    f"{reference[:2]}é{reference[3:]}",
                    reference[1:],
                ]
            )
            tables[PAYMENTS].append({**row, "booking_ref": mistyped})
    tables["ingest_cursors"] = [
        row for row in tables["ingest_cursors"] if row["source_name"] != LCC
    ]
    return write_tables(folder, tables)


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in ascending order, nulls last. Timestamps are returned in UTC."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_sorted_values(df, column):
    return [value for (value,) in collect_sorted_rows(df, column)]


def run_duckdb_query(query, folder, columns=None):
    """Run a DuckDB query on the Parquet tables in `folder`, returning rows in the `collect_sorted_rows` format."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.sql(query).to_arrow_table()
    assert columns is None or sorted(result.column_names) == sorted(columns)
    return _to_sorted_rows(result.select(columns) if columns else result)


def assert_matches_sql(df, query, folder):
    """Assert that `df` equals the DuckDB query result. Only doubles are compared with a tolerance."""
    actual = collect_sorted_rows(df)
    expected = run_duckdb_query(query, folder, df.columns)
    if "double" in dict(df.dtypes).values():
        assert actual == [
            tuple(_approx_if_float(value) for value in row) for row in expected
        ]
    else:
        assert (
            Counter(actual) - Counter(expected),
            Counter(expected) - Counter(actual),
        ) == ({}, {})


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


def _to_sorted_rows(table):
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
