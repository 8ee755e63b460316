"""Check that queries with a SQL definition match DuckDB's results, and that all queries handle empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fareledger.catalog import QUERIES
from fareledger.scratch import materialize
from fareledger.sql_definitions import has_sql, get_sql
from tests.datasets import assert_matches_sql, collect_sorted_rows

# The schema drift report lists the declared fields even for empty input, so that case is tested separately.
CASES = [
    *[("dirty", name) for name in QUERIES if has_sql(name)],
    *[("empty", name) for name in QUERIES if name != "schema_drift"],
]


@pytest.fixture(scope="module")
def folders(dirty_dir, empty_dir):
    return {"dirty": dirty_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Precompute the selected cases in a thread pool, since each uses only one core on tables this small."""

    def run_query(tables, name):
        return materialize(QUERIES[name](spark, folders[tables]), name)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_returns_expected_rows(results, folders, tables, name):
    result_df = results[tables, name].result()
    if has_sql(name):
        assert_matches_sql(result_df, get_sql(name), folders[tables])
    else:
        assert collect_sorted_rows(result_df) == []
