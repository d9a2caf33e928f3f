"""Check that every query with a reference SQL statement returns the same table as that statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetwake.cli import reports
from tests.support import assert_same_table, run_sql

QUERIES = reports()
SQL_STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir):
    """Yield a future of (actual, expected) per selected test. Small queries leave most cores idle, so run them concurrently."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def run_query_and_sql(name: str, tables: str):
        return QUERIES[name](spark, data_dirs[tables]).toArrow(), run_sql(
            SQL_STATEMENTS[name], data_dirs[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query_and_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name, sql in SQL_STATEMENTS.items() if sql])
def test_query_matches_reference_sql(results, name, tables):
    actual, expected = results[name, tables].result()
    assert expected.num_rows > 0, "these tables give the query nothing to find"
    assert_same_table(actual, expected)
