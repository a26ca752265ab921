"""Test that every query with an exactly specified result matches its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from sensorweave import queries
from sensorweave.equivalent_sql import get_query_sql
from tests.comparing import assert_same_rows, run_sql

# Run the edge-case tables through the query plans used for skewed keys and large tables.
SESSION_FIXTURES = {
    "sample_dir": "spark",
    "odd_dir": "splitting_spark",
    "empty_dir": "spark",
}
QUERIES_WITH_SQL = [
    name for name in queries.__all__ if get_query_sql(getattr(queries, name))
]
QUERIES_WITHOUT_SQL = [name for name in queries.__all__ if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries in a thread pool, since a single query would leave most cores idle."""

    def run_query(name, spark, data_dir):
        return getattr(queries, name)(spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(5), {}
    for tables, name in ((case["tables"], case["name"]) for case in selected_cases):
        session, data_dir = request.getfixturevalue(
            SESSION_FIXTURES[tables]
        ), request.getfixturevalue(tables)
        futures[tables, name] = pool.submit(run_query, name, session, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", SESSION_FIXTURES)
def test_query_matches_reference_sql(request, results, tables, name):
    expected = run_sql(
        request.getfixturevalue(tables), get_query_sql(getattr(queries, name))
    )
    assert (
        expected.num_rows or tables == "empty_dir"
    ), "these tables give the query nothing to find"
    assert_same_rows(results[tables, name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_query_without_sql_returns_rows_only_for_non_empty_input(results, tables, name):
    assert bool(results[tables, name].result().num_rows) == (tables == "odd_dir")
