"""Tests that every named query with a SQL definition returns the same results as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.definitions import discover_queries, get_sql_definition
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_sql_definition(query)
}


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir):
    return {"sample": str(data_root / "sf0.001"), "awkward": awkward_dir}


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons concurrently, since query planning dominates the runtime on small data."""

    def compare(name, data):
        query = QUERIES_WITH_SQL[name]
        assert_matches_sql(
            query(spark, folders[data]), get_sql_definition(query), folders[data]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_query_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in discover_queries().values())
