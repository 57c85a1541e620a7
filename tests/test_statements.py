"""Tests that each query with a reference SQL statement matches its result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from formtally.cli import discover_queries
from formtally.sql_spec import get_sql_path
from tests.tables import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_sql_path(query).exists()
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, cluster_like, sample_tables, awkward_tables, empty_tables
):
    """Run the selected comparisons concurrently, since query planning dominates their runtime."""
    setups = {
        "sample": (spark, sample_tables),
        "awkward": (cluster_like, awkward_tables),
        "empty": (spark, empty_tables),
    }

    def compare(name, tables):
        session, source = setups[tables]
        assert_matches_sql(
            QUERIES_WITH_SQL[name](session, source).toArrow(),
            QUERIES_WITH_SQL[name],
            source,
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            item: pool.submit(compare, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node].result()
