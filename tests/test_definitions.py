"""Test that each query matches its SQL definition on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chartmill.queries.definitions import get_all_queries, has_sql
from tests.comparing import PARTIAL_SQL_DEFINITIONS, assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name in QUERIES if has_sql(name) or name in PARTIAL_SQL_DEFINITIONS
]


@pytest.fixture(
    scope="module", params=["sample_folder", "awkward_folder", "empty_folder"]
)
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder, request):
    """Yield futures for the selected queries, run four at a time to avoid leaving cores idle."""
    selected_queries = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.function is test_query_matches_its_definition
    )

    def run_query(name: str):
        return QUERIES[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_definition(results, folder, name):
    assert_matches_sql(results[name].result(), folder, name)
