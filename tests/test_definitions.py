"""Test every query against its SQL definition on realistic, messy and empty tables."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ledgerloom.catalog import discover_queries
from ledgerloom.definitions import definitions
from tests.support import assert_matches_definition

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in definitions()]


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(spark, request, data_dir) -> dict[str, Future]:
    """Return a future of (DataFrame, Arrow table) for each selected query.

    Queries run concurrently because a single query leaves most cores idle.
    """
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames
    }

    def run_query(name: str) -> tuple:
        result = QUERIES[name](spark, data_dir)
        return result, result.toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(selected)}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(runs, data_dir, plan, name):
    result, rows = runs[name].result()
    assert_matches_definition(rows, name, data_dir)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan(result))


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if name not in (*QUERIES_WITH_SQL, "analysis_narrative")],
)
def test_query_without_sql_definition_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
