"""Tests that run every named query on complete datasets and compare it with its reference SQL, if any."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from changefeed.catalog import get_queries, get_reference_sql
from tests.comparing import assert_same, run_reference_sql

QUERIES = get_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield query result futures for the selected tests. Small queries mostly wait, so they run concurrently."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_query_matches_reference_sql(request, results, name, data):
    assert_same(
        results[name, data].result(),
        run_reference_sql(name, request.getfixturevalue(data)),
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["empty_data"])
def test_query_without_sql_returns_no_rows_for_empty_input(results, name, data):
    assert results[name, data].result().num_rows == 0


def test_documentation_lists_every_query():
    query_docs = (
        (Path(__file__).parents[1] / "docs" / "queries.md")
        .read_text()
        .partition("\n## ")[2]
    )
    assert re.findall(r"(?m)^\| `(\w+)` \|", query_docs) == list(QUERIES)
