"""Test the named queries against their DuckDB SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from hotcells.plans.catalogue import named_queries, get_query_sql
from tests.comparing import assert_same_rows, run_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]

ROW_COUNTS_WITHOUT_TRIPS = {
    **{name: 0 for name in QUERIES if name not in QUERIES_WITH_SQL},
    "approx_occupied_cells": 9,
    "balanced_tiles": 32,
    "demand_forecast": 2200 * 14,
    "next_day_hot_squares": 2200 * 14,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield query futures for the selected tests, keyed by query name and dataset.

    Queries run concurrently because a single small query leaves most cores idle.
    """

    def run_query(name, tables):
        return QUERIES[name](spark.newSession(), data_dirs[tables]).toArrow()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (p["name"], p["tables"]): pool.submit(run_query, p["name"], p["tables"])
        for p in test_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sf0.001", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dirs, name, tables):
    expected = run_sql(get_query_sql(QUERIES[name]), data_dirs[tables])
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", ROW_COUNTS_WITHOUT_TRIPS)
def test_query_without_sql_handles_empty_input(results, name, tables):
    result = results[name, tables].result()
    assert result.num_rows == ROW_COUNTS_WITHOUT_TRIPS[name]
    assert not any(column.null_count for column in result.columns)
