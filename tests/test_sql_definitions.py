"""Tests that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from arenalake.plans.catalog import all_queries, build_reference_sql, has_sql
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name in all_queries() if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in all_queries() if not has_sql(name)]
EMPTY_INPUT_ROW_COUNTS = {"quality_metrics": 1, "model_scorecard": 3}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["odd", "sf0.01", "empty"])
def test_query_matches_reference_sql(results, data_dirs, query, data):
    actual = results.table(query, data)
    expected = run_sql(data_dirs[data], build_reference_sql(query))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    assert (
        data == "empty" or expected.num_rows > 0
    ), "the data does not exercise the query"


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["empty"])
def test_query_without_sql_accepts_empty_tables(results, query, data):
    assert results.table(query, data).num_rows == EMPTY_INPUT_ROW_COUNTS.get(query, 0)
