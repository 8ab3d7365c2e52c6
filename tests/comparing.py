"""Helpers to run DuckDB on a data directory and compare results regardless of row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from arenalake.plans.catalog import build_reference_sql
from arenalake.sources.inputs import INPUT_SCHEMAS, input_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(input_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named reference SQL query and return its rows."""
    return run_sql(data_dir, build_reference_sql(name)).to_pylist()


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(input_path(data_dir, name)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows (dicts or tuples) match in any order, counting duplicates and with float tolerance."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows where {len(expected_rows)} were expected"


def assert_matches_sql(actual: DataFrame, data_dir: str, name: str) -> None:
    expected = run_sql(data_dir, build_reference_sql(name))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected.to_pylist())


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    tuples = [
        tuple(map(_normalize_value, row.values() if isinstance(row, dict) else row))
        for row in rows
    ]
    return sorted(tuples, key=_sort_key)


def _normalize_value(value: object) -> object:
    is_tz_aware = isinstance(value, datetime) and value.tzinfo is not None
    return value.astimezone(UTC) if is_tz_aware else value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
