"""Lookup of queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from arenalake.plans import (
    audit_reports,
    fault_runs,
    game_reports,
    job_runs,
    layer_tables,
    merges,
    model_runs,
    stream_runs,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    layer_tables,
    job_runs,
    merges,
    stream_runs,
    fault_runs,
    audit_reports,
    game_reports,
    model_runs,
)
_SQL_FOLDER = resources.files("arenalake.plans") / "sql"
_USES_DIRECTIVE = "-- uses:"


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_reference_sql(name: str) -> str:
    """Build a single DuckDB statement that computes a query's result from the input tables.

    Each SQL file declares its dependencies in a `-- uses:` line; they are included as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split():
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
