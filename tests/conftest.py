"""Shared fixtures for the Spark session, data directories and cached query results."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from arenalake.plans.catalog import all_queries
from arenalake.session import start_session
from tests.building import write_inputs
from tests.odd_tables import EdgeCaseTables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Use a half-hour offset with DST to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Any join that the optimizer reduces to a cross join fails its test.
        "spark.sql.crossJoin.enabled": "false",
        "spark.log.level": "ERROR",
    }
    session = start_session("arenalake tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list]:
    return EdgeCaseTables(seed=1).all()


class DataFolders(dict):
    """Map dataset names to directories, resolving scale-factor datasets lazily from `TEST_DATA_DIR`."""

    def __missing__(self, size: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            raise RuntimeError(
                f"set TEST_DATA_DIR to the folder that holds the input tables in {size}"
            )
        return f"{os.environ['TEST_DATA_DIR']}/{size}"


@pytest.fixture(scope="session")
def data_dirs(spark, odd_rows, tmp_path_factory) -> dict[str, str]:
    """Return the input directories: three scale factors, an edge-case dataset and an empty dataset."""
    return DataFolders(
        odd=write_inputs(tmp_path_factory.mktemp("odd"), odd_rows),
        empty=write_inputs(tmp_path_factory.mktemp("empty"), {}),
    )


class QueryResultCache:
    """Run each query once per dataset. Small queries are latency-bound, so several run concurrently."""

    def __init__(self, spark: SparkSession, data_dirs: dict[str, str]) -> None:
        self.spark = spark
        self.data_dirs = data_dirs
        self.pool = ThreadPoolExecutor(4)
        self.started: dict[tuple[str, str], Future] = {}

    def start(self, query: str, data: str) -> Future:
        def run_query() -> pa.Table:
            return all_queries()[query](
                self.spark.newSession(), self.data_dirs[data]
            ).toArrow()

        if (query, data) not in self.started:
            self.started[query, data] = self.pool.submit(run_query)
        return self.started[query, data]

    def table(self, query: str, data: str) -> pa.Table:
        return self.start(query, data).result()

    def rows(self, query: str, data: str) -> list[dict]:
        return self.table(query, data).to_pylist()


@pytest.fixture(scope="session")
def results(request, spark, data_dirs) -> Iterator[QueryResultCache]:
    """Yield a result cache, prefetching for all selected tests parametrized by `query` and `data`."""
    cache = QueryResultCache(spark, data_dirs)
    for test in request.session.items:
        parameters = test.callspec.params if hasattr(test, "callspec") else {}
        if {"query", "data"} <= parameters.keys():
            cache.start(parameters["query"], parameters["data"])
    yield cache
    cache.pool.shutdown(cancel_futures=True)
