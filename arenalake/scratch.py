"""Scratch tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, survives executor loss and gives the optimizer accurate size
statistics. All scratch tables are stored in one per-application directory that is deleted on exit.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from arenalake.locations import NO_SUCCESS_MARKER, Location
from arenalake.session import is_local

_step_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@cache
def _get_app_scratch_folder(spark: SparkSession, parent: str) -> str:
    folder = Location(spark, f"{parent}/arenalake-{uuid.uuid4().hex}")
    folder.make_folder()
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder.path


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the scratch directory."""
    parent = _step_scratch_folder.get() or _get_app_scratch_folder(
        spark, shared_folder(spark)
    )
    return f"{parent}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created within this context on exit."""
    folder = Location(spark, scratch_path(spark, "block"))
    token = _step_scratch_folder.set(folder.path)
    try:
        yield
    finally:
        _step_scratch_folder.reset(token)
        folder.delete()


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using the `reader` session if provided."""
    spark = reader or rows.sparkSession
    return _write_and_reload(spark, rows, scratch_path(spark, "rows"), partition_by)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step` and delete its intermediate scratch tables."""
    path = scratch_path(spark, "rows")
    with short_lived_scratch(spark):
        return _write_and_reload(spark, step(), path)


def _write_and_reload(
    spark: SparkSession, rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.options(**NO_SUCCESS_MARKER).parquet(path, partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing `materialize` results that are no longer needed. Ignore other DataFrames."""
    for table in tables:
        if table in _materialized_paths:
            Location(table.sparkSession, _materialized_paths.pop(table)).delete()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get
