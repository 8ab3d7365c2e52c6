"""Utilities for running streaming queries and resuming them from checkpoints."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from arenalake.locations import Location
from arenalake.scratch import materialize, short_lived_scratch
from arenalake.session import fallback_settings, is_local
from arenalake.sources.table import Progress, Table

# State is never evicted, so keep it on disk in RocksDB and use changelog checkpointing.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class ProgressMismatchError(RuntimeError):
    """The checkpoint and table come from different runs, so resuming would lose or duplicate rows."""

    def __init__(self, progress_dir: str, table_dir: str) -> None:
        super().__init__(
            f"the progress in {progress_dir} does not belong to the table in {table_dir}"
        )


def validate_checkpoint(spark: SparkSession, progress_dir: str, *tables: Table) -> None:
    """Raise unless each table is at the checkpoint's last committed batch or its in-flight batch."""
    last_started = Location(spark, f"{progress_dir}/offsets").greatest_number(
        default=-1
    )
    last_committed = Location(spark, f"{progress_dir}/commits").greatest_number(
        default=-1
    )
    for table in tables:
        if (
            not last_committed
            <= table.state().progress.get("batch", -1)
            <= last_started
        ):
            raise ProgressMismatchError(progress_dir, table.path)


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    progress_dir: str,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Start a query with a processing-time trigger if `every_seconds` is set, otherwise `availableNow`."""
    settings = dict(_ROCKSDB_STATE_CONFIG)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    with fallback_settings(spark, settings):
        return writer.start(checkpointLocation=progress_dir)


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


class StreamJob(ABC):
    """Base class for streaming jobs that update tables exactly once and checkpoint under `folder`."""

    def __init__(self, folder: str, *tables: Table) -> None:
        self._progress_dir = f"{folder}/_progress"
        self._tables = tables

    @abstractmethod
    def changes(self, source: DataFrame) -> DataFrame:
        """Transform the source into a stream of new or updated rows."""

    @abstractmethod
    def apply(self, batch: DataFrame, progress: Progress) -> None:
        """Write a micro-batch of changes to every table, committing `progress` so retries are idempotent.

        The batch is materialized in scratch storage, so it can be read repeatedly and is planned with
        adaptive query execution (AQE), which Spark disables in stateful streaming queries.
        """

    def catch_up(self, source: DataFrame) -> None:
        """Process all currently available data, then stop."""
        await_termination(self.start(source))

    def start(
        self, source: DataFrame, every_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. With `every_seconds`, it runs until stopped."""
        spark = source.sparkSession
        validate_checkpoint(spark, self._progress_dir, *self._tables)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(spark):
                self.apply(materialize(batch, spark), {"batch": batch_id})

        writer = (
            self.changes(source)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        return start_stream(spark, writer, self._progress_dir, every_seconds)
