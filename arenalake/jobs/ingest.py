"""Ingest the event topic into Bronze."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from arenalake.layers.envelopes import to_bronze_rows
from arenalake.locations import Location
from arenalake.sources.bronze import bronze_table
from arenalake.sources.topic import Topic
from arenalake.streaming.runner import (
    ProgressMismatchError,
    validate_checkpoint,
    start_stream,
    await_termination,
)

log = logging.getLogger(__name__)


def ingest_topic(
    spark: SparkSession,
    topic: Topic,
    bronze_dir: str,
    progress_dir: str,
    processing_date: date | None = None,
) -> None:
    """Append all unprocessed topic records to Bronze exactly once, then stop.

    Records are partitioned by `processing_date`, which defaults to the run's UTC start date. Late,
    duplicate and malformed records are kept. A batch is committed only after all its files are written.
    """
    ingestion_date = processing_date or datetime.now(UTC).date()
    bronze = bronze_table(spark, bronze_dir)
    location = Location(spark, bronze_dir)
    if location.names() and not bronze.state().version:
        raise ProgressMismatchError(progress_dir, bronze_dir)
    validate_checkpoint(spark, progress_dir, bronze)
    location.make_folder()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze.append(batch_df, {"batch": batch_id})

    await_termination(
        start_stream(
            spark,
            to_bronze_rows(topic.stream(), ingestion_date).writeStream.foreachBatch(
                write_batch
            ),
            progress_dir,
        )
    )
    log.info("Bronze in %s has caught up with the topic", bronze_dir)


def load_history(rows: DataFrame, bronze_dir: str) -> None:
    """Backfill a new Bronze table with historical rows that are not on the topic. Repeat calls are no-ops."""
    bronze_table(rows.sparkSession, bronze_dir).append(rows, {"history": 1})
