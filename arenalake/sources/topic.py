"""Event topic backed by Kafka or by a Parquet directory that emulates it.

Both implementations return records matching `schemas.RECORD_SCHEMA`. Both accept messages with the columns
`record_key`, `record_value`, `file_name` and `position`, and send them ordered by the last two.
"""

import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyspark
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalake import schemas
from arenalake.locations import Location
from arenalake.operators.joins import broadcast_if_small
from arenalake.operators.running import (
    BlockedOrder,
    materialize_range_blocks,
    with_row_number,
)
from arenalake.scratch import short_lived_scratch
from arenalake.sources.table import Progress, Table

SEND_ORDER = ("file_name", "position")
KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"

# Process a large backlog in several micro-batches to limit the work lost on failure.
FILES_PER_BATCH = 10_000
RECORDS_PER_BATCH = 1_000_000_000
RECORDS_PER_WAVE = 20_000_000


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
    **options: str,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream, including existing data."""
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so convert the file path to a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(maxFilesPerTrigger=files_per_batch, **options)
        .parquet(path)
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic that assigns partitions, offsets and timestamps like a Kafka broker."""

    spark: SparkSession
    path: str
    partitions: int = 12
    files_per_batch: int = FILES_PER_BATCH

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""
        return self.spark.read.schema(schemas.RECORD_SCHEMA).parquet(self.path)

    def stream(self) -> DataFrame:
        """Stream records from the start of the topic or from the consumer's checkpoint."""
        return stream_parquet(
            self.spark, self.path, schemas.RECORD_SCHEMA, self.files_per_batch
        )

    def check_usable(self) -> None:
        """Do nothing, since a Parquet-backed topic needs no connector."""

    def send(self, messages: DataFrame) -> None:
        """Append messages, hash-partitioning by key and spreading null keys across all partitions.

        Offsets and timestamps increase in send order. They are computed per file from the row counts of
        preceding files, so even a very large match is written in parallel. The high-water marks are
        committed with the write, so the next send does not scan existing records.
        """
        table = Table(self.spark, self.path, schemas.RECORD_SCHEMA)
        progress = table.state().progress or self._marks_of_unknown_records()
        offsets = [
            progress.get(f"offset {partition}", 0)
            for partition in range(self.partitions)
        ]
        base_micros = max(time.time_ns() // 1000, progress.get("clock", 0))

        key = F.col("record_key")
        partition_hash = F.when(key.isNull(), F.hash(*SEND_ORDER)).otherwise(
            F.hash(key)
        )
        partitioned = messages.withColumn(
            "kafka_partition", F.pmod(partition_hash, F.lit(self.partitions))
        )
        group_keys = ["file_name", "kafka_partition"]
        file_counts = materialize_range_blocks(
            partitioned.groupBy(*group_keys).count(), "file_name"
        )
        totals = (
            file_counts.groupBy("kafka_partition")
            .agg(F.sum("count"), F.count("*"))
            .collect()
        )
        num_groups = sum(num_files for _, _, num_files in totals)
        # Broadcast to avoid reshuffling messages that are already partitioned by file.
        starts = broadcast_if_small(
            _compute_start_offsets(file_counts, offsets, base_micros), num_groups
        )
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy("position")
        )
        records = partitioned.withColumn("place", row_number).join(starts, group_keys)
        records = records.withColumns(
            {
                "kafka_offset": F.col("first_offset") + F.col("place") - 1,
                "kafka_timestamp": F.timestamp_micros(
                    F.col("clock") + F.col("position")
                ),
            }
        )
        sent = {partition: count for partition, count, _ in totals}
        end_offsets = {
            f"offset {partition}": offsets[partition] + count
            for partition, count in sent.items()
        }
        table.append(
            records,
            {**progress, **end_offsets, "clock": base_micros + sum(sent.values())},
        )

    def _marks_of_unknown_records(self) -> Progress:
        """Derive the next offsets and the latest timestamp by scanning externally written records."""
        if not Location(self.spark, self.path).names():
            return {}
        max_micros = F.unix_micros(F.max("kafka_timestamp"))
        maxima = (
            self.read()
            .groupBy("kafka_partition")
            .agg(F.max("kafka_offset"), max_micros)
            .collect()
        )
        offsets = {f"offset {partition}": offset + 1 for partition, offset, _ in maxima}
        return {**offsets, "clock": max((micros for _, _, micros in maxima), default=0)}


def _compute_start_offsets(
    file_counts: DataFrame, offsets: list[int], base_micros: int
) -> DataFrame:
    """Compute each file's starting offset per partition and its base timestamp.

    Timestamps advance one microsecond per record. Cumulative counts are computed within range blocks
    of file names, so only the block totals pass through a single task.
    """
    block_counts = file_counts.groupBy("block", "kafka_partition").agg(
        F.sum("count").alias("count")
    )
    block_starts = _with_preceding_counts(block_counts, "block").select(
        "block",
        "kafka_partition",
        (F.get(F.lit(offsets), "kafka_partition") + F.col("to_partition")).alias(
            "block_offset"
        ),
        (base_micros + F.col("to_topic")).alias("block_clock"),
    )
    relative_starts = _with_preceding_counts(
        file_counts.repartition("block"), "file_name", "block"
    )
    return relative_starts.join(block_starts, ["block", "kafka_partition"]).select(
        "file_name",
        "kafka_partition",
        (F.col("block_offset") + F.col("to_partition")).alias("first_offset"),
        (F.col("block_clock") + F.col("to_topic")).alias("clock"),
    )


def _with_preceding_counts(
    counts: DataFrame, order_col: str, *group_cols: str
) -> DataFrame:
    """Add exclusive prefix sums of `count`, per Kafka partition (`to_partition`) and overall (`to_topic`)."""

    def sum_preceding(*keys: str) -> Column:
        running_total = F.sum("count").over(
            Window.partitionBy(*keys).orderBy(order_col)
        )
        return running_total - F.sum("count").over(Window.partitionBy(*keys, order_col))

    partition_sum = sum_preceding(*group_cols, "kafka_partition")
    return counts.withColumns(
        {"to_topic": sum_preceding(*group_cols), "to_partition": partition_sum}
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the `spark-sql-kafka-0-10` package on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    records_per_batch: int = RECORDS_PER_BATCH
    records_per_wave: int = RECORDS_PER_WAVE

    def read(self) -> DataFrame:
        """Read all records that the brokers still retain."""
        return from_kafka_columns(
            self.spark.read.load(format="kafka", **self.source_options())
        )

    def stream(self) -> DataFrame:
        """Stream records from the earliest offsets or from the consumer's checkpoint."""
        options = {
            **self.source_options(),
            "maxOffsetsPerTrigger": self.records_per_batch,
        }
        return from_kafka_columns(self.spark.readStream.load(format="kafka", **options))

    def check_usable(self) -> None:
        """Fail fast if the Kafka connector is missing. Does not contact a broker."""
        try:
            self.read()
        except AnalysisException as error:
            raise RuntimeError(
                f"Kafka topics need spark-submit --packages {KAFKA_CONNECTOR}"
            ) from error

    def send(self, messages: DataFrame) -> None:
        """Send messages with at-least-once delivery. Silver removes duplicates caused by task retries."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.enable.idempotence": "true",
            "topic": self.name,
        }
        with short_lived_scratch(self.spark):
            for batch in split_into_batches(messages, self.records_per_wave):
                to_kafka_columns(batch).write.save(
                    format="kafka", mode="append", **options
                )

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


Topic = FolderTopic | KafkaTopic


def get_session_config(address: str) -> dict[str, str]:
    """Return the Spark config required at session startup to access the topic at `address`."""
    return (
        {"spark.jars.packages": KAFKA_CONNECTOR}
        if address.startswith("kafka://")
        else {}
    )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, otherwise a `FolderTopic`."""
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address}")
    return KafkaTopic(spark, servers, name)


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match `schemas.RECORD_SCHEMA`."""
    return records.select(
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        *[
            F.col(name.removeprefix("kafka_")).alias(name)
            for name in schemas.LINEAGE_FIELDS
        ],
    )


def split_into_batches(
    messages: DataFrame, records_per_wave: int
) -> Iterator[DataFrame]:
    """Yield consecutive batches of roughly `records_per_wave` messages in send order.

    Range partitioning runs across all tasks. Sending the batches sequentially limits skew, because the
    task handling a hot key sorts only one batch of that key's messages at a time.
    """
    blocks = materialize_range_blocks(
        messages.withColumn("order", F.struct(*SEND_ORDER)), "order"
    )
    block_sizes = sorted(blocks.groupBy("block").count().collect())
    start_block, batch_size = 0, 0
    for block, size in block_sizes:
        batch_size += size
        if batch_size >= records_per_wave or block == block_sizes[-1].block:
            yield blocks.filter(F.col("block").between(start_block, block))
            start_block, batch_size = block + 1, 0


def to_kafka_columns(messages: DataFrame) -> DataFrame:
    """Repartition and sort messages, then select `key` and `value` for Spark's Kafka sink.

    Kafka only guarantees ordering per producer, so all messages with the same key must be sent by one
    task. Messages with a null key need no ordering and are partitioned by file name.
    """
    partition_key = F.coalesce("record_key", F.col("file_name").cast("binary"))
    return (
        messages.repartition(partition_key)
        .sortWithinPartitions(*SEND_ORDER)
        .select(F.col("record_key").alias("key"), F.col("record_value").alias("value"))
    )


def with_send_rank(records: DataFrame, key: str = "record_key") -> DataFrame:
    """Add `send_rank`, a 1-based row number per key in delivery order. Null keys form one group."""
    time_bucket = F.shiftright(F.unix_micros("kafka_timestamp"), 18)
    order = BlockedOrder([key], time_bucket, schemas.DELIVERY_ORDER)
    return with_row_number(records, "send_rank", order)
