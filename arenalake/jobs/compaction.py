"""Compact the small files in completed Bronze date partitions."""

import logging
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.functions.numbers import ceil_div
from arenalake.schemas import ENVELOPE_FIELDS, LINEAGE_FIELDS, RECORD_ID
from arenalake.sources.bronze import bronze_table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024 * 1024


def compact_bronze(
    spark: SparkSession,
    bronze_dir: str,
    through: date | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Compact date partitions up to `through` (default: yesterday) and return the number compacted.

    Only partitions with multiple files under half the target size are read. The compacted files replace
    the originals once row counts and checksums are verified to match.
    """
    through = through or datetime.now(UTC).date() - timedelta(days=1)
    bronze = bronze_table(spark, bronze_dir)
    bronze.state()
    # One row per partition to compact.
    partitions = (
        list_data_files(spark, bronze_dir)
        .filter(F.col("ingestion_date") <= through)
        .groupBy("ingestion_date")
        .agg(
            F.count_if(F.col("length") < target_file_bytes // 2).alias("small_files"),
            ceil_div(F.sum("length"), target_file_bytes).alias("file_count"),
            F.collect_list(F.substring_index("path", "/", -2)).alias("files"),
        )
        .filter(F.col("small_files") > 1)
        .collect()
    )
    if not partitions:
        return 0
    files = [name for partition in partitions for name in partition.files]
    source_df = bronze.read_files(files)
    compacted_df = _arranged_in_files(
        source_df, {row.ingestion_date: row.file_count for row in partitions}
    )
    bronze.rewrite(files, compacted_df, verify=partial(_check_same_rows, source_df))
    log.info("compacted %d days of %s", len(partitions), bronze_dir)
    return len(partitions)


def list_data_files(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Return the `ingestion_date`, `path` and `length` of each Bronze file without reading its contents."""
    files_df = spark.read.load(bronze_dir, "binaryFile", recursiveFileLookup=True)
    ingestion_date = F.regexp_extract(
        "path", "ingestion_date=([^/]*)/[^/]*$", 1
    ).try_cast("date")
    return files_df.select(ingestion_date.alias("ingestion_date"), "path", "length")


def _fingerprint() -> list[Column]:
    """Return row count and order-independent checksum aggregates. Spark's hash skips nulls, so flag them."""
    null_flags = [F.isnull(name) for name in ENVELOPE_FIELDS]
    row_hash = F.xxhash64(*ENVELOPE_FIELDS, *LINEAGE_FIELDS, *null_flags)
    return [
        F.count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(20,0)")).alias("checksum"),
    ]


def _arranged_in_files(df: DataFrame, file_counts: dict[date, int]) -> DataFrame:
    """Repartition each date by its target file count, keeping contiguous offset ranges together."""
    file_count_by_date = F.map_from_arrays(
        F.lit(list(file_counts)), F.lit(list(file_counts.values()))
    )
    range_hash = F.xxhash64("kafka_partition", F.shiftright("kafka_offset", 10))
    num_partitions = max(
        sum(file_counts.values()), df.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned_df = df.repartition(
        num_partitions,
        "ingestion_date",
        F.pmod(range_hash, file_count_by_date[F.col("ingestion_date")]),
    )
    return repartitioned_df.sortWithinPartitions("ingestion_date", *RECORD_ID)


def _check_same_rows(old: DataFrame, new: DataFrame) -> None:
    expected_df, actual_df = (
        df.groupBy("ingestion_date").agg(*_fingerprint()) for df in (old, new)
    )
    mismatch = (
        expected_df.union(actual_df)
        .groupBy(*expected_df.columns)
        .count()
        .filter("count = 1")
        .first()
    )
    if mismatch is not None:
        raise RuntimeError(
            f"the compacted rows of {mismatch.ingestion_date} differ from the old"
        )
