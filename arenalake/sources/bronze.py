"""Bronze layer storage: plain Parquet partitioned by `ingestion_date`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalake import schemas
from arenalake.operators.joins import null_safe_join
from arenalake.sources.table import Table
from arenalake.sources.topic import stream_parquet


def bronze_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, folder, schemas.BRONZE_SCHEMA, partition_by="ingestion_date")


def read_bronze(
    spark: SparkSession,
    folder: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read the Bronze table, which must exist, pruning partitions outside the optional date range."""
    table = bronze_table(spark, folder)
    table.state()
    df = table.read_files([""])
    if first_day is not None:
        df = df.filter(F.col("ingestion_date") >= first_day)
    if last_day is not None:
        df = df.filter(F.col("ingestion_date") <= last_day)
    return df


def stream_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the Bronze table with at-least-once delivery: compacted partitions are read again as new files."""
    return stream_parquet(
        spark, folder, schemas.BRONZE_SCHEMA, ignoreMissingFiles="true"
    )


def with_stored_position(rows: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number within each ingestion date, following the row order of its Parquet files."""
    file_keys = ["ingestion_date", "file_name"]
    indexed_df = rows.select("*", "_metadata.file_name", "_metadata.row_index")
    # Sort by length first: file names differ only in the task number, which gains a digit at 100,000.
    file_window = Window.partitionBy("ingestion_date").orderBy(
        F.length("file_name"), "file_name"
    )
    row_offset = (F.sum("count").over(file_window) - F.col("count")).alias(
        "rows_before"
    )
    offsets_df = indexed_df.groupBy(*file_keys).count().select(*file_keys, row_offset)
    position = F.col("rows_before") + F.col("row_index") + 1
    return null_safe_join(indexed_df, offsets_df, file_keys).select(
        *rows.columns, position.alias(output_col)
    )


def store_bronze(rows: DataFrame, folder: str) -> None:
    """Write existing Bronze rows to a new directory, with one file per task and ingestion date."""
    rows.write.partitionBy("ingestion_date").parquet(folder)
