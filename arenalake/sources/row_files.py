"""File-based inputs that bypass the topic, such as profile snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake import schemas
from arenalake.functions import json_text
from arenalake.functions.numbers import floor_div
from arenalake.sources.table import is_table, read_table


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read profile snapshots in any format supported by `read_rows`."""
    return read_rows(spark, path, schemas.SNAPSHOT_SCHEMA)


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table or a `.parquet` or `.jsonl` file or directory, falling back to one JSON array per file.

    A malformed file fails the job to prevent silent data loss.
    """
    normalized_path = path.rstrip("/")
    if is_table(spark, path):
        return read_table(spark, path)
    if normalized_path.endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    if normalized_path.endswith(".jsonl"):
        return spark.read.json(path, schema, mode="FAILFAST")
    # Spark's multi-line JSON reader would silently ignore everything after a file's first value.
    records = json_text.parse_object_array(F.col("value"), schema)
    error_message = F.concat(
        F.lit("not one complete JSON array of objects: "), "_metadata.file_path"
    )
    return spark.read.text(path, wholetext=True).select(
        F.inline(F.coalesce(records, F.raise_error(error_message)))
    )


def write_json_arrays(df: DataFrame, folder: str, rows_per_file: int = 20_000) -> None:
    """Write a materialized DataFrame to a new directory as JSON arrays of at most `rows_per_file` objects.

    JSON array files are not splittable, so writing many size-limited files keeps reads parallel.
    """
    chunk_id = floor_div(F.monotonically_increasing_id(), rows_per_file).alias("chunk")
    objects_df = df.select(
        chunk_id, json_text.serialize(F.struct(*df.columns)).alias("object")
    )
    json_array = F.concat(
        F.lit("["), F.array_join(F.collect_list("object"), ",\n"), F.lit("]")
    )
    arrays_df = (
        objects_df.groupBy("chunk").agg(json_array.alias("value")).select("value")
    )
    arrays_df.write.option("maxRecordsPerFile", 1).text(folder)
