"""Export the raw log as JSON Lines, partitioned by match start date."""

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalake import schemas
from arenalake.functions.times import parse_micros, utc_date
from arenalake.layers.envelopes import with_record_bytes
from arenalake.layers.silver import is_type
from arenalake.operators.joins import broadcast_if_small, null_safe_join
from arenalake.operators.running import assign_range_blocks
from arenalake.scratch import materialize_with_metrics, short_lived_scratch
from arenalake.session import run_concurrently
from arenalake.sources.bronze import read_bronze
from arenalake.sources.row_files import read_snapshots
from arenalake.sources.table import Table
from arenalake.sources.topic import Topic

# Sort key for delivery order. Timestamps are integer microseconds, so JSON loses no precision.
DELIVERY_FIELD = "delivery struct<micros: bigint, partition: int, offset: bigint>"
# Limit file size because the publisher reads each file in full.
ENVELOPES_PER_FILE = 100_000

Compression = Literal["none", "gzip"]


class Export:
    """An export directory: envelopes with `delivery`, partitioned by `export_day`, and unpartitioned snapshots."""

    def __init__(self, spark: SparkSession, export_dir: str) -> None:
        self.spark = spark
        events_schema = f"{schemas.ENVELOPE_SCHEMA}, {DELIVERY_FIELD}, export_day date"
        self.events = Table(
            spark,
            f"{export_dir}/events",
            events_schema,
            "export_day",
            file_format="json",
        )
        self.snapshots = Table(
            spark,
            f"{export_dir}/snapshots",
            schemas.SNAPSHOT_SCHEMA,
            file_format="json",
        )

    def replace(
        self, bronze: DataFrame, snapshots: DataFrame, compression: Compression = "none"
    ) -> None:
        """Overwrite both tables. Readers see each table's previous version until its write completes.

        `compression` applies to the envelopes. `replay_export` supports either setting, but the daily
        file publisher only accepts uncompressed files.
        """
        options = {"maxRecordsPerFile": ENVELOPES_PER_FILE, "compression": compression}
        with short_lived_scratch(self.spark):
            # Rebalancing coalesces small date partitions into single files and splits large ones across tasks.
            envelopes_df = with_export_day(bronze).hint("rebalance", "export_day")
            run_concurrently(
                self.spark,
                partial(self.events.replace, envelopes_df, **options),
                partial(self.snapshots.replace, snapshots),
            )


def export_log(
    spark: SparkSession,
    bronze_dir: str,
    snapshots_path: str,
    export_dir: str,
    compression: Compression = "none",
) -> None:
    """Overwrite the export with all Bronze envelopes, including duplicates, and all snapshots.

    Use gzip for archives intended for `replay-export`. `publish` only accepts uncompressed exports.
    """
    bronze_df = read_bronze(spark, bronze_dir)
    snapshots_df = read_snapshots(spark, snapshots_path)
    Export(spark, export_dir).replace(bronze_df, snapshots_df, compression)


def replay_export(spark: SparkSession, export_dir: str, topic: Topic) -> None:
    """Publish all exported envelopes to a topic, to restore a lake or seed a test lake.

    The original delivery order is preserved, so Silver deduplication keeps the same record per event id.
    """
    envelopes_df = Export(spark, export_dir).events.required().read().drop("export_day")
    with short_lived_scratch(spark):
        # Send each evenly sized delivery range as if it were a separate file.
        ranges_df = assign_range_blocks(envelopes_df, "delivery")
        files_df = ranges_df.withColumn("file_name", F.format_string("%010d", "block"))
        # Break ties on match_id so each position has the same key whenever the topic re-evaluates the rows.
        position = F.row_number().over(
            Window.partitionBy("file_name").orderBy("delivery", "match_id")
        )
        topic.send(with_record_bytes(files_df.withColumn("position", position)))


def with_export_day(bronze: DataFrame) -> DataFrame:
    """Return the envelopes with `export_day`: their match's earliest parseable start date, or null if none.

    This keeps a match that spans midnight in one partition. Most envelopes' event dates already equal that
    date, so only the exceptions are joined. If few enough, they are broadcast to avoid shuffling the envelopes.
    """
    join_keys = ["match_id", "own_day"]
    dated_df = bronze.withColumn(
        "own_day", F.substring("event_time", 1, 10).try_cast("date")
    )
    start_time = F.when(
        is_type(schemas.MATCH_START) & F.col("match_id").isNotNull(),
        parse_micros("event_time"),
    )
    first_day = utc_date(F.min("start").over(Window.partitionBy("match_id")))
    exceptions_df, metrics = materialize_with_metrics(
        dated_df.groupBy(*join_keys)
        .agg(F.min(start_time).alias("start"))
        .select(
            *join_keys, first_day.alias("first_day"), F.lit(True).alias("is_exception")
        )
        .filter(~F.col("first_day").eqNullSafe(F.col("own_day"))),
        count=F.count("*"),
    )
    export_day = F.when(F.col("is_exception"), F.col("first_day")).otherwise(
        F.col("own_day")
    )
    delivery = F.struct(
        F.unix_micros("kafka_timestamp").alias("micros"),
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
    )
    return null_safe_join(
        dated_df, broadcast_if_small(exceptions_df, metrics["count"]), join_keys
    ).select(
        *schemas.ENVELOPE_FIELDS,
        delivery.alias("delivery"),
        export_day.alias("export_day"),
    )
