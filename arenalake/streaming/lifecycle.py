"""Streaming match status tracking."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.functions.times import (
    HOUR,
    parse_micros,
    utc_date,
    micros_to_timestamp_ntz,
)
from arenalake.layers.envelopes import decode_records
from arenalake.layers.silver import is_type
from arenalake.operators.joins import anti_join
from arenalake.schemas import MATCH_END, LIFECYCLE_TYPES, MATCH_START
from arenalake.scratch import materialize
from arenalake.sources.table import KeyedTable, Progress
from arenalake.streaming.runner import StreamJob

STATUS_SCHEMA = (
    "match_id string, start_time timestamp_ntz, end_time timestamp_ntz, status string, "
    "first_seen string, shelf string"
)
RUNNING = "running"
MATCH_TIMEOUT = HOUR


class LiveMatchStatus(StreamJob):
    """Tracks each match's earliest start, earliest end and status (complete, orphan_end, running or lost).

    A running match becomes `lost` once the latest broker timestamp is more than an hour past its start,
    and still becomes `complete` if its end event arrives later. The table is partitioned by `shelf`:
    running matches share one partition and all others use their `first_seen` date. Each batch reads only
    the partitions for its own matches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.matches = KeyedTable(
            spark, f"{folder}/matches", STATUS_SCHEMA, ["match_id"], "shelf"
        )
        super().__init__(folder, self.matches)

    def changes(self, records: DataFrame) -> DataFrame:
        micros = parse_micros("event_time")
        match_id = F.when(
            is_type(*LIFECYCLE_TYPES) & micros.isNotNull(), F.col("match_id")
        )
        # Also group every record under a null match ID, so that row tracks the latest broker timestamp.
        group_keys = F.explode(F.array_distinct(F.array(match_id, F.lit(None))))
        # In a streaming query, current_timestamp() returns the batch timestamp.
        first_arrival = F.min(F.struct("batch", "kafka_timestamp"))["kafka_timestamp"]
        return (
            decode_records(records)
            .withColumn("match_id", group_keys)
            .withColumn("batch", F.current_timestamp())
            .groupBy("match_id")
            .agg(
                micros_to_timestamp_ntz(
                    F.min(F.when(is_type(MATCH_START), micros))
                ).alias("start_time"),
                micros_to_timestamp_ntz(
                    F.min(F.when(is_type(MATCH_END), micros))
                ).alias("end_time"),
                F.max(F.unix_micros("kafka_timestamp")).alias("clock"),
                utc_date(F.unix_micros(first_arrival))
                .cast("string")
                .alias("first_seen"),
            )
        )

    def apply(self, batch: DataFrame, progress: Progress) -> None:
        """Upsert the matches in the batch and any running matches that have now timed out."""
        broker_micros = batch.agg(F.max("clock")).scalar()
        is_timed_out = F.col("start_time") < micros_to_timestamp_ntz(
            broker_micros - MATCH_TIMEOUT
        )
        updated = batch.filter(F.col("match_id").isNotNull()).drop("clock")
        running = self.matches.read_partitions_of(
            batch.select(F.lit(RUNNING).alias("shelf"))
        )
        timed_out = anti_join(
            running.filter(is_timed_out).select(updated.columns), updated, ["match_id"]
        )
        target_partition = F.when(F.col("status") == RUNNING, RUNNING).otherwise(
            F.col("first_seen")
        )
        upserts = updated.unionByName(timed_out).withColumn(
            "status", _derive_status(is_timed_out)
        )
        upserts = materialize(upserts.withColumn("shelf", target_partition))
        candidate_partitions = F.explode(F.array(F.lit(RUNNING), "first_seen"))
        self.matches.update(
            upserts, upserts.withColumn("shelf", candidate_partitions), progress
        )

    def read(self) -> DataFrame:
        """Return every match with its status as of the latest batch."""
        return self.matches.read().drop("first_seen", "shelf")


def _derive_status(is_timed_out: Column) -> Column:
    return (
        F.when(F.col("start_time").isNull(), "orphan_end")
        .when(F.col("end_time").isNotNull(), "complete")
        .when(is_timed_out, "lost")
        .otherwise(RUNNING)
    )
