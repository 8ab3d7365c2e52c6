"""Streaming sessionization of player activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.functions.numbers import total
from arenalake.functions.times import (
    DAY,
    MINUTE,
    floor_to,
    parse_micros,
    explode_time_buckets,
    utc_date,
    micros_to_timestamp_ntz,
)
from arenalake.layers import silver
from arenalake.layers.envelopes import decode_records
from arenalake.operators import sessions
from arenalake.operators.unions import union_all
from arenalake.schemas import GAMEPLAY_TYPES
from arenalake.scratch import materialize
from arenalake.sources.table import KeyedTable, Progress
from arenalake.streaming.archive import HourlyArchive
from arenalake.streaming.runner import StreamJob

SESSION_GAP = 30 * MINUTE
ACTIVITY_SCHEMA = "account_id string, event_id string, match_id string"
SESSION_SCHEMA = (
    "account_id string, session_start bigint, session_end bigint, "
    "event_count bigint, match_count bigint, shelf string"
)
SESSION_KEY_COLUMNS = ("account_id", "session_start", "session_end")
LONG_SESSION_PARTITION = "long"
# Maps each session metric to the column whose distinct values it counts.
DISTINCT_COUNT_COLUMNS = {"event_count": "event_id", "match_count": "match_id"}
COUNTED_ID_COLUMNS = ("account_id", "counter", "id")


class LivePlayerSessions(StreamJob):
    """Sessionize each account's activity, splitting on inactivity gaps of more than 30 minutes.

    Distinct counts are incremental: an extended session adds only the IDs it has not counted yet. The
    streaming state tracks the 30-minute buckets (`cell`) in which each ID occurred, and the archive
    provides the IDs already in the batch's own buckets, so even an unbounded session is not rescanned.
    Counts are recomputed from the archive only when a late event merges two sessions, whose IDs may overlap.

    Sessions are partitioned by end date (`shelf`), except that those longer than a day share one
    partition. This lets each batch prune its reads to the few partitions it can affect.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.activity = HourlyArchive(spark, f"{job_dir}/activity", ACTIVITY_SCHEMA)
        self.sessions = KeyedTable(
            spark,
            f"{job_dir}/sessions",
            SESSION_SCHEMA,
            SESSION_KEY_COLUMNS[:2],
            "shelf",
        )
        super().__init__(job_dir, self.activity.table, self.sessions)

    def changes(self, records: DataFrame) -> DataFrame:
        events = silver.with_payload_fields(decode_records(records), GAMEPLAY_TYPES)
        timestamped_events = events.withColumn("micros", parse_micros("event_time"))
        activity = silver.participants(
            timestamped_events, "event_id", "match_id", "micros"
        ).filter("micros IS NOT NULL")
        id_buckets = (
            _explode_activity_ids(activity)
            .groupBy(*COUNTED_ID_COLUMNS)
            .agg(F.collect_set("cell").alias("cells"))
        )
        return union_all([activity, id_buckets.filter(F.size("cells") > 1)])

    def apply(self, batch: DataFrame, progress: Progress) -> None:
        """Upsert sessions, then archive the activity, so a retried batch sees the archive's prior state."""
        activity = batch.filter(F.col("cells").isNull())
        id_buckets = batch.select(*COUNTED_ID_COLUMNS, F.explode("cells").alias("cell"))
        spans = materialize(self._joined_spans(activity))
        session_counts = self._counted(
            spans, materialize(_explode_activity_ids(activity).distinct()), id_buckets
        )
        superseded_spans = spans.filter(
            "is_stored AND (span_start != session_start OR span_end != session_end)"
        )
        deleted_keys = superseded_spans.select(
            "account_id", "span_start", "span_end"
        ).toDF(*SESSION_KEY_COLUMNS)
        self.sessions.upsert(
            _with_partition_column(session_counts),
            progress,
            deleted=_with_partition_column(deleted_keys),
        )
        self.activity.add(activity, progress)

    def _counted(
        self, spans: DataFrame, batch_ids: DataFrame, id_buckets: DataFrame
    ) -> DataFrame:
        """Return changed sessions with their counts. `id_buckets` lists every bucket of each multi-bucket ID."""
        is_merged = F.count_if("is_stored") > 1
        prior_counts = [
            F.when(~is_merged, F.max(name)).alias(name)
            for name in DISTINCT_COUNT_COLUMNS
        ]
        changed_sessions = materialize(
            spans.groupBy(*SESSION_KEY_COLUMNS)
            .agg(
                is_merged.alias("is_joined"),
                F.bool_and("is_stored").alias("is_untouched"),
                *prior_counts,
            )
            .filter("NOT is_untouched")
        )
        merged_sessions = changed_sessions.filter("is_joined")
        incremental_sessions = changed_sessions.filter("NOT is_joined")
        ids_to_recount = _explode_activity_ids(
            self.activity.during(
                merged_sessions, F.col("session_start"), F.col("session_end")
            )
        )
        archived_bucket_ids = _explode_activity_ids(
            self.activity.during(
                batch_ids, F.col("cell"), F.col("cell") + SESSION_GAP - 1
            )
        )
        counted_ids = _join_ids_to_sessions(
            incremental_sessions,
            id_buckets.subtract(batch_ids).union(archived_bucket_ids),
        )
        uncounted_ids = (
            _join_ids_to_sessions(changed_sessions, batch_ids)
            .union(_join_ids_to_sessions(merged_sessions, ids_to_recount))
            .subtract(counted_ids)
        )
        increments = uncounted_ids.withColumns(
            {
                name: (F.col("counter") == name).cast("long")
                for name in DISTINCT_COUNT_COLUMNS
            }
        )
        return (
            union_all([changed_sessions, increments])
            .groupBy(*SESSION_KEY_COLUMNS)
            .agg(*(total(name).alias(name) for name in DISTINCT_COUNT_COLUMNS))
        )

    def _joined_spans(self, activity: DataFrame) -> DataFrame:
        """Return the batch's spans and nearby stored sessions, each with its updated session bounds."""
        new_spans = sessions.activity_spans(
            activity, "account_id", "micros", SESSION_GAP
        )
        days = new_spans.select(
            explode_time_buckets(
                F.col("span_start") - SESSION_GAP,
                F.col("span_end") + SESSION_GAP + DAY,
                DAY,
            ).alias("day")
        )
        partitions = days.select(
            F.explode(
                F.array(utc_date("day").cast("string"), F.lit(LONG_SESSION_PARTITION))
            ).alias("shelf")
        )
        stored_sessions = self.sessions.read_partitions_of(partitions).join(
            new_spans.select("account_id"), "account_id", "left_semi"
        )
        stored_sessions = stored_sessions.select(
            *SESSION_KEY_COLUMNS, *DISTINCT_COUNT_COLUMNS, F.lit(True)
        ).toDF(*new_spans.columns, *DISTINCT_COUNT_COLUMNS, "is_stored")
        spans = union_all(
            [new_spans.withColumn("is_stored", F.lit(False)), stored_sessions]
        )
        return sessions.with_session_bounds(spans, "account_id", SESSION_GAP)

    def read(self) -> DataFrame:
        """Return all sessions, including open ones, with their bounds in UTC."""
        return (
            self.sessions.read()
            .drop("shelf")
            .withColumns(
                {
                    name: micros_to_timestamp_ntz(name)
                    for name in SESSION_KEY_COLUMNS[1:]
                }
            )
        )


def _explode_activity_ids(activity: DataFrame) -> DataFrame:
    """Explode activity into one row per non-null `id`, with its metric (`counter`) and time bucket (`cell`)."""
    ids_by_metric = F.create_map(
        *(
            part
            for name, column in DISTINCT_COUNT_COLUMNS.items()
            for part in (F.lit(name), column)
        )
    )
    time_bucket = floor_to("micros", SESSION_GAP).alias("cell")
    return activity.select(
        "account_id", F.explode(ids_by_metric).alias("counter", "id"), time_bucket
    ).filter("id IS NOT NULL")


def _join_ids_to_sessions(
    target_sessions: DataFrame, activity_ids: DataFrame
) -> DataFrame:
    """Return the IDs that occur within the target sessions, each with its session's bounds."""
    matched_ids = sessions.assign_sessions(
        activity_ids,
        target_sessions.select(*SESSION_KEY_COLUMNS),
        "account_id",
        "cell",
        SESSION_GAP,
    )
    return matched_ids.select(*SESSION_KEY_COLUMNS, "counter", "id")


def _with_partition_column(df: DataFrame) -> DataFrame:
    is_long = F.col("session_end") - F.col("session_start") > DAY
    return df.withColumn(
        "shelf",
        F.when(is_long, LONG_SESSION_PARTITION).otherwise(
            utc_date("session_end").cast("string")
        ),
    )
