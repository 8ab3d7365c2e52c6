"""Sessionization: split each key's activity wherever inactivity exceeds a given gap.

Time is divided into buckets as wide as the gap. Events in one bucket always share a session, so even
a hot key is reduced to at most one span per bucket before sorting.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.times import floor_to, explode_time_buckets
from arenalake.operators.joins import null_safe_join


def activity_spans(
    activity_df: DataFrame, key: str, time_col: str, gap: int
) -> DataFrame:
    """Return the `span_start` and `span_end` of each key's activity in each time bucket."""
    by_bucket = activity_df.groupBy(key, floor_to(time_col, gap).alias("_cell"))
    return by_bucket.agg(
        F.min(time_col).alias("span_start"), F.max(time_col).alias("span_end")
    ).drop("_cell")


def with_session_bounds(spans_df: DataFrame, key: str, gap: int) -> DataFrame:
    """Add `session_start` and `session_end`, grouping spans at most `gap` apart into one session."""
    window = Window.partitionBy(key).orderBy("span_start")
    expires_at = (
        F.max("span_end").over(window.rowsBetween(Window.unboundedPreceding, -1)) + gap
    )
    new_session_start = F.when(
        expires_at.isNull() | (F.col("span_start") > expires_at), F.col("span_start")
    )
    return (
        spans_df.withColumn("_opening", new_session_start)
        .withColumn("session_start", F.max("_opening").over(window))
        .withColumn(
            "session_end",
            F.max("span_end").over(Window.partitionBy(key, "session_start")),
        )
        .drop("_opening")
    )


def assign_sessions(
    activity_df: DataFrame, sessions_df: DataFrame, key: str, time_col: str, gap: int
) -> DataFrame:
    """Return the activity rows of the given complete sessions, each with its session bounds."""
    session_buckets_df = sessions_df.withColumn(
        "_cell", explode_time_buckets("session_start", "session_end", gap)
    )
    bucketed_activity_df = activity_df.withColumn("_cell", floor_to(time_col, gap))
    return null_safe_join(
        bucketed_activity_df, session_buckets_df, [key, "_cell"], "inner"
    ).drop("_cell")
