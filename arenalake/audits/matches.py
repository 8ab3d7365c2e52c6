"""Completeness and integrity checks for match logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.functions.nulls import all_present
from arenalake.functions.times import SECOND, parse_micros, micros_to_timestamp_ntz
from arenalake.layers.silver import is_type, match_starts, match_pairing_aggs
from arenalake.operators.joins import null_safe_join
from arenalake.schemas import DAMAGE, MATCH_END, KILL, KNOWN_TYPES, PICKUP, MATCH_START
from arenalake.scratch import materialize

_COUNTED_TYPES = {
    "start": MATCH_START,
    "end": MATCH_END,
    "kill": KILL,
    "damage": DAMAGE,
    "pickup": PICKUP,
}


def _filter_with_match_id(events: DataFrame) -> DataFrame:
    return events.filter(F.col("match_id").isNotNull())


def match_event_counts(events: DataFrame) -> DataFrame:
    """Count each match's events by type and flag matches with at least one kill."""
    type_counts = [
        F.count_if(is_type(t)).alias(f"{name}_count")
        for name, t in _COUNTED_TYPES.items()
    ]
    other_count = (F.count("*") - F.count_if(is_type(*KNOWN_TYPES))).alias(
        "other_count"
    )
    per_match = (
        _filter_with_match_id(events).groupBy("match_id").agg(*type_counts, other_count)
    )
    return per_match.withColumn("has_kill", F.col("kill_count") > 0)


def incomplete_matches(events: DataFrame) -> DataFrame:
    """Return incomplete match table rows with their event count and last event time. Reads `events` twice."""
    event_micros = F.when(F.col("match_id").isNotNull(), parse_micros("event_time"))
    match_stats = events.groupBy("match_id").agg(
        F.count("match_id").alias("event_count"),
        micros_to_timestamp_ntz(F.max(event_micros)).alias("last_event_time"),
        *match_pairing_aggs(),
    )
    return (
        null_safe_join(
            match_starts(events),
            match_stats.filter("lost_per_start > 0"),
            ["match_id"],
            "inner",
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "lost_per_start")))
        .drop("team_size", "rows_per_start", "lost_per_start", "copy")
    )


def integrity_issues(events: DataFrame) -> DataFrame:
    """Return one row per match and issue that start/end pairing hides, with the affected event count.

    The issues are no_start, no_end, many_starts and many_ends. Matches with exactly one start and one
    end, both timestamped, are also checked for end_before_start, duration_mismatch and outside_events.
    """
    event_micros = parse_micros("event_time").alias("micros")
    timeline = materialize(
        _filter_with_match_id(events).select(
            "match_id", "event_type", "duration_seconds", event_micros
        )
    )
    match_stats = timeline.groupBy("match_id").agg(
        F.count("*").alias("events"),
        F.count_if(is_type(MATCH_START)).alias("starts"),
        F.count_if(is_type(MATCH_END)).alias("ends"),
        F.min(F.when(is_type(MATCH_START), F.col("micros"))).alias("start"),
        F.min(F.when(is_type(MATCH_END), F.col("micros"))).alias("end"),
        F.min("duration_seconds").cast("bigint").alias("duration"),
    )
    start_count = F.col("starts")
    end_count = F.col("ends")
    start = F.col("start")
    end = F.col("end")
    has_time_range = (start_count == 1) & (end_count == 1) & all_present(start, end)
    duration_error = F.abs(F.col("duration") * SECOND - (end - start))
    issues = {
        "no_start": F.when(start_count == 0, F.col("events")),
        "no_end": F.when(end_count == 0, F.col("events")),
        "many_starts": F.when(start_count > 1, start_count),
        "many_ends": F.when(end_count > 1, end_count),
        "end_before_start": _one_if(has_time_range & (end < start)),
        "duration_mismatch": _one_if(has_time_range & (duration_error > SECOND)),
    }
    issue_counts = match_stats.withColumns(issues).unpivot(
        "match_id", list(issues), "issue", "event_count"
    )
    time_ranges = match_stats.filter(has_time_range).select("match_id", start, end)
    out_of_range = null_safe_join(
        timeline,
        time_ranges,
        ["match_id"],
        "inner",
        ~F.col("micros").between(start, end),
    )
    out_of_range_counts = out_of_range.groupBy(
        "match_id", F.lit("outside_events").alias("issue")
    ).count()
    return issue_counts.filter(F.col("event_count").isNotNull()).union(
        out_of_range_counts
    )


def _one_if(condition: Column) -> Column:
    return F.when(condition, F.lit(1).cast("bigint"))
