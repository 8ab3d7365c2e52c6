"""Profile downloaded match logs to see which events the game actually emits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions import json_text
from arenalake.jobs.reporting import report
from arenalake.layers.silver import is_type
from arenalake.operators.joins import semi_join, anti_join, null_safe_join
from arenalake.operators.ranking import first_per_key
from arenalake.schemas import KILL, KNOWN_TYPES
from arenalake.scratch import materialize
from arenalake.sources import match_logs
from arenalake.sources.table import stored

MAX_ENTRIES_TRIED = 8
SAMPLE_CHARACTERS = 2000


def scan_logs(logs_df: DataFrame, out_dir: str) -> DataFrame:
    """Write and return one row per event in the readable logs, and report the unreadable logs."""
    scanned_df = stored(match_logs.parse_log_events(logs_df), f"{out_dir}/scanned")
    unreadable_df = scanned_df.filter(~F.col("is_readable")).select("log_url")
    report(unreadable_df, "match logs are unreadable", f"{out_dir}/unreadable_logs")
    return scanned_df.filter(F.col("event_index").isNotNull()).drop("is_readable")


def inspect_samples(
    sample_answers: DataFrame, match_answers: DataFrame, logs: DataFrame, out_dir: str
) -> DataFrame:
    """For each sample, profile the first log containing a kill among its first eight entries.

    Each log is profiled once, even if multiple samples list it, and examples are extracted only from
    the selected logs. Samples with no qualifying log are reported.
    """
    entries_df = match_logs.parse_sample_entries(sample_answers).filter(
        F.col("entry_index") <= MAX_ENTRIES_TRIED
    )
    entries_df = materialize(
        null_safe_join(
            entries_df, match_logs.extract_log_urls(match_answers), ["match_id"]
        )
    )
    profiles_df = materialize(
        profile_event_types(semi_join(logs, entries_df, ["log_url"]))
    )
    candidates_df = semi_join(
        entries_df, profiles_df.filter(is_type(KILL)), ["log_url"]
    )
    selected_df = materialize(
        first_per_key(candidates_df, ["sample_id"], ["entry_index"])
    )
    examples_df = match_logs.extract_event_json(
        semi_join(logs, selected_df, ["log_url"])
    )
    sample_text = F.substring(
        json_text.unescape_surrogates(F.col("event_text")), 1, SAMPLE_CHARACTERS
    )
    result_df = (
        null_safe_join(
            null_safe_join(selected_df, profiles_df, ["log_url"], "inner"),
            examples_df,
            ["log_url", "event_index"],
            "inner",
        )
        .withColumn("sample_text", F.when(is_type(*KNOWN_TYPES), sample_text))
        .drop("entry_index", "log_url", "event_index", "event_text")
    )
    result_df = stored(result_df, f"{out_dir}/profiles")
    unmatched_df = anti_join(
        sample_answers.select("sample_id"), result_df, ["sample_id"]
    )
    report(
        unmatched_df, "samples have no log with a kill", f"{out_dir}/unmatched_samples"
    )
    return result_df


def profile_event_types(logs: DataFrame) -> DataFrame:
    """Rank event types by frequency per readable log, with the `event_index` of each type's first occurrence."""
    events_df = match_logs.parse_log_events(logs).filter(
        F.col("event_index").isNotNull()
    )
    type_counts_df = events_df.groupBy("log_url", "event_type").agg(
        F.count("*").alias("event_count"), F.min("event_index").alias("event_index")
    )
    log_window = Window.partitionBy("log_url")
    frequency_window = log_window.orderBy(F.desc("event_count"), "event_index")
    return type_counts_df.select(
        "*",
        F.sum("event_count").over(log_window).alias("total_events"),
        F.row_number().over(frequency_window).alias("frequency_rank"),
    )
