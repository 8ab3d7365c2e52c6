"""Publish events from downloaded match logs so they follow the standard ingestion path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.jobs.reporting import report
from arenalake.layers.envelopes import with_record_bytes
from arenalake.operators.joins import null_safe_join
from arenalake.scratch import materialize
from arenalake.sources.match_logs import extract_log_urls, extract_log_envelopes
from arenalake.sources.topic import Topic


def publish_logs(
    logs_df: DataFrame, match_responses_df: DataFrame, topic: Topic, report_dir: str
) -> DataFrame:
    """Publish events of known types, keyed by match id; return each `event_id` with its log URL and index.

    Envelopes get a null `match_id` unless exactly one match references their log. Unreadable logs are
    listed in `report_dir`. Event ids are deterministic, so Silver deduplicates repeated imports.
    """
    match_lookup_df = (
        extract_log_urls(match_responses_df)
        .groupBy("log_url")
        .agg(F.when(F.count("*") == 1, F.min("match_id")).alias("match_id"))
    )
    scanned_df = materialize(
        null_safe_join(extract_log_envelopes(logs_df), match_lookup_df, ["log_url"])
    )
    report(
        scanned_df.filter(~F.col("is_readable")).select("log_url"),
        "match logs are unreadable",
        report_dir,
    )
    envelopes_df = scanned_df.filter(F.col("position").isNotNull())
    topic.send(
        with_record_bytes(envelopes_df.withColumn("file_name", F.col("log_url")))
    )
    return envelopes_df.select("log_url", "event_index", "event_id")
