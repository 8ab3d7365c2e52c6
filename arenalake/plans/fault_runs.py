"""Fault injection runs that write day files and copies of the Bronze log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.faults import FAULTS
from arenalake.jobs.encode import build_dated_envelopes, write_day_files
from arenalake.jobs.inject import write_faulty_log
from arenalake.jobs.publish import publish_files
from arenalake.layers.envelopes import decode_records
from arenalake.plans.inputs import SEED, Inputs
from arenalake.schemas import CONTENT_FIELDS, RECORD_ID
from arenalake.scratch import materialize, scratch_path
from arenalake.sources.bronze import with_stored_position
from arenalake.sources.topic import FolderTopic, with_send_rank


def _build_faulty_log(spark: SparkSession, data_dir: str, fault: str) -> DataFrame:
    return write_faulty_log(
        Inputs(spark, data_dir).bronze(), [fault], scratch_path(spark, "log"), SEED
    )


def inject_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the log with account ids set to null in 3% of gameplay events.

    Tests that jobs handle anonymous events. Nicknames and all other fields are unchanged.
    """
    log_df = _build_faulty_log(spark, data_dir, "null-ids")
    return log_df.select(*RECORD_ID, "event_id", "event_type", "is_picked", "payload")


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with 1% of each day's gameplay events duplicated, and count the copies of each row.

    The duplicates simulate producer retries. Silver must be identical with and without them.
    """
    log_df = _build_faulty_log(spark, data_dir, "duplicates")
    by_record = log_df.groupBy(*RECORD_ID, "ingestion_date", "event_id", "event_type")
    return by_record.agg(F.count("*").alias("copy_count"))


def inject_lost_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log without 5% of match end events, and return every source row with a dropped flag.

    Tests loss detection. A selected match loses all of its end events, including duplicates.
    """
    written_df = _build_faulty_log(spark, data_dir, "lost-ends").select(
        *RECORD_ID, F.lit(True).alias("is_written")
    )
    joined_df = (
        Inputs(spark, data_dir).bronze().join(written_df, list(RECORD_ID), "left")
    )
    return joined_df.select(
        *RECORD_ID, "match_id", "event_type", F.isnull("is_written").alias("is_dropped")
    )


def inject_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with each day's rows randomly reordered, and return each row's new position.

    Tests that no job depends on the order in which rows are stored.
    """
    log_df = with_stored_position(
        _build_faulty_log(spark, data_dir, "disorder"), "new_position"
    )
    return log_df.select(*RECORD_ID, "ingestion_date", "event_id", "new_position")


def actions_to_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each game action through fault-injected day files to the topic.

    A single run drops end events, nulls ids, duplicates events and reorders each day, producing a test
    feed for the whole lake. `day_positions` holds the positions of an action's records in that day's send
    order: none for a dropped end event and two for a retry.
    """
    inputs = Inputs(spark, data_dir)
    feed_dir = scratch_path(spark, "feed")
    encoded_df = build_dated_envelopes(
        inputs.table("match_actions"), inputs.table("item_lists")
    )
    written_df = write_day_files(encoded_df, f"{feed_dir}/landing", FAULTS, SEED)
    topic = FolderTopic(spark, f"{feed_dir}/topic")
    publish_files(spark, f"{feed_dir}/landing", topic, f"{feed_dir}/report")

    published_df = materialize(
        decode_records(topic.read()).join(
            encoded_df.select("event_id", "file_day"), "event_id"
        )
    )
    by_event = with_send_rank(published_df, "file_day").groupBy("event_id")
    deliveries_df = by_event.agg(
        F.min(F.struct(*CONTENT_FIELDS)).alias("sent"),
        F.sort_array(F.collect_list("send_rank")).alias("places"),
    )
    nullified_df = written_df.filter("is_picked AND NOT is_retry").select(
        "event_id", "is_picked"
    )
    content = F.coalesce("sent", F.struct(*CONTENT_FIELDS))
    joined_df = encoded_df.join(deliveries_df, "event_id", "left").join(
        nullified_df, "event_id", "left"
    )
    return joined_df.select(
        "action_id",
        "file_day",
        "event_id",
        *[content[name].alias(name) for name in CONTENT_FIELDS],
        F.isnotnull("is_picked").alias("is_blanked"),
        F.coalesce("places", F.array()).alias("day_positions"),
    )
