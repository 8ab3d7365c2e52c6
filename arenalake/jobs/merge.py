"""Incrementally update the stored Silver tables.

New events or snapshots in a batch are written first, then the match table and profile history are
updated from them. Merges are idempotent: replaying a batch writes only what is still missing.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.jobs.derived import Matches, ProfileHistory
from arenalake.jobs.silver import store_events
from arenalake.layers import profiles, silver
from arenalake.layers.envelopes import decode_records
from arenalake.layers.tables import SilverTables
from arenalake.operators.joins import semi_join, null_safe_join
from arenalake.schemas import KNOWN_TYPES
from arenalake.sources.row_files import read_snapshots
from arenalake.sources.table import Progress
from arenalake.sources.topic import Topic
from arenalake.streaming.runner import StreamJob

log = logging.getLogger(__name__)


class _IncrementalEventLoader(StreamJob):
    """Loads new topic records into the Silver event tables.

    After a full refresh the topic is reread from the beginning, since Bronze may not have contained
    all previously merged events.
    """

    def __init__(self, tables: SilverTables, base_dir: str) -> None:
        self.tables = tables
        super().__init__(
            f"{base_dir}/{tables.other_events.required().state().replaced_at}"
        )

    def changes(self, records_df: DataFrame) -> DataFrame:
        return decode_records(records_df)

    def apply(self, batch_df: DataFrame, progress: Progress) -> None:
        insert_new_events(self.tables, batch_df)


def merge_backlog(spark: SparkSession, topic: Topic, silver_dir: str) -> None:
    """Merge new events from the topic backlog into the fact and match tables."""
    tables = SilverTables(spark, silver_dir)
    _IncrementalEventLoader(tables, f"{silver_dir}/_backlog").catch_up(topic.stream())
    Matches(tables).catch_up()


def merge_snapshots(spark: SparkSession, snapshots_path: str, silver_dir: str) -> None:
    """Merge a batch of new, late-arriving and corrected snapshots into the profile history."""
    merge_profiles(
        SilverTables(spark, silver_dir), read_snapshots(spark, snapshots_path)
    )


def insert_new_events(tables: SilverTables, batch_df: DataFrame) -> None:
    """Insert the earliest delivered record for each new event id. Reads `batch_df` twice."""
    # Semi-join on the batch's ids so that a small batch avoids shuffling the existing events.
    existing_ids_df = semi_join(
        tables.events().select("event_id"), batch_df, ["event_id"]
    )
    new_events_df = null_safe_join(
        silver.deduplicate(batch_df), existing_ids_df, ["event_id"], "left_anti"
    )
    inserted_count = store_events(
        tables, silver.with_payload_fields(new_events_df, KNOWN_TYPES), replacing=False
    )
    log.info("admitted %d new events to Silver", inserted_count)


def merge_profiles(tables: SilverTables, batch_df: DataFrame) -> None:
    """Upsert the incoming snapshots, then recompute the history of the affected accounts."""
    incoming_df = profiles.deduplicate_snapshots(batch_df)
    existing_df = tables.snapshots.required().read()
    tables.snapshots.merge(
        null_safe_join(incoming_df, existing_df, incoming_df.columns, "left_anti")
    )
    ProfileHistory(tables).catch_up()
    check_one_current_version(
        semi_join(tables.history.read(), batch_df, ["account_id"])
    )


def check_one_current_version(history_df: DataFrame) -> None:
    """Raise unless every account in the history has exactly one current version."""
    current_counts_df = history_df.groupBy("account_id").agg(
        F.count_if("is_current").alias("versions")
    )
    violation = current_counts_df.filter(F.col("versions") != 1).first()
    if violation is not None:
        raise ValueError(
            f"{violation.account_id} has {violation.versions} current versions"
        )
