"""Queries that build tables from Bronze and snapshots, then merge in the backlog and new snapshots."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.jobs.activity import PlayerSketches, update_active_players
from arenalake.jobs.derived import DerivedTable, Matches
from arenalake.jobs.gold import (
    rebuild_matches,
    rebuild_players,
    update_matches,
    update_players,
)
from arenalake.jobs.merge import insert_new_events, merge_profiles
from arenalake.jobs.ratings import EloRatings
from arenalake.jobs.silver import rebuild_events, rebuild_profiles
from arenalake.layers.envelopes import decode_records
from arenalake.layers.silver import nullify_other_types
from arenalake.layers.tables import GoldTables, SilverTables
from arenalake.operators.unions import union_all
from arenalake.plans.inputs import Inputs
from arenalake.schemas import GAMEPLAY_TYPES, KILL, LIFECYCLE_TYPES
from arenalake.scratch import materialize, scratch_path
from arenalake.session import run_concurrently


class _ScratchLake:
    """Scratch Silver and Gold directories where a query populates only the tables for given event types.

    Events of other types are stored by ID only, which is all a merge needs for deduplication.
    """

    def __init__(self, spark: SparkSession, data_dir: str, *event_types: str) -> None:
        self.spark = spark
        self.event_types = event_types
        self.inputs = Inputs(spark, data_dir)
        self.silver = SilverTables(spark, scratch_path(spark, "silver"))
        self.gold = GoldTables(spark, scratch_path(spark, "gold"))

    def build_from_bronze(self, *tables: DerivedTable) -> None:
        rebuild_events(
            self.silver, nullify_other_types(self.inputs.bronze(), self.event_types)
        )
        for table in tables:
            table.rebuild()

    def backlog_after(self, *build_steps: Callable[[], None]) -> DataFrame:
        """Run the build steps while decoding the topic backlog, and return the decoded backlog."""
        backlog_df = nullify_other_types(
            decode_records(self.inputs.topic().read()), self.event_types
        )
        return run_concurrently(
            self.spark, partial(materialize, backlog_df), *build_steps
        )[0]

    def merge(self, backlog_df: DataFrame, *tables: DerivedTable) -> None:
        insert_new_events(self.silver, backlog_df)
        for table in tables:
            table.catch_up()

    def build_profiles(self) -> None:
        rebuild_profiles(self.silver, self.inputs.table("profile_snapshots"))

    def merge_profiles(self) -> None:
        merge_profiles(self.silver, self.inputs.table("profile_updates"))


def silver_facts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backlog and return all fact rows, with `is_new` marking the inserted ones.

    An event is new only if its ID has not been seen under any event type. The merge is insert-only
    and idempotent.
    """
    lake = _ScratchLake(spark, data_dir, *GAMEPLAY_TYPES)
    backlog_df = lake.backlog_after(lake.build_from_bronze)
    pre_merge_state = {
        name: (table.state().version, table.read())
        for name, table in lake.silver.facts.items()
    }
    lake.merge(backlog_df)
    fact_dfs = []
    for name, (version, existing_df) in pre_merge_state.items():
        for is_new, df in (
            (False, existing_df),
            (True, lake.silver.facts[name].written_since(version)),
        ):
            fact_dfs.append(
                df.withColumns({"fact_table": F.lit(name), "is_new": F.lit(is_new)})
            )
    actor_col = F.coalesce("attacker_account_id", "account_id").alias(
        "actor_account_id"
    )
    return union_all(fact_dfs).select(
        "fact_table", "event_id", "match_id", "event_time", actor_col, "is_new"
    )


def silver_matches_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog's late start and end events and return the match table with change types.

    A late end event completes an incomplete match, and a late start event joins to its orphaned end
    event. The result matches a full rebuild.
    """
    lake = _ScratchLake(spark, data_dir, *LIFECYCLE_TYPES)
    matches = Matches(lake.silver)
    backlog_df = lake.backlog_after(partial(lake.build_from_bronze, matches))
    lake.merge(backlog_df, matches)
    return lake.silver.matches.read_with_change_type()


def profile_scd_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch of snapshots and return the profile history with each version's change type.

    Snapshots are upserted by account and date, so late or corrected snapshots can split or merge
    much older versions.
    """
    lake = _ScratchLake(spark, data_dir)
    lake.build_profiles()
    lake.merge_profiles()
    return lake.silver.history.read_with_change_type()


def player_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Gold player statistics from new kills and profiles and return them with change types.

    Only affected accounts are recomputed, using persisted per-weapon counts, so the favourite weapon
    can be updated without rescanning historical kills.
    """
    lake = _ScratchLake(spark, data_dir, KILL)
    backlog_df = lake.backlog_after(lake.build_from_bronze, lake.build_profiles)
    rebuild_players(lake.silver, lake.gold)
    run_concurrently(spark, partial(lake.merge, backlog_df), lake.merge_profiles)
    update_players(lake.silver, lake.gold)
    return lake.gold.players.read_with_change_type()


def match_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold match summary after merging the backlog's late start, end and kill events.

    Only affected matches are rewritten, and historical kills are not rescanned.
    """
    lake = _ScratchLake(spark, data_dir, *LIFECYCLE_TYPES, KILL)
    matches = Matches(lake.silver)
    backlog_df = lake.backlog_after(partial(lake.build_from_bronze, matches))
    rebuild_matches(lake.silver, lake.gold)
    lake.merge(backlog_df, matches)
    update_matches(lake.silver, lake.gold)
    return lake.gold.matches.read()


def elo_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily Elo ratings after merging the backlog's kills, including late kills for past days.

    Ratings are recomputed from the day of the earliest new duel onward; earlier days are unchanged.
    """
    lake = _ScratchLake(spark, data_dir, KILL)
    ratings = EloRatings(lake.silver, lake.gold)
    backlog_df = lake.backlog_after(lake.build_from_bronze)
    ratings.rebuild()
    lake.merge(backlog_df)
    ratings.catch_up()
    return ratings.table.read()


def active_players_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate active player counts after updating the sketches with new backlog events only.

    Distinct counts are not additive, but sketches are mergeable. Late events count toward their event
    date, and each player is counted once per day.
    """
    lake = _ScratchLake(spark, data_dir, *GAMEPLAY_TYPES)
    backlog_df = lake.backlog_after(
        partial(lake.build_from_bronze, PlayerSketches(lake.silver, lake.gold))
    )
    insert_new_events(lake.silver, backlog_df)
    update_active_players(lake.silver, lake.gold)
    return lake.gold.activity.read()
