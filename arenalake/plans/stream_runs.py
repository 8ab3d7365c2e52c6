"""Queries that return the live tables after their streams have processed all available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake import schemas
from arenalake.operators.unions import union_all
from arenalake.plans.inputs import Inputs
from arenalake.scratch import materialize, scratch_path
from arenalake.sources.inputs import input_path
from arenalake.sources.topic import stream_parquet
from arenalake.streaming.dedup import LiveEvents
from arenalake.streaming.facts import LiveFacts
from arenalake.streaming.kill_counts import LiveKillsByTier, LiveWeaponTrends
from arenalake.streaming.kill_damage import LiveKillDamagePairs
from arenalake.streaming.lifecycle import LiveMatchStatus
from arenalake.streaming.player_totals import LivePlayerTotals
from arenalake.streaming.quality import LiveQualityAlerts
from arenalake.streaming.sessions import LivePlayerSessions


def _run_stream_to_completion(
    live_table: type, spark: SparkSession, data_dir: str, *tables: DataFrame
) -> DataFrame:
    table = live_table(spark, scratch_path(spark, "live"), *tables)
    table.catch_up(Inputs(spark, data_dir).topic().stream())
    return table.read()


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic stream, keeping the earliest delivery of each event.

    Event IDs are retained indefinitely because duplicates can arrive days later. An out-of-order record
    that was sent earlier replaces the stored one.
    """
    return _run_stream_to_completion(LiveEvents, spark, data_dir)


def stream_silver_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into the three fact tables and return their union in a common schema.

    The tables match a full rebuild. `label` is the weapon, damage type or item, and `amount` is the
    distance or damage.
    """
    live_facts = LiveFacts(spark, scratch_path(spark, "live"))
    live_facts.catch_up(
        stream_parquet(
            spark, input_path(data_dir, "bronze_events"), schemas.BRONZE_SCHEMA
        )
    )
    fact_dfs = [
        live_facts.read(name).withColumn("fact_table", F.lit(name))
        for name in live_facts.tables
    ]
    return union_all(fact_dfs).select(
        "fact_table",
        "event_id",
        "match_id",
        "event_time",
        F.coalesce("attacker_account_id", "account_id").alias("actor_account_id"),
        "victim_account_id",
        F.coalesce("weapon", "damage_type", "item_id").alias("label"),
        F.coalesce("distance", "damage").alias("amount"),
    )


def stream_weapon_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kills per weapon over one-hour sliding event-time windows.

    Windows slide every 15 minutes, so each kill falls in four. Exact duplicates count once, and late
    kills update past windows.
    """
    return _run_stream_to_completion(LiveWeaponTrends, spark, data_dir)


def stream_match_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every match on the topic: complete, running, lost or an orphaned end.

    Detects log loss without waiting for the next batch refresh. A match is marked lost once broker
    time is more than an hour past its start, until its end event arrives.
    """
    return _run_stream_to_completion(LiveMatchStatus, spark, data_dir)


def stream_player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's activity.

    An inactivity gap of more than 30 minutes ends a session, regardless of match. Open sessions are
    included, and a late event can merge two sessions.
    """
    return _run_stream_to_completion(LivePlayerSessions, spark, data_dir)


def stream_kill_damage_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each kill to the damage events that led to it.

    A damage event must have the same attacker, victim and match, and occur at most ten seconds before
    the kill. Unmatched kills suggest lost events or cheating.
    """
    return _run_stream_to_completion(LiveKillDamagePairs, spark, data_dir)


def stream_kills_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kills by the current tiers of the attacker and victim.

    Provides a live view of which tiers matchmaking pairs together. Players who are anonymous or have no
    profile are grouped under a null tier.
    """
    profiles_df = materialize(Inputs(spark, data_dir).current_profiles())
    return _run_stream_to_completion(LiveKillsByTier, spark, data_dir, profiles_df)


def stream_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's kills, deaths, K/D ratio and latest fight.

    The streaming counterpart of `player_stats`. Each micro-batch writes only the accounts it changes.
    """
    return _run_stream_to_completion(LivePlayerTotals, spark, data_dir)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of malformed and late topic records, with an alert flag.

    An alert fires if over 2% of an hour's records are missing a required field, or over 10% reached the
    broker more than ten minutes after their event time.
    """
    return _run_stream_to_completion(LiveQualityAlerts, spark, data_dir)
