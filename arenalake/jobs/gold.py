"""Rebuild or incrementally update Gold from the stored Silver tables."""

import logging

from pyspark.sql import SparkSession

from arenalake.jobs.derived import (
    ItemCategoryStats,
    MatchSummary,
    MatchKillCounts,
    PlayerStats,
    PlayerCounts,
)
from arenalake.layers.tables import GoldTables, SilverTables
from arenalake.session import run_concurrently

log = logging.getLogger(__name__)


def refresh_gold(spark: SparkSession, silver_dir: str, gold_dir: str) -> dict[str, int]:
    """Overwrite the three Gold tables and return their row counts, collected during the writes."""
    silver = _load_consistent_silver(spark, silver_dir)
    gold = GoldTables(spark, gold_dir)
    steps = {
        "player_stats": lambda: rebuild_players(silver, gold),
        "match_summary": lambda: rebuild_matches(silver, gold),
        "item_category_stats": ItemCategoryStats(silver, gold).rebuild,
    }
    row_counts = dict(zip(steps, run_concurrently(spark, *steps.values()), strict=True))
    for name, count in row_counts.items():
        log.info("Gold table %s holds %d rows", name, count)
    return row_counts


def update_gold(spark: SparkSession, silver_dir: str, gold_dir: str) -> None:
    """Update only the Gold rows affected by Silver merges, without rereading already processed facts."""
    silver = _load_consistent_silver(spark, silver_dir)
    gold = GoldTables(spark, gold_dir)
    run_concurrently(
        spark,
        lambda: update_players(silver, gold),
        lambda: update_matches(silver, gold),
        ItemCategoryStats(silver, gold).catch_up,
    )


def rebuild_players(silver: SilverTables, gold: GoldTables) -> int:
    """Rebuild the player counts and statistics, and return the number of players."""
    PlayerCounts(silver, gold).rebuild()
    return PlayerStats(silver, gold).rebuild()


def update_players(silver: SilverTables, gold: GoldTables) -> None:
    """Aggregate new kills, then recompute statistics for the affected accounts."""
    PlayerCounts(silver, gold).catch_up()
    PlayerStats(silver, gold).catch_up()


def rebuild_matches(silver: SilverTables, gold: GoldTables) -> int:
    """Rebuild the match kill counts and summary, and return the summary's row count."""
    MatchKillCounts(silver, gold).rebuild()
    return MatchSummary(silver, gold).rebuild()


def update_matches(silver: SilverTables, gold: GoldTables) -> None:
    """Aggregate new kills, then recompute summaries for the affected matches."""
    MatchKillCounts(silver, gold).catch_up()
    MatchSummary(silver, gold).catch_up()


def _load_consistent_silver(spark: SparkSession, silver_dir: str) -> SilverTables:
    """Return the Silver tables, raising if an interrupted refresh or merge left them inconsistent."""
    silver = SilverTables(spark, silver_dir)
    silver.history.required()
    progress_states = {
        frozenset(table.required().state().progress.items())
        for table in silver.event_tables()
    }
    applied_events_version = silver.matches.required().state().progress["events"]
    if (
        len(progress_states) > 1
        or applied_events_version != silver.other_events.state().version
    ):
        raise RuntimeError(
            "the Silver tables reflect different events; finish the Silver job first"
        )
    return silver
