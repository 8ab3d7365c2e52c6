"""Incrementally update Gold's active player estimates without rereading old events."""

from pyspark.sql import DataFrame, SparkSession

from arenalake.analytics.sketches import daily_player_sketches, estimate_active_players
from arenalake.jobs.derived import DerivedTable, NamedDataFrames
from arenalake.layers.tables import GoldTables, SilverTables
from arenalake.operators.unions import union_all


class PlayerSketches(DerivedTable):
    """Sketches of daily active accounts. Late-arriving events add another sketch for their event date."""

    def __init__(self, source: SilverTables, tables: GoldTables) -> None:
        super().__init__(tables.sketches, **source.facts)

    def all_rows(self, sources: NamedDataFrames) -> DataFrame:
        return daily_player_sketches(union_all(sources.values()))


def update_activity(spark: SparkSession, silver_dir: str, gold_dir: str) -> None:
    """Estimate daily and weekly active players, reading only new Silver events."""
    update_active_players(SilverTables(spark, silver_dir), GoldTables(spark, gold_dir))


def update_active_players(silver: SilverTables, gold: GoldTables) -> None:
    """Build sketches for new events, then recompute the estimates from all sketches (a few KB per day)."""
    PlayerSketches(silver, gold).catch_up()
    gold.activity.replace(estimate_active_players(gold.sketches.read()))
