"""Update the daily Elo ratings in Gold from the Silver kills table."""

from pyspark.sql import DataFrame, SparkSession

from arenalake.jobs.derived import DerivedTable, NamedDataFrames
from arenalake.layers.tables import GoldTables, SilverTables
from arenalake.models.ratings import daily_elo, compute_elo_updates


class EloRatings(DerivedTable):
    """Daily Elo ratings, recomputed only from the date of the earliest new duel onwards."""

    def __init__(self, source: SilverTables, tables: GoldTables) -> None:
        super().__init__(tables.ratings, kills=source.facts["kills"])

    def all_rows(self, sources: NamedDataFrames) -> DataFrame:
        return daily_elo(sources["kills"])

    def changed_rows(
        self, sources: NamedDataFrames, increments: NamedDataFrames
    ) -> DataFrame:
        return compute_elo_updates(
            self.table.read(), sources["kills"], increments["kills"]
        )


def update_ratings(spark: SparkSession, silver_dir: str, gold_dir: str) -> None:
    """Recompute ratings for dates affected by new Silver kills, or for all dates after a Silver refresh."""
    EloRatings(SilverTables(spark, silver_dir), GoldTables(spark, gold_dir)).catch_up()
