"""Streaming kill counts by weapon over one-hour sliding windows, and by attacker and victim tier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.functions.times import parse_micros, micros_to_timestamp_ntz
from arenalake.operators.joins import semi_join, null_safe_join
from arenalake.schemas import KILL
from arenalake.sources.table import KeyedTable, Progress
from arenalake.streaming.dedup import deduplicate_events
from arenalake.streaming.runner import StreamJob

TREND_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, weapon string, "
    "kill_count bigint, max_distance double, window_date string"
)
TIER_PAIR_SCHEMA = (
    "attacker_tier string, victim_tier string, "
    "kill_count bigint, distance_count bigint, distance_total double"
)


def _merge_partial_aggregates(
    table: KeyedTable, partials: DataFrame, progress: Progress, **aggs: Column
) -> None:
    """Merge a batch's partial aggregates with the existing rows by key and upsert the result."""
    existing = semi_join(table.read_partitions_of(partials), partials, table.key)
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    table.upsert(
        existing.unionByName(partials).groupBy(*table.key).agg(*agg_exprs), progress
    )


class LiveWeaponTrends(StreamJob):
    """Counts kills per weapon in one-hour event-time windows that slide every 15 minutes.

    Windows never close, so a kill that arrives days late still updates its four windows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        key = ["window_date", "window_start", "window_end", "weapon"]
        self.windows = KeyedTable(
            spark, f"{folder}/windows", TREND_SCHEMA, key, "window_date"
        )
        super().__init__(folder, self.windows)

    def changes(self, records: DataFrame) -> DataFrame:
        return deduplicate_events(records, [KILL], ["event_time", "weapon", "distance"])

    def apply(self, kills: DataFrame, progress: Progress) -> None:
        timestamped = kills.withColumn(
            "time", micros_to_timestamp_ntz(parse_micros("event_time"))
        )
        partials = (
            timestamped.groupBy(F.window("time", "60 minutes", "15 minutes"), "weapon")
            .agg(
                F.count("*").alias("kill_count"),
                F.max("distance").alias("max_distance"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .withColumn(
                "window_date", F.col("window_start").cast("date").cast("string")
            )
            .drop("window")
        )
        _merge_partial_aggregates(
            self.windows,
            partials,
            progress,
            kill_count=F.sum("kill_count"),
            max_distance=F.max("max_distance"),
        )

    def read(self) -> DataFrame:
        """Return one row per window and weapon with at least one kill, including in-progress windows."""
        return self.windows.read().drop("window_date")


class LiveKillsByTier(StreamJob):
    """Aggregates kill count and mean distance by the current tiers of the attacker and victim."""

    def __init__(
        self, spark: SparkSession, folder: str, current_profiles: DataFrame
    ) -> None:
        self.tiers = current_profiles.select("account_id", "current_tier")
        self.pairs = KeyedTable(
            spark, f"{folder}/pairs", TIER_PAIR_SCHEMA, ["attacker_tier", "victim_tier"]
        )
        super().__init__(folder, self.pairs)

    def changes(self, records: DataFrame) -> DataFrame:
        columns = ["attacker_account_id", "victim_account_id", "distance"]
        return deduplicate_events(records, [KILL], columns)

    def apply(self, kills: DataFrame, progress: Progress) -> None:
        for role in ("attacker", "victim"):
            join_key = f"{role}_account_id"
            kills = null_safe_join(
                kills, self.tiers.toDF(join_key, f"{role}_tier"), [join_key]
            )
        partials = kills.groupBy(*self.pairs.key).agg(
            F.count("*").alias("kill_count"),
            F.count("distance").alias("distance_count"),
            F.sum("distance").alias("distance_total"),
        )
        sums = {
            name: F.sum(name)
            for name in ("kill_count", "distance_count", "distance_total")
        }
        _merge_partial_aggregates(self.pairs, partials, progress, **sums)

    def read(self) -> DataFrame:
        """Return one row per tier pair, with mean distance computed from the stored sum and count."""
        mean_distance = F.try_divide("distance_total", "distance_count").alias(
            "mean_distance"
        )
        return self.pairs.read().select(*self.pairs.key, "kill_count", mean_distance)
