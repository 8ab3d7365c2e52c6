"""Ranked tier metrics: tier gaps, match balance, transitions and leaderboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.times import parse_micros
from arenalake.layers.profiles import tier_level
from arenalake.layers.silver import participants
from arenalake.operators.history import join_as_of
from arenalake.operators.joins import null_safe_join
from arenalake.operators.ranking import top_per_key
from arenalake.scratch import materialize


def _valid_time_text() -> Column:
    """Return `event_time` if it parses, else null. It stays a string to match profile validity bounds."""
    return F.when(parse_micros("event_time").isNotNull(), F.col("event_time")).alias(
        "time"
    )


def _with_tier(
    df: DataFrame, history: DataFrame, account_col: str, tier_col: str
) -> DataFrame:
    versions = history.select("account_id", "tier", "valid_from", "valid_to")
    return join_as_of(
        df,
        versions.toDF(account_col, tier_col, "valid_from", "valid_to"),
        account_col,
        "time",
    )


def kills_with_tiers(kills: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich each kill with the attacker's and victim's tiers as of the event time."""
    enriched_kills = kills.select(
        "event_id", "attacker_account_id", "victim_account_id", _valid_time_text()
    )
    for role in ("attacker", "victim"):
        enriched_kills = _with_tier(
            enriched_kills, history, f"{role}_account_id", f"{role}_tier"
        )
    tier_gap = tier_level("attacker_tier") - tier_level("victim_tier")
    return enriched_kills.drop("time").withColumn("tier_gap", tier_gap)


def match_balance(events: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the mean and spread of tier levels per match, as of each player's first event in it."""
    players = (
        participants(
            events.filter(F.col("match_id").isNotNull()), "match_id", _valid_time_text()
        )
        .groupBy("match_id", "account_id")
        .agg(F.min("time").alias("time"))
    )
    level = tier_level("tier")
    return (
        _with_tier(players, history, "account_id", "tier")
        .groupBy("match_id")
        .agg(
            F.count("*").alias("player_count"),
            F.count(level).alias("ranked_count"),
            F.avg(level).alias("mean_level"),
            F.stddev_pop(level).alias("level_deviation"),
            (F.max(level) - F.min(level)).alias("level_range"),
        )
    )


def tier_transitions(deduplicated_snapshots: DataFrame) -> DataFrame:
    """Count accounts per snapshot date and (`from_tier`, `to_tier`) pair, including unchanged tiers."""
    account_window = Window.partitionBy("account_id").orderBy("snapshot_date")
    from_tier_window = Window.partitionBy("snapshot_date", "from_tier")
    return (
        deduplicated_snapshots.withColumn(
            "before", F.lag(F.struct("tier")).over(account_window)
        )
        .filter(F.col("before").isNotNull())
        .groupBy(
            "snapshot_date",
            F.col("before.tier").alias("from_tier"),
            F.col("tier").alias("to_tier"),
        )
        .agg(F.count("*").alias("account_count"))
        .withColumn(
            "move_share",
            F.col("account_count") / F.sum("account_count").over(from_tier_window),
        )
    )


def tier_leaderboard(
    player_stats: DataFrame, top_n: int = 10, min_kills: int = 5
) -> DataFrame:
    """Return the `top_n` players per current tier by K/D ratio, among those with at least `min_kills`."""
    eligible_players = materialize(
        player_stats.filter(F.col("kill_count") >= min_kills).drop("favorite_weapon")
    )
    sort_order = [F.desc("kd_ratio"), F.desc("kill_count"), "account_id"]
    top_players = top_per_key(
        eligible_players, ["current_tier"], sort_order, top_n, "place"
    )
    tier_sizes = eligible_players.groupBy("current_tier").agg(
        F.count("*").alias("ranked_players")
    )
    return null_safe_join(top_players, tier_sizes, ["current_tier"]).select(
        "current_tier",
        "place",
        "account_id",
        "nickname",
        "kill_count",
        "death_count",
        "kd_ratio",
        "ranked_players",
    )
