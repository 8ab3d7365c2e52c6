"""Per-player weapon recommendations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalake.analytics.weapons import weapon_counts
from arenalake.functions.numbers import zero_if_null
from arenalake.functions.times import parse_micros, utc_date
from arenalake.layers.gold import weapon_sort_key
from arenalake.operators.joins import null_safe_join
from arenalake.operators.ranking import top_per_key
from arenalake.scratch import materialize_with_metrics

# Pseudo-count of average players added to each peer group to smooth small groups towards global popularity.
PRIOR_PLAYERS = 10


def recommend_weapons(kills: DataFrame, cutoff: Column, top_n: int = 3) -> DataFrame:
    """Recommend to each attacker the `top_n` weapons they had no kills with before the cutoff.

    A player's peers are those with the same favourite weapon. A weapon's `score` is the smoothed
    fraction of peers who have a kill with it.
    """
    is_before_cutoff = utc_date(parse_micros("event_time")) < cutoff
    is_favorite = F.col("weapon") == F.col("favorite")
    weapon_usage, metrics = materialize_with_metrics(
        _weapons_used(kills.filter(is_before_cutoff & F.col("weapon").isNotNull())),
        players=F.count_if(is_favorite),
        most_used=zero_if_null(F.max("used_count")),
    )
    players = weapon_usage.filter(is_favorite).drop("weapon")
    candidates = (
        _generate_candidates(
            players, weapon_usage, metrics["players"], metrics["most_used"], top_n
        )
        .join(weapon_usage, ["account_id", "weapon"], "left_anti")
        .groupBy("account_id", "favorite", "weapon")
        .agg(F.max("votes").alias("votes"))
    )
    top_candidates = top_per_key(
        candidates, ["account_id"], [F.desc("votes"), "weapon"], top_n, "place"
    )
    peer_counts = players.groupBy("favorite").agg(
        (F.count("*") + PRIOR_PLAYERS).alias("peers")
    )
    score = (F.col("votes") / F.col("peers")).alias("score")
    return null_safe_join(top_candidates, peer_counts, ["favorite"]).select(
        "account_id", "place", "weapon", score
    )


def _weapons_used(kills: DataFrame) -> DataFrame:
    """Return one row per account and weapon, with the account's `favorite` and distinct weapon count."""
    account_window = Window.partitionBy("account_id")
    return weapon_counts(kills).select(
        "account_id",
        "weapon",
        F.min_by("weapon", weapon_sort_key("weapon_kill_count"))
        .over(account_window)
        .alias("favorite"),
        F.count("*").over(account_window).alias("used_count"),
    )


def _generate_candidates(
    players: DataFrame,
    weapon_usage: DataFrame,
    player_count: int,
    max_used_count: int,
    top_n: int,
) -> DataFrame:
    """Return each player's candidate weapons with their `votes`.

    For a player who has used n weapons, the best `top_n` unused ones are within the first n + `top_n`
    of the peer ranking or the global ranking. This avoids cross joining players with all weapons, and
    limits each ranking to `max_used_count` + `top_n` entries.
    """
    prior_votes = PRIOR_PLAYERS * F.count("*") / max(player_count, 1)
    global_votes = weapon_usage.groupBy("weapon").agg(prior_votes.alias("votes"))
    peer_votes = null_safe_join(
        weapon_usage.groupBy("favorite", "weapon").count(), global_votes, ["weapon"]
    ).select("favorite", "weapon", (F.col("count") + F.col("votes")).alias("votes"))
    player_slots = players.withColumn(
        "slot", F.explode(F.sequence(F.lit(1), F.col("used_count") + top_n))
    )

    def join_top_weapons(weapons: DataFrame, *keys: str) -> DataFrame:
        ranked = top_per_key(
            weapons, keys, [F.desc("votes"), "weapon"], max_used_count + top_n, "slot"
        )
        return null_safe_join(player_slots, ranked, [*keys, "slot"], "inner")

    return join_top_weapons(peer_votes, "favorite").unionByName(
        join_top_weapons(global_votes)
    )
