"""Gold layer: player, match and item aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.functions.numbers import zero_if_null
from arenalake.layers.profiles import current_profiles
from arenalake.operators.joins import null_safe_join


def kd_ratio() -> Column:
    """Return kills per death, or the kill count for a player with no deaths."""
    return (F.col("kill_count") / F.greatest("death_count", F.lit(1))).alias("kd_ratio")


def explode_kill_sides(kills: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode each kill into one row per non-null `account_id`, with `is_kill` true for the attacker."""

    def build_side(account_col: str, is_kill: bool) -> Column:
        return F.struct(
            F.col(account_col).alias("account_id"), F.lit(is_kill).alias("is_kill")
        )

    sides = F.array(
        build_side("attacker_account_id", True), build_side("victim_account_id", False)
    )
    return kills.select(F.inline(sides), *extra_cols).filter(
        F.col("account_id").isNotNull()
    )


def kill_death_count_aggs() -> list[Column]:
    """Return aggregates that count kills and deaths in the output of `explode_kill_sides`."""
    is_kill = F.col("is_kill")
    return [
        F.count_if(is_kill).alias("kill_count"),
        F.count_if(~is_kill).alias("death_count"),
    ]


def player_weapon_counts(kills: DataFrame) -> DataFrame:
    """Count kills per account and weapon, with all of an account's deaths grouped under a null weapon.

    The counts are additive across batches of kills, so Gold stores them for incremental updates.
    """
    attacker_weapon = F.when(F.col("is_kill"), F.col("weapon")).alias("weapon")
    return (
        explode_kill_sides(kills, "weapon")
        .groupBy("account_id", attacker_weapon)
        .agg(*kill_death_count_aggs())
    )


def merge_player_counts(player_counts: DataFrame) -> DataFrame:
    """Sum partial kill and death counts by account and weapon."""
    return player_counts.groupBy("account_id", "weapon").agg(*kill_death_sum_aggs())


def kill_death_sum_aggs() -> list[Column]:
    """Return aggregates that sum kill and death counts."""
    return [F.sum(name).alias(name) for name in ("kill_count", "death_count")]


def weapon_sort_key(kill_count_col: str) -> Column:
    """Return a sort key for weapons: kill count descending, then name ascending with nulls last."""
    return F.struct(-F.col(kill_count_col), F.col("weapon").isNull(), "weapon")


def player_totals(player_counts: DataFrame) -> DataFrame:
    """Compute each account's kills, deaths, K/D ratio and favorite weapon."""
    favorite_weapon = F.min(weapon_sort_key("kill_count"))["weapon"].alias(
        "favorite_weapon"
    )
    return (
        player_counts.groupBy("account_id")
        .agg(*kill_death_sum_aggs(), favorite_weapon)
        .select(
            "account_id", "kill_count", "death_count", kd_ratio(), "favorite_weapon"
        )
    )


def player_stats(player_counts: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich player totals with the nickname and tier of the account's current profile, if any."""
    return player_totals(player_counts).join(
        current_profiles(history), "account_id", "left"
    )


def kills_per_match(kills: DataFrame) -> DataFrame:
    """Count `total_kills` per non-null match id, including kills with null account ids."""
    match_kills = kills.filter(F.col("match_id").isNotNull())
    return match_kills.groupBy("match_id").agg(F.count("*").alias("total_kills"))


def match_summary(matches: DataFrame, kills: DataFrame) -> DataFrame:
    """Add the total kills to each match row and drop its start and end times."""
    return summarise_matches(matches, kills_per_match(kills))


def summarise_matches(matches: DataFrame, kill_totals: DataFrame) -> DataFrame:
    """Build the match summary from pre-aggregated `total_kills`, one row per match with kills."""
    match_attributes = matches.drop("match_start_time", "match_end_time")
    summary = null_safe_join(match_attributes, kill_totals, ["match_id"])
    return summary.withColumn("total_kills", zero_if_null("total_kills"))


def item_category_stats(pickups: DataFrame) -> DataFrame:
    """Count pickups by raw category. Null forms its own group, which includes malformed payloads."""
    return (
        pickups.groupBy("category").count().withColumnRenamed("count", "pickup_count")
    )
