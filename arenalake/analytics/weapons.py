"""Pickup and usage metrics for weapons and other items."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.nulls import all_present
from arenalake.functions.numbers import zero_if_null, safe_divide, total
from arenalake.functions.times import SECOND, parse_micros, utc_date, week_start
from arenalake.layers.gold import weapon_sort_key
from arenalake.operators.joins import semi_join, null_safe_join
from arenalake.operators.quantiles import exact_quantiles
from arenalake.scratch import materialize, materialize_with_metrics

# Scale factor and outlier threshold for the modified z-score of Iglewicz and Hoaglin.
MAD_SCALE_FACTOR = 0.6745
OUTLIER_Z_THRESHOLD = 3.5


def weapon_stats(kills: DataFrame, pickups: DataFrame) -> DataFrame:
    """Compute usage, distance and pickup stats per weapon with a kill. `kills` should be materialized."""
    usage = kills.groupBy("weapon").agg(
        F.count("*").alias("kill_count"),
        F.count_distinct("attacker_account_id").alias("attacker_count"),
        F.avg("distance").alias("mean_distance"),
    )
    quantiles = {"median_distance": 0.5, "p95_distance": 0.95}
    distance_quantiles = exact_quantiles(kills, ["weapon"], "distance", quantiles)
    pickup_counts = (
        pickups.filter(all_present("item_id"))
        .groupBy(F.col("item_id").alias("weapon"))
        .count()
    )
    total_kills = kills.agg(F.count("*")).scalar()
    return null_safe_join(
        null_safe_join(usage, distance_quantiles, ["weapon"]), pickup_counts, ["weapon"]
    ).select(
        "weapon",
        "kill_count",
        (F.col("kill_count") / total_kills).alias("kill_share"),
        "attacker_count",
        "mean_distance",
        *quantiles,
        zero_if_null("count").alias("pickup_count"),
    )


def distance_outliers(kills: DataFrame) -> DataFrame:
    """Find kills at unusually long distances using the modified z-score.

    Scores use each weapon's exact median distance and median absolute deviation (MAD).
    """
    distances = kills.select("event_id", "attacker_account_id", "weapon", "distance")
    distances = materialize(distances.filter(all_present("weapon", "distance")))

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        medians = materialize(
            exact_quantiles(df, ["weapon"], value_col, {output_col: 0.5})
        )
        return null_safe_join(df, medians, ["weapon"])

    deviation = F.col("distance") - F.col("median_distance")
    kills_with_median = with_median(distances, "distance", "median_distance")
    kills_with_mad = with_median(
        kills_with_median.withColumn("gap", F.abs(deviation)), "gap", "median_deviation"
    )
    z_score = F.try_divide(MAD_SCALE_FACTOR * deviation, F.col("median_deviation"))
    return (
        kills_with_mad.drop("gap")
        .withColumn("score", z_score)
        .filter(F.col("score") > OUTLIER_Z_THRESHOLD)
    )


def weekly_weapon_share_changes(kills: DataFrame) -> DataFrame:
    """Compare each weapon's kill share week over week, to show the effect of game patches.

    `shift_z` is the two-proportion z-test statistic. Weapons with kills in only one of the two weeks
    are included. A week is excluded unless both it and the previous week have kills.
    """
    monday = week_start(utc_date(parse_micros("event_time"))).alias("monday")
    weekly_counts = kills.groupBy(monday, "weapon").count()
    current_count = F.col("kill_count")
    previous_count = F.col("previous_count")
    current_total = F.col("all_now")
    previous_total = F.col("all_before")
    week_window = Window.partitionBy("week_start")
    pooled_share = (current_count + previous_count) / (current_total + previous_total)
    standard_error = F.sqrt(
        pooled_share * (1 - pooled_share) * (1 / current_total + 1 / previous_total)
    )
    return (
        weekly_counts.withColumn(
            "week_start", F.explode(F.array("monday", F.date_add("monday", 7)))
        )
        .groupBy("week_start", "weapon")
        .agg(
            total(F.when(F.col("monday") == F.col("week_start"), F.col("count"))).alias(
                "kill_count"
            ),
            total(F.when(F.col("monday") < F.col("week_start"), F.col("count"))).alias(
                "previous_count"
            ),
        )
        .withColumns(
            {
                "all_now": F.sum(current_count).over(week_window),
                "all_before": F.sum(previous_count).over(week_window),
            }
        )
        .filter((current_total > 0) & (previous_total > 0))
        .select(
            "week_start",
            "weapon",
            current_count,
            (current_count / current_total).alias("kill_share"),
            (previous_count / previous_total).alias("previous_share"),
            safe_divide(
                current_count / current_total - previous_count / previous_total,
                standard_error,
            ).alias("shift_z"),
        )
    )


def weapon_counts(kills: DataFrame) -> DataFrame:
    """Count kills as `weapon_kill_count` per non-null attacker (`account_id`) and weapon."""
    attacker = F.col("attacker_account_id")
    grouped_kills = kills.filter(attacker.isNotNull()).groupBy(
        attacker.alias("account_id"), "weapon"
    )
    return grouped_kills.agg(F.count("*").alias("weapon_kill_count"))


def player_weapon_ranking(kills: DataFrame) -> DataFrame:
    """Rank each player's weapons by kill count. Rank 1 is the favourite weapon in `player_stats`."""
    account_window = Window.partitionBy("account_id")
    count_col = "weapon_kill_count"
    return weapon_counts(kills).select(
        "*",
        (F.col(count_col) / F.sum(count_col).over(account_window)).alias("kill_share"),
        F.row_number()
        .over(account_window.orderBy(weapon_sort_key(count_col)))
        .alias("weapon_rank"),
    )


def loot_to_kill_funnel(kills: DataFrame, pickups: DataFrame) -> DataFrame:
    """Compute each weapon's pickup-to-kill conversion rate and mean time to first kill within a match."""
    pickup_keys = ["match_id", "account_id", "weapon"]
    event_micros = parse_micros("event_time")
    first_pickups = (
        pickups.filter(F.col("category") == "Weapon")
        .groupBy("match_id", "account_id", F.col("item_id").alias("weapon"))
        .agg(F.min(event_micros).alias("found_at"))
        .filter(all_present(*pickup_keys, "found_at"))
    )
    weapon_kills = kills.select(
        "match_id", "attacker_account_id", "weapon", event_micros
    ).toDF(*pickup_keys, "shot_at")
    time_to_kill = F.col("shot_at") - F.col("found_at")
    conversions = (
        null_safe_join(
            weapon_kills, first_pickups, pickup_keys, "inner", time_to_kill >= 0
        )
        .groupBy(*pickup_keys)
        .agg(F.min(time_to_kill).alias("wait"))
    )
    return (
        first_pickups.join(conversions, pickup_keys, "left")
        .groupBy("weapon")
        .agg(
            F.count("*").alias("find_count"),
            F.count("wait").alias("converted_count"),
            (F.count("wait") / F.count("*")).alias("conversion_rate"),
            (F.avg("wait") / SECOND).alias("mean_wait_seconds"),
        )
    )


def frequent_loadouts(
    pickups: DataFrame, support_denominator: int = 200, min_count: int = 5
) -> DataFrame:
    """Mine frequent sets of two or more items picked up by a player in one match, using FP-growth.

    An itemset must appear in at least 1 / `support_denominator` of all loadouts and in at least
    `min_count` of them. Items below that threshold cannot be in a frequent itemset and are filtered
    out first, which bounds the size of each collected basket.
    """
    loadout_keys = ["match_id", "account_id"]
    loadout_items = (
        pickups.select(*loadout_keys, "item_id")
        .filter(all_present(*loadout_keys, "item_id"))
        .distinct()
    )
    loadout_items = materialize(loadout_items)
    total_loadouts = loadout_items.select(*loadout_keys).distinct().count()
    count_threshold = max(min_count, -(-total_loadouts // support_denominator))
    frequent_items = (
        loadout_items.groupBy("item_id")
        .count()
        .filter(F.col("count") >= count_threshold)
    )
    baskets, metrics = materialize_with_metrics(
        semi_join(loadout_items, frequent_items, ["item_id"])
        .groupBy(*loadout_keys)
        .agg(F.collect_list("item_id").alias("items"))
        .select("items"),
        baskets=F.count("*"),
    )
    # Subtract 0.5 so that floating-point error cannot exclude an itemset exactly at the threshold.
    min_support = (count_threshold - 0.5) / max(metrics["baskets"], count_threshold)
    num_partitions = pickups.sparkSession.sparkContext.defaultParallelism
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    exploded_itemsets = itemsets.filter(F.size("items") >= 2).select(
        F.array_sort("items").alias("item_set"),
        "freq",
        F.explode("items").alias("item_id"),
    )
    support = F.col("freq") / total_loadouts
    return (
        null_safe_join(exploded_itemsets, frequent_items, ["item_id"])
        .groupBy("item_set", "freq")
        .agg(F.product(F.col("count") / total_loadouts).alias("support_by_chance"))
        .select(
            "item_set",
            F.size("item_set").alias("set_size"),
            F.col("freq").alias("loadout_count"),
            support.alias("support"),
            (support / F.col("support_by_chance")).alias("lift"),
        )
    )
