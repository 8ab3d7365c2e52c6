"""Combat metrics: kill assists and kill streaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.functions.numbers import zero_if_null, total
from arenalake.functions.times import (
    HOUR,
    SECOND,
    floor_to,
    parse_micros,
    micros_to_timestamp_ntz,
)
from arenalake.layers.gold import (
    explode_kill_sides,
    kill_death_count_aggs,
    kill_death_sum_aggs,
)
from arenalake.operators.running import BlockedOrder, with_preceding_sum
from arenalake.operators.trailing import trailing_sums
from arenalake.scratch import materialize

ASSIST_WINDOW = 30 * SECOND


def kill_assists(
    kills: DataFrame, damages: DataFrame, window_micros: int = ASSIST_WINDOW
) -> DataFrame:
    """Return one row per kill and assisting player.

    A player other than the killer or victim assists by hitting the victim within `window_micros`
    (30 seconds by default) before the kill. Hits are summed without joining each one to each kill,
    which avoids row explosion on hot keys such as practice targets. `damages` should be materialized.
    """
    victim_keys = ["match_id", "victim_account_id"]
    event_micros = parse_micros("event_time").alias("micros")
    attacker = F.col("attacker_account_id")
    deaths = kills.select(
        F.col("event_id").alias("kill_event_id"),
        *victim_keys,
        attacker.alias("killer"),
        event_micros
    )
    hits = damages.filter(attacker != F.col("victim_account_id")).select(
        *victim_keys,
        attacker.alias("assist_account_id"),
        event_micros,
        F.lit(1).alias("hit_count"),
        "damage"
    )
    assist_damage = zero_if_null("damage").alias("assist_damage")
    return (
        trailing_sums(
            deaths, hits, victim_keys, "assist_account_id", "micros", window_micros
        )
        .filter(~F.col("assist_account_id").eqNullSafe(F.col("killer")))
        .select(
            "kill_event_id",
            "assist_account_id",
            *victim_keys,
            "hit_count",
            assist_damage
        )
    )


def kill_streaks(kills: DataFrame) -> DataFrame:
    """Compute each killer's streak count, longest streak with its start and end, and current streak.

    Kills in the same streak have the same number of preceding deaths, so the running death count is
    the grouping key. Kills sort before deaths at equal timestamps. A self-kill counts only as a death.
    """
    attacker = F.nullif("attacker_account_id", "victim_account_id")
    timestamped_kills = kills.withColumns(
        {"attacker_account_id": attacker, "micros": parse_micros("event_time")}
    )
    counts_by_time = materialize(
        explode_kill_sides(timestamped_kills, "micros")
        .filter(F.col("micros").isNotNull())
        .groupBy("account_id", "micros")
        .agg(*kill_death_count_aggs())
    )
    time_order = BlockedOrder(["account_id"], floor_to("micros", HOUR), ["micros"])
    kill_count = F.col("kill_count")
    kill_time = F.when(kill_count > 0, F.col("micros"))
    streaks = (
        with_preceding_sum(counts_by_time, "life", F.col("death_count"), time_order)
        .groupBy("account_id", "life")
        .agg(
            *kill_death_sum_aggs(),
            F.min(kill_time).alias("start"),
            F.max(kill_time).alias("end")
        )
    )
    longest_streak = F.max(F.struct(kill_count, -F.col("life"), "start", "end"))
    return (
        streaks.filter(kill_count > 0)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("streak_count"),
            longest_streak["kill_count"].alias("longest_streak"),
            micros_to_timestamp_ntz(longest_streak["start"]).alias("streak_start"),
            micros_to_timestamp_ntz(longest_streak["end"]).alias("streak_end"),
            total(F.when(F.col("death_count") == 0, kill_count)).alias(
                "current_streak"
            ),
        )
    )
