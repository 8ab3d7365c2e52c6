"""Gameplay anomaly scoring to identify accounts for cheating review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.functions.numbers import safe_divide
from arenalake.layers.profiles import tier_level
from arenalake.layers.silver import is_type, participants
from arenalake.operators.joins import null_safe_join
from arenalake.schemas import DAMAGE, KILL
from arenalake.scratch import materialize

# Distance from the median to either quartile of a normal distribution, in standard deviations.
_NORMAL_QUARTILE = 0.6745
SIGNALS = ("kill_rate", "reach", "damage")


def compute_suspicion_scores(
    events: DataFrame, current_profiles: DataFrame, max_event_z: float = 4.0
) -> DataFrame:
    """Compute three z-score signals and a `suspicion_score` for each attacker.

    `kill_rate_z` compares kills with the tier average for the same number of matches. `reach_z` compares
    kill distances with those for the same weapon, and `damage_z` compares hits with those for the same
    tier and damage type. All three scale with sample size. The score is the L2 norm of the positive
    signals, and `main_signal` names the largest. `events` should be a materialized table.

    Every attack contributes, but its z-score is clipped to +/- `max_event_z` so that a single corrupt
    value cannot flag an account. Pass infinity to disable clipping.
    """
    tier_levels = current_profiles.select(
        "account_id", "current_tier", tier_level("current_tier").alias("level")
    )
    attacker = F.col("attacker_account_id")
    amount = F.coalesce("distance", "damage")
    attacks = events.filter(
        attacker.isNotNull() & ~attacker.eqNullSafe(F.col("victim_account_id"))
    ).select(
        attacker.alias("account_id"),
        "event_type",
        F.coalesce("weapon", "damage_type").alias("means"),
        F.when((amount > 0) & (amount < float("inf")), F.log(amount)).alias("size"),
    )
    attacks = null_safe_join(attacks, tier_levels, ["account_id"])
    attacks = attacks.withColumn("peer_level", F.when(is_type(DAMAGE), F.col("level")))
    attacker_stats = (
        _with_robust_z_score(
            attacks, ["event_type", "means", "peer_level"], max_event_z
        )
        .groupBy("account_id", "current_tier", "level")
        .agg(
            F.count_if(is_type(KILL)).alias("kill_count"),
            F.count_if(is_type(DAMAGE)).alias("hit_count"),
            _stouffer_z_score(KILL).alias("reach_z"),
            _stouffer_z_score(DAMAGE).alias("damage_z"),
        )
    )
    match_counts = (
        participants(events, "match_id").distinct().groupBy("account_id").count()
    )
    players = materialize(
        attacker_stats.join(
            match_counts.toDF("account_id", "match_count"), "account_id"
        )
    )
    tier_rates = players.groupBy("level").agg(
        (F.sum("kill_count") / F.sum("match_count")).alias("rate")
    )
    # The square-root transform makes a count's variance roughly independent of its expected value.
    kill_rate_z = 2 * (
        F.sqrt("kill_count") - F.sqrt(F.col("rate") * F.col("match_count"))
    )
    scored = null_safe_join(players, tier_rates, ["level"]).withColumn(
        "kill_rate_z", kill_rate_z
    )
    score = F.sqrt(
        sum(F.pow(F.greatest(f"{name}_z", F.lit(0.0)), 2) for name in SIGNALS)
    )
    signal_structs = [
        F.struct(F.col(f"{name}_z").alias("z"), F.lit(name).alias("name"))
        for name in SIGNALS
    ]
    return scored.select(
        "account_id",
        "current_tier",
        "match_count",
        "kill_count",
        "hit_count",
        *[f"{name}_z" for name in SIGNALS],
        score.alias("suspicion_score"),
        F.when(score > 0, F.greatest(*signal_structs)["name"]).alias("main_signal"),
    )


def _with_robust_z_score(
    attacks: DataFrame, group_cols: Sequence[str], max_z: float
) -> DataFrame:
    """Add `z`, the robust z-score of `size` from its group's median and quartiles, clipped to +/- `max_z`."""
    quartiles = F.percentile_approx("size", [0.25, 0.5, 0.75]).alias("quartiles")
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    deviation = F.col("size") - median
    z = F.try_divide(
        deviation * _NORMAL_QUARTILE,
        F.when(deviation > 0, q3 - median).otherwise(median - q1),
    )
    clipped = F.signum(z) * F.least(F.abs(z), F.lit(max_z))
    return null_safe_join(
        attacks, attacks.groupBy(*group_cols).agg(quartiles), group_cols
    ).withColumn("z", clipped)


def _stouffer_z_score(event_type: str) -> Column:
    """Combine an account's z-scores for one event type using Stouffer's method."""
    z = F.when(is_type(event_type), F.col("z"))
    return safe_divide(F.sum(z), F.sqrt(F.count(z)))
