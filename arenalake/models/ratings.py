"""Player skill ratings from duels. Ratings stay distributed; only aggregates are collected to the driver."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalake.analytics.duels import DuelGraph, duel_graph, head_to_head
from arenalake.functions.numbers import total
from arenalake.functions.times import parse_micros, utc_date
from arenalake.locations import NO_SUCCESS_MARKER, Location
from arenalake.operators.joins import null_safe_join
from arenalake.operators.unions import union_all
from arenalake.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    scratch_path,
)

# Standard Elo parameters.
INITIAL_RATING = 1500.0
K_FACTOR = 32
RATING_SCALE = 400

_RATINGS_SCHEMA = (
    "node bigint, day string, next_day string, duel_count bigint, rating double"
)
_MIN_STEP_SIZE = 1e-6


def daily_elo(kills: DataFrame, prior_ratings: DataFrame | None = None) -> DataFrame:
    """Compute each account's Elo rating at the end of every date on which it duelled.

    All duels on a date use the ratings from before that date, and each update is based on the mean of
    actual minus expected score. Dates are processed sequentially, and duels within a date in parallel.
    Accounts start from their (`account_id`, `rating`) row in `prior_ratings`, if present.

    Each rating is written once, keyed by the account's next active date, so each date reads and
    writes only the accounts active on it.
    """
    spark = kills.sparkSession
    # Date strings sort correctly and are not inlined by codegen, so all iterations reuse the generated code.
    dated_kills = kills.withColumn("day", _duel_date().cast("string"))
    records = head_to_head(dated_kills.filter(F.col("day").isNotNull()), "day")
    graph = duel_graph(records.hint("rebalance", "day"), partition_by="day")
    schedule = materialize(
        _build_rating_schedule(graph, prior_ratings).hint("rebalance", "day"),
        partition_by="day",
    )
    ratings_dir = Location(spark, scratch_path(spark, "ratings"))
    ratings_dir.make_folder()

    def read_ratings() -> DataFrame:
        return spark.read.schema(_RATINGS_SCHEMA).parquet(ratings_dir.path)

    for day in sorted(row.day for row in schedule.select("day").distinct().collect()):
        day_schedule = schedule.filter(F.col("day") == day)
        initial_ratings = day_schedule.filter(F.col("opening").isNotNull()).select(
            "node", "opening"
        )
        ratings = (
            read_ratings()
            .filter(F.col("next_day") == day)
            .select("node", "rating")
            .union(initial_ratings)
        )
        updated_ratings = _update_daily_ratings(
            graph.records.filter(F.col("day") == day), day_schedule, ratings
        )
        # Sort by next_day so later reads can skip other dates using Parquet statistics.
        updated_ratings.sortWithinPartitions("next_day").write.options(
            **NO_SUCCESS_MARKER
        ).parquet(ratings_dir.path, "append")
    rating_date = F.col("day").cast("date").alias("rating_date")
    return graph.with_accounts(read_ratings()).select(
        "account_id", rating_date, "duel_count", "rating"
    )


def _build_rating_schedule(
    graph: DuelGraph, prior_ratings: DataFrame | None
) -> DataFrame:
    """Return each active (`node`, `day`) with its `next_day` and, on the first day, its `opening` rating."""
    active_days = graph.records.select("node", "day").distinct()
    initial_rating = F.lit(INITIAL_RATING)
    if prior_ratings is not None:
        active_days = active_days.join(
            graph.accounts.join(prior_ratings, "account_id").select("node", "rating"),
            "node",
            "left",
        )
        initial_rating = F.coalesce("rating", initial_rating)
    node_window = Window.partitionBy("node").orderBy("day")
    is_first_day = F.lag("day").over(node_window).isNull()
    return active_days.select(
        "node",
        "day",
        F.lead("day").over(node_window).alias("next_day"),
        F.when(is_first_day, initial_rating).alias("opening"),
    )


def compute_elo_updates(
    ratings: DataFrame, kills: DataFrame, new_kills: DataFrame
) -> DataFrame:
    """Return the rows to upsert into stored `daily_elo` ratings. `kills` must include `new_kills`.

    A late-arriving duel affects its own date and all later dates, so only those are recomputed.
    """
    new_duels = new_kills.filter(
        F.col("attacker_account_id") != F.col("victim_account_id")
    )
    recompute_from = new_duels.agg(F.min(_duel_date())).scalar()
    unaffected_ratings = ratings.filter(F.col("rating_date") < recompute_from)
    prior_ratings = unaffected_ratings.groupBy("account_id").agg(
        F.max_by("rating", "rating_date").alias("rating")
    )
    # Valid timestamp strings sort in date order, and filtering on the raw string allows predicate pushdown.
    recent_kills = kills.filter(F.col("event_time") >= recompute_from.cast("string"))
    return daily_elo(recent_kills, materialize(prior_ratings))


def _duel_date() -> Column:
    return utc_date(parse_micros("event_time"))


def _join_player_and_opponent_values(
    records: DataFrame, values: DataFrame
) -> DataFrame:
    """Add the account's value as `own` and its opponent's value as `theirs`."""
    with_player_value = null_safe_join(records, values.toDF("node", "own"), ["node"])
    return null_safe_join(
        with_player_value, values.toDF("neighbour", "theirs"), ["neighbour"]
    )


def _update_daily_ratings(
    records: DataFrame, schedule: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute end-of-day ratings from one day's duel records, schedule rows and starting ratings."""
    duel_count = F.col("wins") + F.col("losses")
    residual = F.col("wins") - duel_count / (
        1 + F.pow(10, (F.col("theirs") - F.col("own")) / RATING_SCALE)
    )
    return (
        union_all([_join_player_and_opponent_values(records, ratings), schedule])
        .groupBy("node", "day")
        .agg(
            F.max("next_day").alias("next_day"),
            F.sum(duel_count).alias("duel_count"),
            (F.max("own") + K_FACTOR * F.sum(residual) / F.sum(duel_count)).alias(
                "rating"
            ),
        )
    )


def bradley_terry(kills: DataFrame, tolerance: float = 0.004) -> DataFrame:
    """Fit a Bradley-Terry `strength` per duelling account, where P(a beats b) = 1 / (1 + exp(b - a)).

    The objective is the duels' log loss plus an L2 penalty of half the sum of squared strengths. Each
    iteration takes a Newton step for all accounts in parallel, halving the step size if the cost rises.
    The penalty bounds the optimality gap by half the squared gradient norm, so the final cost is
    guaranteed to be within a relative `tolerance` of the minimum.
    """
    graph = duel_graph(head_to_head(kills))
    fit, metrics = _evaluate_objective(
        graph.records, graph.accounts.select("node", F.lit(0.0))
    )
    step_size = 1.0
    while metrics["slack"] > tolerance * (metrics["cost"] - metrics["slack"]):
        updated_strength = F.col("strength") - step_size * F.col("gradient") / F.col(
            "curvature"
        )
        trial_fit, trial_metrics = _evaluate_objective(
            graph.records, fit.select("node", updated_strength)
        )
        if trial_metrics["cost"] < metrics["cost"]:
            release(fit)
            fit, metrics = trial_fit, trial_metrics
            # Cap the step below 1, or two players who only duel each other would oscillate indefinitely.
            step_size = min(0.9, 2 * step_size)
        elif step_size > _MIN_STEP_SIZE:
            release(trial_fit)
            step_size /= 2
        else:
            raise ArithmeticError(
                f"floating point cannot bring the fit within {tolerance} of the best"
            )
    return graph.with_accounts(fit.select("node", "strength"))


def _evaluate_objective(
    records: DataFrame, strengths: DataFrame
) -> tuple[DataFrame, dict[str, float]]:
    """Return per-node gradient and curvature, plus the total `cost` and optimality gap bound (`slack`)."""
    strength_diff = F.col("own") - F.col("theirs")
    win_probability = 1 / (1 + F.exp(-strength_diff))
    duel_count = F.col("wins") + F.col("losses")
    strength = F.max("own")
    fit = (
        _join_player_and_opponent_values(records, strengths)
        .groupBy("node")
        .agg(
            strength.alias("strength"),
            (
                F.sum(F.col("wins") * _softplus(-strength_diff))
                + strength * strength / 2
            ).alias("cost"),
            (F.sum(duel_count * win_probability - F.col("wins")) + strength).alias(
                "gradient"
            ),
            (F.sum(duel_count * win_probability * (1 - win_probability)) + 1).alias(
                "curvature"
            ),
        )
    )
    return materialize_with_metrics(
        fit, cost=total("cost"), slack=total(F.pow("gradient", 2) / 2)
    )


def _softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
