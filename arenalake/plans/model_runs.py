"""Queries that fit and apply rating and prediction models in a single run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.models import (
    cheating,
    durations,
    evaluation,
    players,
    ratings,
    recommendations,
)
from arenalake.models.training import cutoff_date
from arenalake.operators.unions import union_all
from arenalake.plans.inputs import SEED, open_inputs
from arenalake.schemas import ACCOUNT_FIELDS, MATCH_END, KILL, PICKUP
from arenalake.session import run_concurrently


def daily_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's Elo rating at the end of every day with a duel.

    Ratings start at 1500. All duels on a given day use the previous day's ratings, so their order
    does not matter.
    """
    return ratings.daily_elo(open_inputs(spark, data_dir).kills())


def skill_strength_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Bradley-Terry strength for each player on the full kill history.

    For matchmaking: a player of strength a beats one of strength b with probability 1 / (1 + exp(b - a)).
    Regularization keeps the strengths of undefeated players finite.
    """
    return ratings.bradley_terry(open_inputs(spark, data_dir).kills())


def playstyle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four playstyles by combat, looting and long-range activity.

    K-means runs on three ratio features, so clusters reflect style rather than activity volume.
    Cluster IDs are arbitrary.
    """
    return players.playstyle_clusters(
        open_inputs(spark, data_dir).events(KILL, PICKUP), SEED
    )


def tier_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's tier level from gameplay features only.

    Used to place unranked players and identify misranked ones. The tiers of accounts marked `is_test`
    are held out from training.
    """
    inputs = open_inputs(spark, data_dir)
    return players.tier_prediction(inputs.gameplay(), inputs.current_profiles())


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each player is inactive during the last week of the log.

    Features use only activity before that week, and accounts marked `is_test` are held out from
    training.
    """
    inputs = open_inputs(spark, data_dir)
    return players.churn_prediction(inputs.gameplay(), cutoff_date(inputs.bronze()))


def weapon_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three weapons each player has not used, based on players with the same favourite weapon.

    The last week of the log is held out from training so it can be used for evaluation.
    """
    inputs = open_inputs(spark, data_dir)
    return recommendations.recommend_weapons(
        inputs.kills(), cutoff_date(inputs.bronze())
    )


def lost_end_duration_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each match's duration without using its end event.

    Imputes durations for matches with a missing end event. Matches with a known duration are also
    scored, and those marked `is_test` are used to measure the error.
    """
    return durations.estimate_durations(
        open_inputs(spark, data_dir).all_events(MATCH_END)
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tier, churn and duration models against naive baselines on held-out rows.

    A model that no longer beats its baseline should not be used.
    """
    model_queries = (tier_prediction, churn_prediction, lost_end_duration_estimate)
    tier_df, churn_df, duration_df = run_concurrently(
        spark, *[partial(query, spark, data_dir) for query in model_queries]
    )
    metrics_by_model = {
        "tier": evaluation.root_mean_squared_error(
            tier_df, "tier_level", "predicted_level"
        ),
        "churn": evaluation.area_under_roc(churn_df, "churned", "churn_probability"),
        "duration": evaluation.mean_absolute_error(
            duration_df, "duration_seconds", "estimated_seconds"
        ),
    }
    return union_all(
        df.select(F.lit(name).alias("model"), "*")
        for name, df in metrics_by_model.items()
    )


def cheat_suspect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each attacker's kill rate, range and damage are for their tier and weapons.

    The score prioritizes accounts for manual review and is not proof of cheating. `main_signal` indicates
    what to investigate first.
    """
    inputs = open_inputs(spark, data_dir)
    columns = [
        "match_id",
        *ACCOUNT_FIELDS,
        "weapon",
        "distance",
        "damage_type",
        "damage",
    ]
    events_df = inputs.reusable(inputs.gameplay(), columns)
    return cheating.compute_suspicion_scores(events_df, inputs.current_profiles())
