"""Player models: play style clustering, tier prediction and churn prediction."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.analytics.activity import player_activity_dates
from arenalake.functions.numbers import safe_divide
from arenalake.layers.profiles import tier_level
from arenalake.layers.silver import is_role, is_type, with_roles
from arenalake.models import training
from arenalake.schemas import DAMAGE, KILL, TIERS
from arenalake.scratch import materialize_with_metrics

LONG_RANGE = 100
PLAY_STYLES = 4


def aggregate_player_stats(events: DataFrame) -> DataFrame:
    """Count kills, deaths, hits and pickups per account across all gameplay events."""
    is_kill, is_hit = is_type(KILL), is_type(DAMAGE)
    is_attacker = is_role("attacker")
    is_victim = is_role("victim")
    conditions = {
        "kills": is_attacker & is_kill,
        "long_kills": is_attacker & (F.col("distance") > LONG_RANGE),
        "deaths": is_victim & is_kill,
        "hits_dealt": is_attacker & is_hit,
        "hits_taken": is_victim & is_hit,
        "pickups": is_role("picker"),
    }
    per_account = with_roles(events, "event_type", "distance").groupBy("account_id")
    return per_account.agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )


def playstyle_clusters(events: DataFrame, seed: int) -> DataFrame:
    """Assign players to four k-means clusters by their shares of kills, pickups and long-range kills."""
    action_count = F.col("kills") + F.col("deaths") + F.col("pickups")
    shares = {
        "kill_share": F.col("kills") / action_count,
        "pickup_share": F.col("pickups") / action_count,
        "long_share": safe_divide("long_kills", "kills"),
    }
    players = (
        aggregate_player_stats(events)
        .filter(action_count > 0)
        .withColumns(shares)
        .select("account_id", *shares)
    )
    players, metrics = materialize_with_metrics(players, players=F.count("*"))
    if not metrics["players"]:
        return players.withColumn("cluster_id", F.lit(0))
    dataset = training.with_features(players, [F.col(name) for name in shares])
    kmeans = KMeans(
        k=PLAY_STYLES, seed=seed, maxIter=100, tol=5e-4, predictionCol="cluster_id"
    )
    return kmeans.fit(dataset).transform(dataset).drop("features")


def tier_prediction(events: DataFrame, current_profiles: DataFrame) -> DataFrame:
    """Predict the tier level of each player with a kill or death, using only gameplay statistics."""
    players = (
        aggregate_player_stats(events)
        .filter(F.col("kills") + F.col("deaths") > 0)
        .join(current_profiles, "account_id", "left")
        .select(
            "*",
            tier_level("current_tier").alias("tier_level"),
            training.is_held_out("account_id"),
        )
    )
    features = [
        _win_loss_margin("kills", "deaths"),
        _win_loss_margin("hits_dealt", "hits_taken"),
        F.col("long_kills") / (F.col("kills") + 2),
        *[
            F.log1p(name)
            for name in ("kills", "deaths", "hits_dealt", "hits_taken", "pickups")
        ],
    ]
    max_level = float(len(TIERS) - 1)
    scored = training.with_regression(
        players, features, F.col("tier_level"), default=max_level / 2
    )
    clipped_level = F.greatest(F.least("prediction", F.lit(max_level)), F.lit(0.0))
    return scored.select(
        "account_id", "tier_level", "is_test", clipped_level.alias("predicted_level")
    )


def _win_loss_margin(wins_col: str, losses_col: str) -> Column:
    """Return the win-loss margin between -1 and 1, smoothed toward 0 for small samples."""
    return (F.col(wins_col) - F.col(losses_col)) / (
        F.col(wins_col) + F.col(losses_col) + 6
    )


def churn_prediction(events: DataFrame, cutoff: Column) -> DataFrame:
    """Predict the churn probability of each player active before the cutoff.

    Churn means no activity on or after the cutoff. Features capture the recency, frequency and volume of
    activity before the cutoff.
    """
    days_ago = F.col("days_ago")
    days_before_cutoff = F.when(days_ago > 0, days_ago)
    players = (
        player_activity_dates(events)
        .groupBy("account_id", "activity_date")
        .count()
        .withColumn("days_ago", F.datediff(cutoff, "activity_date"))
        .groupBy("account_id")
        .agg(
            F.count(days_before_cutoff).alias("active_days"),
            F.bool_and(days_ago > 0).alias("churned"),
            F.min(days_before_cutoff).alias("idle_days"),
            F.max(days_before_cutoff).alias("age_days"),
            F.count_if(days_before_cutoff <= training.HORIZON_DAYS).alias(
                "recent_days"
            ),
            F.sum(F.when(days_ago > 0, F.col("count"))).alias("past_events"),
        )
        .filter(F.col("active_days") > 0)
        .select("*", training.is_held_out("account_id"))
    )
    avg_gap_days = (
        F.col("age_days") - F.col("idle_days") + training.HORIZON_DAYS
    ) / F.col("active_days")
    feature_cols = [
        "active_days",
        "idle_days",
        "age_days",
        "recent_days",
        "past_events",
    ]
    features = [
        F.log1p(column) for column in (*feature_cols, F.col("idle_days") / avg_gap_days)
    ]
    return training.with_probability(players, features, F.col("churned")).select(
        "account_id",
        "active_days",
        "churned",
        "is_test",
        F.col("prediction").alias("churn_probability"),
    )
