"""Model evaluation metrics on held-out rows, compared with a naive baseline.

Each function takes scored rows with an `is_test` flag and returns one row with `metric`, `test_count`,
`model_value` and `baseline_value`. A value is null if there are too few rows to compute it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.functions.numbers import total
from arenalake.operators.running import BlockedOrder, with_preceding_sum
from arenalake.scratch import materialize

_PROBABILITY_BLOCKS = 65_536


def root_mean_squared_error(
    scored: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the root mean squared error (RMSE), which penalizes large errors most."""
    return _evaluate_against_baseline(
        scored,
        label_col,
        prediction_col,
        "rmse",
        lambda error: F.sqrt(F.avg(error * error)),
    )


def mean_absolute_error(
    scored: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute the mean absolute error (MAE)."""
    return _evaluate_against_baseline(
        scored, label_col, prediction_col, "mae", lambda error: F.avg(F.abs(error))
    )


def _evaluate_against_baseline(
    scored: DataFrame,
    label_col: str,
    prediction_col: str,
    metric_name: str,
    metric_fn: Callable[[Column], Column],
) -> DataFrame:
    """Compute a metric for the model and for a baseline that always predicts the mean training label."""
    labelled = scored.filter(F.col(label_col).isNotNull())
    training_mean = labelled.filter(~F.col("is_test")).agg(F.avg(label_col)).scalar()
    return (
        labelled.filter("is_test")
        .withColumn("guess", training_mean)
        .agg(
            F.lit(metric_name).alias("metric"),
            F.count("*").alias("test_count"),
            metric_fn(F.col(prediction_col) - F.col(label_col)).alias("model_value"),
            metric_fn(F.col("guess") - F.col(label_col)).alias("baseline_value"),
        )
    )


def area_under_roc(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute exact ROC AUC: the probability that a positive outranks a negative, counting ties as half."""
    positives = F.col("trues")
    negatives = F.col("falses")
    counts_by_score = materialize(
        scored.filter("is_test")
        .groupBy(probability_col)
        .agg(
            F.count_if(label_col).alias("trues"),
            F.count_if(~F.col(label_col)).alias("falses"),
        )
    )
    score_order = BlockedOrder(
        [], F.floor(F.col(probability_col) * _PROBABILITY_BLOCKS), [probability_col]
    )
    concordant_pairs = F.sum(positives * (F.col("falses_below") + negatives / 2))
    return with_preceding_sum(
        counts_by_score, "falses_below", negatives, score_order
    ).agg(
        F.lit("auc").alias("metric"),
        total(positives + negatives).alias("test_count"),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("model_value"),
        F.lit(0.5).alias("baseline_value"),
    )
