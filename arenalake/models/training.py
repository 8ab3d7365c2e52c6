"""Shared helpers for supervised models: train/test split, cutoff date and model fitting."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.scratch import materialize_with_metrics

HOLDOUT_ID_SUFFIXES = ("0", "1", "2")
HORIZON_DAYS = 7
_L2_PENALTY = 0.001
# A robust fit has converged once the mean change in predictions is within this fraction of the Huber threshold.
_CONVERGENCE_TOLERANCE = 0.02


def is_held_out(id_col: str) -> Column:
    """Return whether an id belongs to the test set, which is excluded from training."""
    return F.substring(id_col, -1, 1).isin(*HOLDOUT_ID_SUFFIXES).alias("is_test")


def cutoff_date(bronze: DataFrame) -> Column:
    """Return the date a week before the latest ingestion, which splits history from the prediction horizon."""
    return F.date_sub(bronze.agg(F.max("ingestion_date")).scalar(), HORIZON_DAYS)


def with_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add the `features` vector that Spark's estimators expect."""
    feature_array = F.array(*[feature.cast("double") for feature in features])
    return df.withColumn("features", array_to_vector(feature_array))


def with_regression(
    df: DataFrame, features: Sequence[Column], label: Column, default: float
) -> DataFrame:
    """Add a `prediction` from a ridge regression trained on the labelled rows where `is_test` is false."""
    df, train_df, constant_prediction = _prepare_training_data(
        df, features, label, default
    )
    if constant_prediction is not None:
        return df.withColumn("prediction", F.lit(constant_prediction))
    model = LinearRegression(regParam=_L2_PENALTY, solver="normal").fit(train_df)
    return df.withColumn("prediction", _linear_predictor(model, features))


def with_robust_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    """Add a `prediction` like `with_regression`, but use Huber loss to limit the influence of outliers.

    Runs iteratively reweighted least squares from the median label until the predictions converge. The
    loss is quadratic up to half the labels' interquartile range. Predicts 0 if there are no labels.
    """
    df, train_df, constant_prediction = _prepare_training_data(df, features, label, 0.0)
    if constant_prediction is not None:
        return df.withColumn("prediction", F.lit(constant_prediction))
    q1, median, q3 = train_df.approxQuantile("label", [0.25, 0.5, 0.75], 1e-4)
    huber_threshold = (q3 - q1) / 2 or 1.0
    prediction = F.lit(median)
    mean_change = huber_threshold
    while mean_change > _CONVERGENCE_TOLERANCE * huber_threshold:
        weight = huber_threshold / F.greatest(
            F.abs(F.col("label") - prediction), F.lit(huber_threshold)
        )
        estimator = LinearRegression(
            regParam=_L2_PENALTY, solver="normal", weightCol="weight"
        )
        previous_prediction = prediction
        prediction = _linear_predictor(
            estimator.fit(train_df.withColumn("weight", weight)), features
        )
        mean_change = train_df.agg(
            F.avg(F.abs(prediction - previous_prediction))
        ).first()[0]
    return df.withColumn("prediction", prediction)


def with_probability(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    """Add a `prediction` from a logistic regression: the probability that the label is true."""
    df, train_df, constant_prediction = _prepare_training_data(df, features, label, 0.5)
    if constant_prediction is not None:
        return df.withColumn("prediction", F.lit(constant_prediction))
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-4).fit(train_df)
    return df.withColumn(
        "prediction", 1 / (1 + F.exp(-_linear_predictor(model, features)))
    )


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Convert a fitted model to a column expression, so tasks need neither vectors nor the model."""
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return sum((weight * feature for weight, feature in terms), F.lit(model.intercept))


def _prepare_training_data(
    df: DataFrame, features: Sequence[Column], label: Column, default: float
) -> tuple[DataFrame, DataFrame, float | None]:
    """Return all rows, the training rows, and a constant prediction if labels are absent or all equal."""
    df, label_stats = materialize_with_metrics(
        df.withColumn("label", F.when(~F.col("is_test"), label.cast("double"))),
        least=F.min("label"),
        greatest=F.max("label"),
    )
    constant_prediction = None
    if label_stats["least"] == label_stats["greatest"]:
        constant_prediction = (
            default if label_stats["least"] is None else label_stats["least"]
        )
    return (
        df,
        with_features(df.filter(F.col("label").isNotNull()), features),
        constant_prediction,
    )
