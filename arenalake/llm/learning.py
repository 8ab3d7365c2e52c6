"""Shared classifier utilities: size-limited training samples and a small logistic regression solver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash, returning `doc_id`, `label` and the full `text`.

    `labels_df` has `doc_id` and `label` columns. Labels other than 0 and 1, ids with conflicting labels and
    null ids are ignored. If an id has several texts, the lexicographically smallest is used.
    """
    sampled_labels_df = (
        labels_df.select("doc_id", F.col("label").cast("double"))
        .filter(F.col("label").isin(0, 1))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # Broadcast the labels to avoid shuffling the corpus; the limit caps the broadcast size.
    sampled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    return sampled_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities) - np.log1p(-probabilities)


def log_losses(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits) - targets * logits


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit logistic regression on a few dense features by damped Newton steps, L2-regularized towards `prior`.

    Targets may be probabilities, and `counts` holds the sample weights. Empty input returns the prior.
    """

    def objective(weights: np.ndarray) -> float:
        return counts @ log_losses(features @ weights, targets) + ridge / 2 * np.sum(
            (weights - prior) ** 2
        )

    weights = prior.astype(float)
    while True:
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + ridge * (
            weights - prior
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(prior)), gradient)
        previous_loss = objective(weights)
        while objective(weights - step) > previous_loss:
            step /= 2
        weights = weights - step
        if previous_loss - objective(weights) <= 1e-10 * (1 + previous_loss):
            return weights
