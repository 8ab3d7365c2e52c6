"""Interpretable quality scoring with an additive model: a sum of lookup tables over text statistics."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from arenalake.llm.learning import labelled_sample
from arenalake.llm.text import Texts, map_texts
from arenalake.llm.text_statistics import FEATURES, feature_matrix


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model that predicts `label`, using the full text of at most `max_rows` labelled documents.

    Features are computed on the executors, so no text is collected to the driver. With no labels, every
    text scores 0.5. See `labelled_sample` for how label edge cases are handled.
    """

    def compute_features(texts: Texts) -> dict[str, np.ndarray]:
        return dict(zip(FEATURES, feature_matrix(texts).T, strict=True))

    sample = labelled_sample(docs, labels, max_rows).withColumn(
        "order", F.xxhash64("doc_id")
    )
    schema = ", ".join(f"{name} float" for name in FEATURES)
    table = (
        map_texts(sample, compute_features, schema, ["order", "label"])
        .toArrow()
        .sort_by("order")
    )
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return fit_additive_model(features, table["label"].to_numpy(), config)


def score_quality(
    docs: DataFrame, model: AdditiveModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `carry` columns and `score`, the probability of label 1, in a single scan.

    The score depends only on the text, so identical texts get the same score. Null text is scored as an
    empty string. Duplicate rows are preserved.
    """

    def score_batch(texts: Texts) -> dict[str, np.ndarray]:
        return {"score": model.probabilities(feature_matrix(texts))}

    return map_texts(docs, score_batch, "score double", carry)
