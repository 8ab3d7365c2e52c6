"""Quality rules: fixed length and repetition thresholds, followed by a calibrated n-gram classifier.

The classifier is a logistic regression on the relative frequencies of hashed word and character
n-grams. It is fitted on a bounded sample, and Platt scaling on a held-out set converts its margin
into a probability. Evaluating a corpus takes a single scan with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.numbers import zero_if_null
from arenalake.llm.arrays import segment_sums, segment_ids, split_batches_by_size
from arenalake.llm.learning import fit_logistic, labelled_sample, sigmoid
from arenalake.llm.shipping import broadcast_with_code
from arenalake.llm.text import Texts, map_texts, ngram_starts, window_hashes
from arenalake.llm.text_statistics import BASE_COUNTS, base_counts
from arenalake.scratch import materialize, release

WORD_WIDTHS = (1, 2)
CHARACTER_WIDTHS = (2, 4)
# Each of the four n-gram types is hashed into its own range of buckets.
BUCKET_BITS = 14
FEATURE_COUNT = (len(WORD_WIDTHS) + len(CHARACTER_WIDTHS)) << BUCKET_BITS

_EPOCHS = 8
_LEARNING_RATE = 2.0
# Keeps updates for rare n-grams small, so that the model does not overfit to individual texts.
_DAMPING = 1e-4


class _TrainingExample(NamedTuple):
    buckets: np.ndarray
    shares: np.ndarray
    label: float


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramModel:
    """A linear model with one weight per n-gram bucket."""

    weights: np.ndarray
    intercept: float

    def margins(self, texts: Texts) -> np.ndarray:
        margins = np.full(len(texts), self.intercept)
        for buckets, bounds in _ngram_buckets(texts):
            margins += segment_sums(
                self.weights.take(buckets), bounds, float
            ) / np.maximum(np.diff(bounds), 1)
        return margins


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16_000_000,
    long_text_bytes: int = 250_000,
) -> NgramModel:
    """Fit a model that predicts the probability of label 1, using a sample of the labelled documents.

    The sample is capped at `max_rows` untruncated texts and `max_bytes` in total. Texts longer than
    `long_text_bytes` use only the budget left by the others. A quarter of the sample is held out for
    calibration. Unless both classes appear in the training set, the model predicts 0.5 for every text. See
    `labelled_sample` for how label edge cases are handled.
    """
    table = _collect_sample(
        labelled_sample(docs, labels, max_rows), max_bytes, long_text_bytes
    )
    training, held_out = [], []
    for batch in split_batches_by_size(table.to_batches(), "text", 1 << 17):
        text_hashes, sample_labels = (
            batch[name].to_pylist() for name in ("order", "label")
        )
        for text_hash, *example in zip(
            text_hashes,
            *_ngram_frequencies(Texts(batch["text"])),
            sample_labels,
            strict=True,
        ):
            # Split on the text hash so that identical texts end up in the same set.
            (training if text_hash % 4 else held_out).append(_TrainingExample(*example))
    if len({example.label for example in training}) < 2:
        return NgramModel(np.zeros(FEATURE_COUNT), 0.0)
    return _calibrate_model(_fit_weights(training), held_out)


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `carry` columns with its `BASE_COUNTS`, `base_failed`, `kept` and `probability`.

    `base_failed` flags texts that are too short or too repetitive; the rest are kept if their probability
    meets the threshold. Null text is treated as empty and fails. Rows are evaluated independently, so
    duplicate rows and null ids are preserved.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def evaluate_batch(texts: Texts) -> dict[str, np.ndarray]:
        counts = base_counts(texts)
        too_repetitive = (
            100 * counts["n_repeat_words"]
            > thresholds.max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < thresholds.min_words) | too_repetitive
        probability = sigmoid(broadcast_model.value.margins(texts))
        passes_filter = ~base_failed & (probability >= thresholds.min_probability)
        return {
            **counts,
            "base_failed": base_failed,
            "kept": passes_filter,
            "probability": probability,
        }

    counts_ddl = ", ".join(f"{name} long" for name in BASE_COUNTS)
    return map_texts(
        docs,
        evaluate_batch,
        f"{counts_ddl}, base_failed boolean, kept boolean, probability double",
        carry,
    )


def _collect_sample(
    sample: DataFrame, max_bytes: int, long_text_bytes: int
) -> pa.Table:
    """Collect the rows that fit in `max_bytes`, in hash `order`. The single-task window sees sizes, not text."""
    materialized = materialize(
        sample.withColumns(
            {"order": F.xxhash64("text"), "bytes": zero_if_null(F.octet_length("text"))}
        )
    )
    priority_window = Window.orderBy(
        F.greatest("bytes", F.lit(long_text_bytes)), "order", "doc_id"
    )
    cumulative_sizes = materialized.select(
        "doc_id", F.sum("bytes").over(priority_window).alias("filled")
    )
    table = materialized.join(
        cumulative_sizes.filter(F.col("filled") <= max_bytes), "doc_id", "left_semi"
    ).toArrow()
    release(materialized)
    return table.sort_by([("order", "ascending"), ("label", "ascending")])


def _ngram_buckets(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash bucket of every occurrence as a ragged array grouped by text."""
    words = (_mark_repeated_words(texts), texts.word_bounds)
    characters = texts.code_points()
    ngram_specs = [(*words, width) for width in WORD_WIDTHS] + [
        (*characters, width) for width in CHARACTER_WIDTHS
    ]
    for spec_index, (symbols, symbol_bounds, width) in enumerate(ngram_specs):
        start_mask, bounds = ngram_starts(symbol_bounds, width)
        buckets = window_hashes(symbols, width)[start_mask] >> (
            8 * symbols.itemsize - BUCKET_BITS
        )
        yield buckets.astype(np.int32) + (spec_index << BUCKET_BITS), bounds


def _mark_repeated_words(texts: Texts) -> np.ndarray:
    """Return word hashes with consecutive repeats replaced by a sentinel, so repetition becomes a feature."""
    hashes = texts.word_hashes()
    has_next, _ = ngram_starts(texts.word_bounds, 2)
    hashes[1:][has_next[:-1] & (hashes[1:] == hashes[:-1])] = 1
    return hashes


def _ngram_frequencies(texts: Texts) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return each text's non-empty buckets and their relative frequencies within each n-gram type."""
    flat_indices, frequencies = [], []
    for buckets, bounds in _ngram_buckets(texts):
        totals = np.diff(bounds)
        unique_indices, counts = np.unique(
            segment_ids(totals) * FEATURE_COUNT + buckets, return_counts=True
        )
        flat_indices.append(unique_indices)
        frequencies.append(counts / totals[unique_indices // FEATURE_COUNT])
    order = np.argsort(np.concatenate(flat_indices), kind="stable")
    text_ids, bucket_ids = np.divmod(np.concatenate(flat_indices)[order], FEATURE_COUNT)
    split_points = np.searchsorted(text_ids, np.arange(1, len(texts)))
    compact_buckets = bucket_ids.astype(np.min_scalar_type(FEATURE_COUNT - 1))
    return np.split(compact_buckets, split_points), np.split(
        np.concatenate(frequencies, dtype=np.float32)[order], split_points
    )


def _fit_weights(examples: list[_TrainingExample]) -> np.ndarray:
    """Minimise the log loss with AdaGrad. Frequencies sum to a constant, so no intercept is needed."""
    weights = np.zeros(FEATURE_COUNT)
    squared_gradients = np.full(FEATURE_COUNT, _DAMPING)
    for _ in range(_EPOCHS):
        for buckets, frequencies, label in examples:
            gradient = (sigmoid(weights[buckets] @ frequencies) - label) * frequencies
            squared_gradients[buckets] += gradient**2
            weights[buckets] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_gradients[buckets])
            )
    return weights


def _calibrate_model(
    weights: np.ndarray, held_out: list[_TrainingExample]
) -> NgramModel:
    """Calibrate the weights with Platt scaling. A small held-out set leaves them almost unchanged."""
    labels = np.array([example.label for example in held_out])
    margins = np.array(
        [weights[example.buckets] @ example.shares for example in held_out]
    )
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([margins, np.ones_like(margins)])
    slope, intercept = fit_logistic(
        features, targets, np.ones_like(margins), np.array([1.0, 0.0]), ridge=1.0
    )
    return NgramModel(slope * weights, intercept)
