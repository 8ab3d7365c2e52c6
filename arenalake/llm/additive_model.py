"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Each term is a lookup table over the bins of one or two features. Cyclic boosting adds a shallow tree
to each term in turn, so inference needs only table lookups and addition.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from arenalake.llm.learning import log_losses, logit, sigmoid

Term = tuple[int, ...]

# L2 regularization added to each leaf's Hessian sum, to shrink updates for leaves with few rows.
_LEAF_L2_PENALTY = 2.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. A stage stops early if validation loss does not improve for `patience` cycles."""

    bins: int = 32
    pairs: int = 8
    learning_rate: float = 0.05
    max_cycles: int = 300
    patience: int = 15
    folds: int = 4


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin edges per feature and a log-odds table per term (a tuple of feature indices)."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.intercept
            + _sum_term_logits(self.tables, _bin_features(features, self.edges))
        )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit main effects, then the strongest pairwise interactions. Expects shuffled rows and 0/1 labels.

    Each stage averages one fit per fold, holding out that fold for early stopping. With fewer rows than
    folds, the model predicts the smoothed positive rate, which is 0.5 for empty input.
    """
    intercept = float(logit((labels.sum() + 1) / (len(labels) + 2)))
    if len(labels) < config.folds:
        return AdditiveModel([np.empty(0)] * features.shape[1], intercept, {})
    quantiles = np.arange(1, config.bins) / config.bins
    edges = [np.unique(np.quantile(column, quantiles)) for column in features.T]
    bins = _bin_features(features, edges)
    logits = np.full(len(labels), intercept)
    main_effects = _boost(
        [(feature,) for feature in range(len(bins))],
        _fit_single_feature_tree,
        bins,
        labels,
        logits,
        config,
    )
    logits += _sum_term_logits(main_effects, bins)
    interactions = _boost(
        _select_interaction_pairs(bins, labels, logits, config),
        _fit_interaction_tree,
        bins,
        labels,
        logits,
        config,
    )
    return AdditiveModel(edges, intercept, main_effects | interactions)


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Return the bin index of each value, with shape (n_features, n_samples)."""
    return np.array(
        [
            np.searchsorted(cuts, column)
            for cuts, column in zip(edges, features.T, strict=True)
        ]
    )


def _sum_term_logits(tables: dict[Term, np.ndarray], bins: np.ndarray) -> np.ndarray:
    return sum(
        (table[tuple(bins[list(term)])] for term, table in tables.items()),
        np.zeros(bins.shape[1]),
    )


def _cell_indices(term: Term, bins: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each row's index into a term's flattened lookup table."""
    return np.ravel_multi_index(tuple(bins[list(term)]), (num_bins,) * len(term))


def _histogram(
    cells: np.ndarray, labels: np.ndarray, logits: np.ndarray, shape: tuple
) -> np.ndarray:
    """Sum the residuals and log loss Hessians per cell, stacked along the first axis."""
    probabilities = sigmoid(logits)
    weights = (labels - probabilities, probabilities * (1 - probabilities))
    return np.array(
        [
            np.bincount(cells, weight, np.prod(shape)).reshape(shape)
            for weight in weights
        ]
    )


def _boost(
    terms: list[Term],
    fit_tree: Callable[[np.ndarray], np.ndarray],
    bins: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    config: BoostingConfig,
) -> dict[Term, np.ndarray]:
    """Fit a lookup table per term, boosting from `logits`. All terms must have the same number of features."""
    if not terms:
        return {}
    shape = (config.bins,) * len(terms[0])
    cells = np.array([_cell_indices(term, bins, config.bins) for term in terms])

    def fit_fold(val_mask: np.ndarray) -> np.ndarray:
        train_cells = cells.compress(~val_mask, axis=1)
        train_labels = labels[~val_mask]
        train_logits = logits[~val_mask]
        val_cells = cells.compress(val_mask, axis=1)
        val_labels = labels[val_mask]
        val_logits = logits[val_mask]
        tables = np.zeros((len(terms), *shape))
        best_tables = tables.copy()
        best_loss = log_losses(val_logits, val_labels).mean()
        best_cycle = 0
        for cycle in range(1, config.max_cycles + 1):
            for table, train_idx, val_idx in zip(
                tables, train_cells, val_cells, strict=True
            ):
                step = config.learning_rate * fit_tree(
                    _histogram(train_idx, train_labels, train_logits, shape)
                )
                table += step
                train_logits += step.take(train_idx)
                val_logits += step.take(val_idx)
            loss = log_losses(val_logits, val_labels).mean()
            if loss < best_loss - 1e-4:
                best_tables = tables.copy()
                best_loss = loss
                best_cycle = cycle
            elif cycle - best_cycle >= config.patience:
                break
        return best_tables

    fold_ids = np.arange(len(labels)) % config.folds
    mean_tables = np.mean(
        [fit_fold(fold_ids == fold) for fold in range(config.folds)], axis=0
    )
    return dict(zip(terms, mean_tables, strict=True))


def _select_interaction_pairs(
    bins: np.ndarray, labels: np.ndarray, logits: np.ndarray, config: BoostingConfig
) -> list[Term]:
    """Select the feature pairs with the highest gain on the residuals, using one split per feature."""

    def score_pair(pair: Term) -> float:
        histogram = _histogram(
            _cell_indices(pair, bins, config.bins), labels, logits, (config.bins,) * 2
        )
        return sum(map(_gain, _quadrant_sums(histogram))).max()

    return sorted(combinations(range(len(bins)), 2), key=score_pair, reverse=True)[
        : config.pairs
    ]


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _LEAF_L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_single_feature_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = histogram.sum(axis=1, keepdims=True)
    left_sums = histogram.cumsum(axis=1)[:, :-1]
    gains = _gain(left_sums) + _gain(total - left_sums) - _gain(total)
    if depth == 0 or gains.max(initial=0) <= 1e-12:
        return np.repeat(_leaf_value(total), histogram.shape[1])
    child_histograms = np.split(histogram, [gains.argmax() + 1], axis=1)
    return np.concatenate(
        [_fit_single_feature_tree(child, depth - 1) for child in child_histograms]
    )


def _quadrant_sums(histogram: np.ndarray) -> list[np.ndarray]:
    """Return the low-low, low-high, high-low and high-high sums for a split after each pair of bins."""
    both_low = histogram.cumsum(axis=1).cumsum(axis=2)
    first_low = both_low[:, :, -1:]
    second_low = both_low[:, -1:, :]
    total = both_low[:, -1:, -1:]
    return [
        both_low,
        first_low - both_low,
        second_low - both_low,
        total - first_low - second_low + both_low,
    ]


def _fit_interaction_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split per feature and return the leaf value for each pair of bins."""
    quadrants = _quadrant_sums(histogram)
    gains = sum(map(_gain, quadrants))
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = np.array(
        [_leaf_value(quadrant[:, split_row, split_col]) for quadrant in quadrants]
    )
    rows, columns = np.indices(gains.shape)
    return leaf_values[2 * (rows > split_row) + (columns > split_col)]
