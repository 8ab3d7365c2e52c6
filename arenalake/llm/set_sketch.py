"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive summary of a set.

Each element generates points with exponentially distributed spacing, each assigned to a random register.
A register stores its minimum point, quantised to a 16-bit level on a logarithmic scale where smaller
points map to higher levels. The fraction of equal registers in two sketches approximates the Jaccard
similarity of their sets.
"""

import numpy as np

from arenalake.llm.arrays import segment_ids, splitmix64

LEVEL = np.dtype("<u2")
BASE = 1.001
RATE = 20.0

_POINTS_PER_STEP = 1 << 18


def sketch_sets(
    elements: np.ndarray, bounds: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute one row of levels per set in a ragged array of 64-bit hashes. An empty set gives all zeros.

    An element stops generating points once they exceed every register minimum of its set. This early
    termination does not change the result, so the sketch depends only on the set.
    """
    sizes = np.diff(bounds)
    min_points = np.full((len(sizes), n_registers), np.inf)
    row_offsets = segment_ids(sizes) * n_registers
    last_points = np.zeros(len(elements))
    n_generated = 0
    while len(elements):
        n_draws = max(1, min(n_generated // 2, _POINTS_PER_STEP // len(elements)))
        draws = splitmix64(
            elements
            ^ splitmix64(np.arange(n_generated, n_generated + n_draws))[:, None]
        )
        points = -np.log(((draws >> np.uint64(20)).astype(np.int64) + 0.5) * 2.0**-44)
        points[0] += last_points
        points = points.cumsum(axis=0) if n_draws > 1 else points
        register_ids = (draws.view(np.int64) & 0xFFFFF) * n_registers >> 20
        np.minimum.at(
            min_points.ravel(), (row_offsets + register_ids).ravel(), points.ravel()
        )
        active = np.flatnonzero(
            points[-1] < min_points.max(axis=1)[row_offsets // n_registers]
        )
        elements = elements[active]
        row_offsets = row_offsets[active]
        last_points = points[-1][active]
        n_generated += n_draws
    levels = np.floor(1 - np.log(min_points / (RATE * n_registers)) / np.log(BASE))
    return levels.clip(0, np.iinfo(LEVEL).max).astype(LEVEL)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(first, second)


def log_likelihoods(
    first: np.ndarray,
    second: np.ndarray,
    first_sizes: np.ndarray,
    second_sizes: np.ndarray,
    similarities: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood of each Jaccard similarity for pairs of sketches of non-empty sets.

    The counts of registers in which the first sketch is higher, lower and equal are multinomial, with
    probabilities determined by the similarity and both set sizes. A similarity that is infeasible for the
    sizes has log-likelihood -inf. The argmax of each row gives the joint maximum-likelihood estimate.
    """
    n_higher, n_lower = (
        np.count_nonzero(mask, axis=1)[:, None]
        for mask in (first > second, first < second)
    )
    size_fraction = (first_sizes / (first_sizes + second_sizes))[:, None]
    only_first = size_fraction - (1 - size_fraction) * similarities
    only_second = 1 - size_fraction - size_fraction * similarities
    p_higher = _exceedance_probability(only_first)
    p_lower = _exceedance_probability(only_second)
    n_equal = first.shape[1] - n_higher - n_lower
    log_probs = (
        n_higher * np.log(p_higher)
        + n_lower * np.log(p_lower)
        + n_equal * np.log1p(-p_higher - p_lower)
    )
    return np.where(np.minimum(only_first, only_second) < -1e-12, -np.inf, log_probs)


def _exceedance_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is higher, given the fraction of the union unique to it."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, 1e-12) * (BASE - 1) / BASE
    ) / np.log(BASE)
