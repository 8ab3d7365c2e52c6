"""Word shingle sets and their exact intersection sizes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arenalake.llm.arrays import sizes_to_bounds, segment_ids, concat_ranges, run_bounds
from arenalake.llm.text import Texts, window_hashes

_SHINGLES_PER_PRODUCT = 4096


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words has one shingle. A null text or one with no words has none.
    """
    texts = Texts(pc.ascii_lower(column))
    # Zero-pad short texts to the width of one shingle.
    padded_sizes = np.where(
        texts.word_counts > 0, np.maximum(texts.word_counts, width), 0
    )
    padded_bounds = sizes_to_bounds(padded_sizes)
    words = np.zeros(padded_bounds[-1], np.uint64)
    words[concat_ranges(padded_bounds[:-1], texts.word_counts)] = texts.word_hashes()
    hashes = window_hashes(words, width)
    counts = np.maximum(padded_sizes - width + 1, 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(padded_bounds, counts)
    )
    sets = [values[run_bounds(values)[:-1]] for values in sorted_hashes]
    return np.concatenate(sets), sizes_to_bounds(
        [len(shingle_set) for shingle_set in sets]
    )


def intersection_sizes(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes for the sets in a ragged array. Intended for a small number of sets."""
    sizes = np.diff(bounds)
    order = np.argsort(elements)
    set_counts = np.diff(run_bounds(elements[order]))
    # Only elements in multiple sets matter. They form the columns of an incidence matrix, multiplied in blocks.
    set_ids = segment_ids(sizes)[order][np.repeat(set_counts > 1, set_counts)]
    column_ids = segment_ids(set_counts[set_counts > 1])
    block_bounds = run_bounds(column_ids // _SHINGLES_PER_PRODUCT)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, end in zip(block_bounds, block_bounds[1:]):
        incidence = np.zeros(
            (len(sizes), column_ids[end - 1] - column_ids[start] + 1), np.float32
        )
        incidence[set_ids[start:end], column_ids[start:end] - column_ids[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
