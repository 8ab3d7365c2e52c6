"""Pairwise document comparison within a tile, a bounded-size group processed by a single task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from arenalake.llm.arrays import (
    sizes_to_bounds,
    iter_groups,
    from_binary,
    segment_ids,
    chunk_slices,
    concat_ranges,
    run_bounds,
    split_batches_by_size,
    align_batches_to_groups,
)
from arenalake.llm.set_sketch import LEVEL, log_likelihoods
from arenalake.llm.shingles import intersection_sizes, shingle_sets

# Document roles in a tile. Each LEFT is compared with each RIGHT; BOTH is compared with all other documents.
LEFT, BOTH, RIGHT = 0, 1, 2
_PAIRS_PER_STEP = 1 << 13


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search sizing for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no LSH band with probability about 2e-6.
    Exact verification is skipped only if the pair's sketches make some lower similarity exp(`doubt`) times
    more likely than any that meets the threshold, which is rarer still. A block (one side of a tile) is
    limited to roughly `block_documents` documents or `block_shingles` shingles.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_registers: int = 5
    doubt: float = 12.0
    block_documents: int = 256
    block_shingles: int = 500_000


def screen(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of each tile that have a plausible match in another connected component.

    A pair is evaluated only in the tiles of its first matching band.
    """
    for batch in align_batches_to_groups(batches, "tile"):
        component, size, band = (
            batch[name].to_numpy() for name in ("component_id", "n_shingles", "band")
        )
        registers = from_binary(batch["registers"], LEVEL)[0].reshape(
            batch.num_rows, -1
        )
        band_values = registers.view(f"V{similarity.band_registers * LEVEL.itemsize}")
        is_candidate = np.zeros(batch.num_rows, bool)
        for pairs in _iter_candidate_pairs(batch):
            first, second = pairs
            passes_size_filter = 100 * size[pairs].min(
                axis=0
            ) >= similarity.min_percent * size[pairs].max(axis=0)
            pairs = pairs[
                :,
                passes_size_filter
                & (component[first] != component[second])
                & ~is_candidate[pairs].all(axis=0),
            ]
            first, second = pairs
            pairs = pairs[
                :,
                (band_values[first] == band_values[second]).argmax(axis=1)
                >= band[first],
            ]
            is_candidate[
                pairs[:, _is_plausible_match(registers[pairs], size[pairs], similarity)]
            ] = True
        yield batch.select(["tile", "doc_id", "component_id"]).filter(is_candidate)


def _iter_candidate_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the row index pairs to compare, in bounded chunks. Each tile must be sorted by role."""
    tile = segment_ids(np.diff(run_bounds(batch["tile"].to_numpy())))
    role = batch["role"].to_numpy()
    row_index = np.arange(batch.num_rows)
    sort_key = 3 * tile + role
    pair_starts = np.where(
        role == BOTH, row_index + 1, np.searchsorted(sort_key, sort_key, side="right")
    )
    n_pairs = np.searchsorted(tile, tile, side="right") - pair_starts
    for chunk in chunk_slices(n_pairs, _PAIRS_PER_STEP):
        yield np.array(
            [
                np.repeat(row_index[chunk], n_pairs[chunk]),
                concat_ranges(pair_starts[chunk], n_pairs[chunk]),
            ]
        )


def _is_plausible_match(
    registers: np.ndarray, sizes: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Apply a likelihood-ratio test to each pair.

    A pair passes if its best log-likelihood at or above the threshold is within `doubt` of its maximum.
    """
    percents = np.union1d(np.arange(0, 101, 5), [similarity.min_percent])
    likelihoods = log_likelihoods(*registers, *sizes, percents / 100)
    best_match_likelihood = likelihoods[:, percents >= similarity.min_percent].max(
        axis=1
    )
    return best_match_likelihood >= likelihoods.max(axis=1) - similarity.doubt


def confirm(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Link each component in a tile to the smallest component ID reachable by exact Jaccard similarity."""
    for batch in align_batches_to_groups(batches, "tile"):
        links = np.concatenate(
            [
                _find_duplicate_links(tile, similarity)
                for tile in iter_groups([batch], "tile")
            ],
            axis=1,
        )
        yield pa.record_batch({"a": links[0], "b": links[1]})


def _find_duplicate_links(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> np.ndarray:
    chunks = [
        shingle_sets(batch["text"], similarity.shingle_words)
        for batch in split_batches_by_size([tile], "text")
    ]
    sizes = np.concatenate([np.diff(bounds) for _, bounds in chunks])
    overlaps = intersection_sizes(
        np.concatenate([shingles for shingles, _ in chunks]), sizes_to_bounds(sizes)
    )
    adjacency = 100 * overlaps >= similarity.min_percent * (
        sizes[:, None] + sizes - overlaps
    )
    component_ids = labels = tile["component_id"].to_numpy()
    while (
        (next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = next_labels
    return np.unique(
        [component_ids[labels < component_ids], labels[labels < component_ids]], axis=1
    )
