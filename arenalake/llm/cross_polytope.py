"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash rotates a unit vector and returns the nearest signed axis. The rotation is three rounds of
random sign flips and a fast Hadamard transform. A table's bucket id concatenates enough hashes to fill
its bits; the last hash may use only a subset of the axes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_STEPS = 3
# With fewer axes, sign flips and Hadamard transforms produce too few distinct rotations.
_MIN_AXES = 32


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column. Column length must be a power of two."""
    size = len(columns)
    columns, buffer = columns * size**-0.5, np.empty_like(columns)
    for _ in range(size.bit_length() - 1):
        np.add(columns[0::2], columns[1::2], out=buffer[: size // 2])
        np.subtract(columns[0::2], columns[1::2], out=buffer[size // 2 :])
        columns, buffer = buffer, columns
    return columns


@dataclass(frozen=True)
class HashFamily:
    """A family of `tables` independent hash functions, each mapping vectors to 2 ** `bits` buckets."""

    dimension: int
    bits: int
    tables: int
    seed: int = 0

    def probes(self, vectors: np.ndarray, table: int, num_probes: int) -> np.ndarray:
        """Return each vector's top `num_probes` buckets by summed axis similarity, its own bucket first."""
        buckets, scores = np.zeros((len(vectors), 1), np.int64), np.zeros(
            (len(vectors), 1)
        )
        for similarities in self._axis_nearness(vectors, table):
            axes = _top_k_indices(similarities, num_probes)
            # The i-th best prefix with the j-th best axis ranks below at least i * j - 1 other combinations.
            min_ranks = np.outer(
                np.arange(1, buckets.shape[1] + 1), np.arange(1, axes.shape[1] + 1)
            )
            prefix_indices, axis_indices = np.nonzero(min_ranks <= num_probes)
            buckets = (
                buckets[:, prefix_indices] * similarities.shape[1]
                + axes[:, axis_indices]
            )
            scores = scores[:, prefix_indices] + np.take_along_axis(
                similarities, axes[:, axis_indices], axis=1
            )
            top_indices = _top_k_indices(scores, num_probes)
            buckets, scores = (
                np.take_along_axis(values, top_indices, axis=1)
                for values in (buckets, scores)
            )
        return buckets

    def _axis_nearness(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each hash in a table, yield the cosine similarity of every rotated vector to each signed axis."""
        padded_dim = max(1 << (self.dimension - 1).bit_length(), _MIN_AXES)
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = np.zeros((padded_dim, len(vectors)), np.float32)
        unit_vectors[: self.dimension] = vectors.T / np.where(norms > 0, norms, 1)
        rng = np.random.default_rng([self.seed, table])
        for remaining_bits in range(self.bits, 0, -padded_dim.bit_length()):
            rotated = unit_vectors
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROTATION_STEPS, padded_dim, 1)
            ):
                rotated = hadamard(rotated * signs)
            projections = rotated[: 1 << (remaining_bits - 1)].T
            yield np.hstack([projections, -projections])


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top `k` values, largest first. Ties go to the lower index."""
    if k == 1:
        return values.argmax(axis=1, keepdims=True)
    return np.argsort(-values, axis=1, kind="stable")[:, :k]
