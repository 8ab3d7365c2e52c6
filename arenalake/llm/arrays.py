"""NumPy and Arrow helpers for code that runs on executors.

A ragged array is stored as flat `values` plus `offsets`: segment i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_bounds(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of a ragged array. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of about `target_size` in total size. Any excess is smaller than a slice's last item."""
    for start, end in pairwise(run_bounds(sizes_to_bounds(sizes)[:-1] // target_size)):
        yield slice(int(start), int(end))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map values to pseudorandom unsigned 64-bit integers with one SplitMix64 step."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary column with one value per segment."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary column to a ragged array. Nulls become empty segments."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def byte_strings(column: pa.Array) -> list[bytes]:
    """Convert a binary column to a list. Going through NumPy is several times faster than `to_pylist`."""
    return column.to_numpy(zero_copy_only=False).tolist()


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list column to a ragged array."""
    return column.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(
        column.value_lengths().to_numpy()
    )


def extended_schema(df: DataFrame, extra_columns_ddl: str) -> StructType:
    """Return the schema of `df` with the columns of a DDL string appended."""
    return StructType([*df.schema, *StructType.fromDDL(extra_columns_ddl)])


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` of `column`, to limit task memory usage."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = from_binary(batch[column])
            yield from (
                batch[chunk_slice]
                for chunk_slice in chunk_slices(np.diff(offsets), target_bytes)
            )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so no group spans two batches. Each group must fit in memory."""
    pending_group = None
    for batch in batches:
        if batch.num_rows:
            combined = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            last_group_start = int(run_bounds(combined[key].to_numpy())[-2])
            pending_group = combined[last_group_start:]
            if last_group_start:
                yield combined[:last_group_start]
    if pending_group is not None:
        yield pending_group


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from batches sorted by an integer key."""
    for batch in align_batches_to_groups(batches, key):
        for start, end in pairwise(run_bounds(batch[key].to_numpy())):
            yield batch[start:end]
