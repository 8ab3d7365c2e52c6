"""Flat array representations of the words, characters and n-grams in a batch of texts."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from arenalake.llm.arrays import (
    sizes_to_bounds,
    byte_strings,
    extended_schema,
    from_binary,
    segment_sums,
    split_batches_by_size,
    to_binary,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NGRAM_MULTIPLIER = 0x9E3779B97F4A7C15


class Texts:
    """A batch of texts stored as UTF-8 bytes with word offsets. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array) -> None:
        self.data, self.bounds = from_binary(column)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.bounds] = False
        self.word_starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.word_ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.word_bounds = np.searchsorted(self.word_starts, self.bounds)
        self.word_counts = np.diff(self.word_bounds)
        self._dictionary = None

    def __len__(self) -> int:
        return len(self.word_counts)

    def as_bytes(self) -> list[bytes]:
        return byte_strings(to_binary(self.data, self.bounds))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that are selected by a mask over `data`."""
        return segment_sums(mask, self.bounds)

    def distinct_words(self) -> tuple[pa.Array, np.ndarray]:
        """Return the batch's distinct words and the dictionary index of every word occurrence."""
        if self._dictionary is None:
            words = to_binary(
                self.data[self.in_word],
                sizes_to_bounds(self.word_ends - self.word_starts),
            )
            self._dictionary = words.dictionary_encode()
        return self._dictionary.dictionary, self._dictionary.indices.to_numpy()

    def word_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word. Hashes are stable across batches."""
        words, indices = self.distinct_words()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, byte_strings(words)), np.uint64, len(words)
        )[indices]

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the Unicode code points of each text as a ragged array."""
        decoded = [text.decode(errors="replace") for text in self.as_bytes()]
        flat = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
        return flat, sizes_to_bounds([len(text) for text in decoded])


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` unsigned symbols starting at each position, ignoring text boundaries."""
    multiplier = symbols.dtype.type(_NGRAM_MULTIPLIER >> (64 - 8 * symbols.itemsize))
    hashes = symbols * multiplier
    for offset in range(1, width):
        hashes[:-offset] += symbols[offset:]
        hashes *= multiplier
    return hashes


def ngram_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the start positions of n-grams that fit within one text, and their per-text bounds."""
    sizes = np.diff(bounds)
    start_mask = np.ones(bounds[-1], bool)
    for offset in range(1, width):
        start_mask[bounds[1:][sizes >= offset] - offset] = False
    return start_mask, sizes_to_bounds(np.maximum(sizes - width + 1, 0))


def map_texts(
    docs: DataFrame,
    compute: Callable[[Texts], Mapping],
    added_schema: str,
    carry: Sequence[str],
    batch_bytes: int = 1 << 19,
) -> DataFrame:
    """Apply `compute` to each row's full `text` and return the `carry` and `added_schema` columns.

    Runs as a plain scan over Arrow batches. An added column replaces a passthrough column of the same name.
    """
    added_cols = StructType.fromDDL(added_schema).names
    passthrough_cols = [name for name in carry if name.lower() not in added_cols]
    input_df = docs.select(*dict.fromkeys([*passthrough_cols, "text"]))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", batch_bytes):
            computed = compute(Texts(batch["text"]))
            columns = [
                *(batch[name] for name in passthrough_cols),
                *(computed[name] for name in added_cols),
            ]
            yield pa.record_batch(columns, names=[*passthrough_cols, *added_cols])

    return input_df.mapInArrow(
        process_batches,
        extended_schema(input_df.select(*passthrough_cols), added_schema),
    )
