"""Batch byte-level BPE tokenization that encodes each distinct word only once."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from arenalake.llm.arrays import (
    sizes_to_bounds,
    byte_strings,
    from_binary,
    chunk_slices,
    to_binary,
)

# Limits for the per-worker token ID cache: number of words and word length in bytes.
_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_BYTES_PER_CALL = 1 << 13


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class ByteTokenizer:
    """A caching wrapper around a `tokenizers` byte-level BPE tokenizer that produces the same token IDs.

    Tokens never span a word and the space after it, so texts are split at spaces and only words missing
    from the worker's cache are passed to the library.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that leaves its input unchanged"
            )
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.special_strings = list(added_tokens)
        vocabulary = config["model"]["vocab"]
        self.size = max([*vocabulary.values(), *added_tokens.values()]) + 1
        # The vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.size, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._token_bytes[list(added_tokens.values())] = [
            len(token.encode()) for token in added_tokens
        ]
        self._library = None
        self._known = pa.RecordBatch.from_pylist([], _CACHE_SCHEMA)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array of uint32 token IDs. Null texts produce no tokens."""
        data, bounds = from_binary(texts)
        split_points = _find_split_points(data, bounds)
        words = to_binary(data, split_points).dictionary_encode()
        encoded = self._encode_words(words.dictionary).cast(pa.large_binary())
        ids, word_bounds = from_binary(encoded.take(words.indices), "<u4")
        return ids, word_bounds[np.searchsorted(split_points, bounds)]

    def decode(self, ids: np.ndarray) -> str:
        return self._loaded().decode(ids.tolist(), skip_special_tokens=False)

    def _loaded(self) -> Tokenizer:
        if self._library is None:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = Tokenizer.from_str(self._definition)
            self._library.no_truncation()
            self._library.no_padding()
        return self._library

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words and cache their token IDs, evicting the least recently used entries."""
        # Look up cached words in the batch, rather than the reverse, to keep the hash table small.
        positions = pc.index_in(self._known["word"], words)
        hit_indices = positions.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, np.flatnonzero(is_miss)])] = np.arange(
            len(words)
        )
        id_chunks = [
            self._known["ids"].filter(positions.is_valid()),
            self._encode_new(words.filter(is_miss)),
        ]
        ids = pa.concat_arrays(id_chunks).take(order)

        is_cacheable = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_LENGTH)
        recent_entries = pa.record_batch([words, ids], _CACHE_SCHEMA).filter(
            is_cacheable
        )[:_REMEMBERED_WORDS]
        older_entries = self._known.filter(positions.is_null())[
            : _REMEMBERED_WORDS - len(recent_entries)
        ]
        self._known = pa.concat_batches([recent_entries, older_entries])
        return ids

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode words as a few concatenated strings, then split the IDs by word using token byte lengths."""
        data, bounds = from_binary(_decode_utf8(words))
        # A word starting with a space and a letter encodes to the same IDs regardless of the preceding word.
        starts, sizes = bounds[:-1], np.diff(bounds)
        can_concat = (data[starts] == 0x20) & _is_letter(data[starts + (sizes > 1)])
        id_chunks = [np.empty(0, "<u4")]
        for chunk in chunk_slices(sizes, _BYTES_PER_CALL):
            split_points = np.union1d(
                starts[chunk][~can_concat[chunk]], bounds[[chunk.start, chunk.stop]]
            )
            strings = [
                string.decode()
                for string in byte_strings(to_binary(data, split_points))
            ]
            encodings = self._loaded().encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_chunks.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
                )
            )
        ids = np.concatenate(id_chunks)
        return to_binary(
            ids, np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)
        )


def _decode_utf8(words: pa.Array) -> pa.Array:
    """Decode words as UTF-8, substituting the replacement character for invalid bytes."""
    try:
        return words.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([word.decode(errors="replace") for word in byte_strings(words)])


def _is_letter(data: np.ndarray) -> np.ndarray:
    lowercased = data | 0x20
    return (lowercased >= ord("a")) & (lowercased <= ord("z"))


def _find_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries and of spaces after visible ASCII or before an ASCII letter."""
    follows_visible = (data[:-2] > 0x20) & (data[:-2] < 0x7F)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-2] = (data[1:-1] == 0x20) & (
        follows_visible | _is_letter(data[2:])
    )
    is_split_point[bounds] = True
    return np.flatnonzero(is_split_point)
