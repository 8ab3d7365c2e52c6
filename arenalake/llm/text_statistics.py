"""Document-level text statistics: counts and ratio features."""

import string

import numpy as np

from arenalake.llm.arrays import segment_sums, segment_ids, run_bounds, splitmix64
from arenalake.llm.text import Texts, ngram_starts, window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each byte-share feature to the byte values it counts.
_BYTE_CLASSES = {
    "symbol_share": SYMBOLS,
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": string.punctuation.encode(),
    "full_stop_share": b".",
    "comma_share": b",",
    "exclamation_share": b"!?",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
FEATURES = (
    "log_words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeat_word_share",
    "words_per_line",
    "duplicate_line_share",
    "byte_entropy",
    *_BYTE_CLASSES,
)


def base_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the `BASE_COUNTS` for each text. All counts are 0 for a text with no words.

    The counts are: words, code points in words, characters in `SYMBOLS`, non-blank lines that duplicate
    an earlier line, and words covered by an 8-gram that occurs more than once in the text.
    """
    is_char_start = (texts.data & 0xC0) != 0x80
    return {
        "n_words": texts.word_counts,
        "word_chars": texts.count_bytes(texts.in_word & is_char_start),
        "n_symbols": np.array(
            [
                len(text) - len(text.translate(None, SYMBOLS))
                for text in texts.as_bytes()
            ]
        ),
        "n_dup_lines": _line_counts(texts)[1],
        "n_repeat_words": _count_repeated_words(texts),
    }


def feature_matrix(texts: Texts) -> np.ndarray:
    """Build a matrix of finite values with one row per text and one column per name in `FEATURES`.

    Lengths are measured in bytes.
    """
    safe_word_counts = np.maximum(texts.word_counts, 1)
    lengths = texts.word_ends - texts.word_starts

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, texts.word_bounds) / safe_word_counts

    line_counts, duplicate_line_counts = _line_counts(texts)
    distinct_word_counts, top_word_counts = _word_frequencies(texts)
    byte_counts = [
        np.bincount(text, minlength=256)
        for text in np.split(texts.data, texts.bounds[1:-1])
    ]
    byte_shares = np.array(byte_counts) / np.maximum(np.diff(texts.bounds), 1)[:, None]
    features = {
        "log_words": np.log1p(texts.word_counts),
        "mean_word_length": mean_per_word(lengths),
        "word_length_spread": np.sqrt(
            np.maximum(mean_per_word(lengths**2) - mean_per_word(lengths) ** 2, 0)
        ),
        "short_word_share": mean_per_word(lengths <= 3),
        "long_word_share": mean_per_word(lengths >= 12),
        "distinct_word_share": distinct_word_counts / safe_word_counts,
        "top_word_share": top_word_counts / safe_word_counts,
        "repeat_word_share": _count_repeated_words(texts) / safe_word_counts,
        "words_per_line": texts.word_counts / np.maximum(line_counts, 1),
        "duplicate_line_share": duplicate_line_counts / np.maximum(line_counts, 1),
        "byte_entropy": -(
            byte_shares * np.log2(np.where(byte_shares > 0, byte_shares, 1))
        ).sum(axis=1),
        **{
            name: byte_shares[:, list(members)].sum(axis=1)
            for name, members in _BYTE_CLASSES.items()
        },
    }
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)


def _line_counts(texts: Texts) -> np.ndarray:
    """Count the non-blank lines in each text and how many of them duplicate an earlier line."""
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.as_bytes()
    )
    return np.array(
        [(len(lines), len(lines) - len(set(lines))) for lines in non_blank_lines]
    ).T


def _count_repeated_words(texts: Texts) -> np.ndarray:
    starts, bounds = ngram_starts(texts.word_bounds, REPEAT_WINDOW)
    word_hashes = splitmix64(texts.distinct_words()[1])
    ngram_keys = window_hashes(word_hashes, REPEAT_WINDOW)[starts] + segment_ids(
        np.diff(bounds)
    ).astype(np.uint64)
    _, ngram_ids, ngram_counts = np.unique(
        ngram_keys, return_inverse=True, return_counts=True
    )
    repeated_starts = np.flatnonzero(starts)[ngram_counts[ngram_ids] > 1]
    is_repeated = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, texts.word_bounds)


def _word_frequencies(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word count and the count of its most frequent word."""
    text_word_keys = np.sort(
        segment_ids(texts.word_counts) << 32 | texts.distinct_words()[1]
    )
    run_offsets = run_bounds(text_word_keys)
    run_text_ids = text_word_keys[run_offsets[:-1]] >> 32
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, run_text_ids, np.diff(run_offsets))
    return np.bincount(run_text_ids, minlength=len(texts)), top_word_counts
