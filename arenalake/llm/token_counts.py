"""Unigram token counting with Viterbi scores shared across common prefixes.

The distinct pre-tokens of a batch are inserted into a trie. A node's forward score (the cost of the best
segmentation of its prefix) is derived from its ancestors' scores and computed once for all pre-tokens
with that prefix. Terminal nodes hold the token counts. The trie is built and scored level by level in
NumPy. Counting a corpus takes a single scan and no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from arenalake.llm.arrays import (
    sizes_to_bounds,
    from_binary,
    segment_sums,
    segment_ids,
    concat_ranges,
)
from arenalake.llm.shipping import broadcast_with_code
from arenalake.llm.text import Texts, map_texts

# SentencePiece's word-start marker. The tries store it as a single space byte.
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Longer words are split into multiple pre-tokens at character boundaries to limit the trie depth.
PRETOKEN_BYTES = 512

# Costs are packed into one integer: negative log-probability (in millionths) in the high bits and token
# count in the low bits. Sums are exact, and ties go to the segmentation with fewer tokens.
_COST_UNIT = 1e-6
_COUNT_BITS = 12
_MISSING_PIECE_COST = 1 << 61
_BYTE_PENALTY = 10.0
_DEAD, _ROOT = 0, 1


@dataclass(frozen=True)
class Vocabulary:
    """A unigram model's pieces, stored in a byte-level trie.

    `children[row[state], byte]` is the next state, and `costs[state]` is the cost of the piece ending there.
    """

    row: np.ndarray
    children: np.ndarray
    costs: np.ndarray

    @classmethod
    def from_scores(cls, log_probabilities: Mapping[str, float]) -> "Vocabulary":
        """Build a vocabulary from piece log-probabilities, with a byte fallback scored below every piece."""
        fallback_score = min(log_probabilities.values(), default=0.0) - _BYTE_PENALTY
        pieces = {bytes([byte]): fallback_score for byte in range(256)}
        pieces |= {
            piece.replace(WORD_START, " ").encode(): score
            for piece, score in log_probabilities.items()
            if piece
        }
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes, _ROOT)}
        parents = np.array([states[prefix[:-1]] for prefix in prefixes[1:]])
        # Leaf states share the dead state's row in the transition table.
        internal_states = np.unique(parents)
        row = np.zeros(len(states) + 1, np.int32)
        row[internal_states] = np.arange(1, len(internal_states) + 1)
        children = np.zeros(
            (len(internal_states) + 1, 256), np.min_scalar_type(len(states))
        )
        last_bytes = [prefix[-1] for prefix in prefixes[1:]]
        children[row[parents], last_bytes] = np.arange(_ROOT + 1, len(states) + 1)
        costs = np.full(len(states) + 1, _MISSING_PIECE_COST)
        for piece, score in pieces.items():
            costs[states[piece]] = round(-score / _COST_UNIT) << _COUNT_BITS | 1
        return cls(row, children, costs)

    def best_costs(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum segmentation cost of each non-empty pre-token in a ragged byte array."""
        terminal_costs = np.zeros(len(bounds) - 1, np.int64)
        pretoken = np.arange(len(terminal_costs))
        node = np.zeros(len(terminal_costs), np.int64)
        forward_costs, depth = np.zeros(1, np.int64), 0
        # Partial piece matches at each node of this level: their states and the forward scores at their starts.
        active_counts = np.zeros(1, np.int64)
        states = np.empty(0, np.int64)
        start_costs = np.empty(0, np.int64)
        while len(pretoken):
            edges, node = np.unique(
                node << 8 | data[bounds[pretoken] + depth], return_inverse=True
            )
            parent, byte = edges >> 8, edges & 0xFF
            # Each child extends its parent's partial matches, plus a new match starting at the parent.
            offsets = sizes_to_bounds(active_counts)[:-1]
            states = np.insert(states, offsets, _ROOT)
            start_costs = np.insert(start_costs, offsets, forward_costs)
            n_candidates = active_counts[parent] + 1
            source = concat_ranges(offsets[parent] + parent, n_candidates)
            child = segment_ids(n_candidates)
            states = self.children[self.row[states[source]], byte[child]]
            start_costs = start_costs[source]
            forward_costs = np.minimum.reduceat(
                start_costs + self.costs[states], sizes_to_bounds(n_candidates)[:-1]
            )
            has_children = self.row[states] != _DEAD
            states = states[has_children]
            start_costs = start_costs[has_children]
            active_counts = np.bincount(child[has_children], minlength=len(edges))
            depth += 1
            is_terminal = bounds[pretoken] + depth == bounds[pretoken + 1]
            terminal_costs[pretoken[is_terminal]] = forward_costs[node[is_terminal]]
            pretoken = pretoken[~is_terminal]
            node = node[~is_terminal]
        return terminal_costs


def load_piece_scores(model_path: str) -> dict[str, float]:
    """Load the log-probability of each non-special piece in a SentencePiece model.

    BPE models store merge ranks instead of probabilities. Their pieces are assigned Zipf probabilities in
    ID order, so the resulting counts are those of a unigram tokenizer with the same vocabulary.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if (scores == scores.round()).all():
        frequencies = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(frequencies / frequencies.sum())
    return dict(zip(model.id_to_piece(ids), scores.tolist(), strict=True))


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `passthrough_cols` plus `n_words`, `n_tokens` and `log_probability` for each row's full text.

    Each word is prefixed with the word-start marker and given its most likely segmentation. Whitespace has
    no cost. All three values are 0 if the text is null or has no words. Duplicate rows are preserved.
    """
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocabulary)

    def count_batch(texts: Texts) -> dict[str, np.ndarray]:
        words, word_indices = texts.distinct_words()
        data, pretoken_bounds, word_bounds = _pretokenize(*from_binary(words))
        pretoken_totals = np.divmod(
            broadcast_vocab.value.best_costs(data, pretoken_bounds), 1 << _COUNT_BITS
        )
        word_totals = (
            segment_sums(values, word_bounds)[word_indices]
            for values in pretoken_totals
        )
        costs, n_tokens = (
            segment_sums(values, texts.word_bounds) for values in word_totals
        )
        return {
            "n_words": texts.word_counts,
            "n_tokens": n_tokens,
            "log_probability": -costs * _COST_UNIT,
        }

    return map_texts(
        docs,
        count_batch,
        "n_words long, n_tokens long, log_probability double",
        passthrough_cols,
        batch_bytes=1 << 22,
    )


def _pretokenize(
    words: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split words into pre-tokens. Return their bytes, their byte bounds and each word's pre-token bounds."""
    data = np.insert(words, bounds[:-1], ord(" "))
    bounds = bounds + np.arange(len(bounds))
    n_pretokens = -(-np.diff(bounds) // PRETOKEN_BYTES)
    starts = bounds[segment_ids(n_pretokens)] + PRETOKEN_BYTES * concat_ranges(
        np.zeros_like(n_pretokens), n_pretokens
    )
    # Move back to a character boundary. A UTF-8 character has at most three continuation bytes.
    for _ in range(3):
        starts -= (data[starts] & 0xC0) == 0x80
    return data, np.append(starts, len(data)), sizes_to_bounds(n_pretokens)
