"""Tests for token counts against a reference that segments each word independently."""

import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from arenalake.llm import queries
from arenalake.llm.token_counts import (
    PRETOKEN_BYTES,
    WORD_START,
    Vocabulary,
    count_tokens,
    load_piece_scores,
)
from arenalake.llm.tokenizer import resolve_tokenizer_path
from tests.comparing import assert_same_rows, collect_dicts, read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    split_words,
)

SCORES = {
    WORD_START: -1.0,
    "a": -1.5,
    "b": -2.0,
    "ab": -3.5,
    "bab": -4.0,
    f"{WORD_START}ab": -6.0,
    "aaaa": -3.0,
    "é": -2.0,
}
BYTE_SCORE = min(SCORES.values()) - 10


def score_best_segmentation(word):
    """Return (log-probability, negated token count) for the word's Viterbi segmentation."""
    word_bytes = f" {word}".encode()
    piece_scores = {
        piece.replace(WORD_START, " ").encode(): score
        for piece, score in SCORES.items()
    }
    best = [(0.0, 0)]
    for end in range(1, len(word_bytes) + 1):
        candidates = [
            (end - len(piece), score)
            for piece, score in piece_scores.items()
            if word_bytes.endswith(piece, 0, end)
        ]
        best.append(
            max(
                (best[start][0] + score, best[start][1] - 1)
                for start, score in [*candidates, (end - 1, BYTE_SCORE)]
            )
        )
    return best[-1]


def test_handles_shared_prefixes_ties_and_unknown_characters(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaabbé \n", k=rng.randint(0, 300))) for _ in range(100)
    ] + EDGE_CASE_TEXTS
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    rows += [rows[0], (None, "ab", None)]
    expected = []
    for doc_id, text, _ in rows:
        best = [score_best_segmentation(word) for word in split_words(text)]
        expected.append(
            (
                doc_id,
                len(best),
                -sum(neg_count for _, neg_count in best),
                float(sum(score for score, _ in best)),
            )
        )
    assert_same_rows(
        count_tokens(make_documents(spark, rows), Vocabulary.from_scores(SCORES)),
        expected,
    )


def test_long_word_is_split_on_character_boundaries_and_fully_counted(spark):
    counts_df = count_tokens(
        make_numbered_documents(spark, ["é" * 400 * PRETOKEN_BYTES]),
        Vocabulary.from_scores(SCORES),
    )
    assert_same_rows(
        counts_df.select("n_words", "n_tokens"), [(1, 1 + 400 * PRETOKEN_BYTES)]
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    counts_df = count_tokens(
        make_numbered_documents(spark, texts), Vocabulary.from_scores(SCORES)
    )
    assert_same_rows(counts_df, [(0, 0, 0, 0.0)] * len(texts))


def test_token_counts_match_unigram_tokenizer_on_sample_corpus(spark, data_dirs):
    scores = load_piece_scores(resolve_tokenizer_path(queries.PIECE_MODEL))
    reference_tokenizer = Tokenizer(models.Unigram(list(scores.items())))
    reference_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()]
    )
    counts = {
        row["doc_id"]: row
        for row in collect_dicts(queries.token_counts(spark, data_dirs["sf0.001"]))
    }
    for doc in read_input_rows(data_dirs["sf0.001"], "documents"):
        tokens, row = reference_tokenizer.encode(doc["text"]).tokens, counts.pop(
            doc["doc_id"]
        )
        assert row["n_tokens"] == len(tokens)
        assert row["log_probability"] == pytest.approx(sum(map(scores.get, tokens)))
    assert not counts
