"""Tests for the quality rules and additive classifier, using reference counts and held-out data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arenalake.llm import queries
from arenalake.llm.additive_model import BoostingConfig, fit_additive_model
from arenalake.llm.learning import labelled_sample
from arenalake.llm.quality_classifier import fit_quality_model, score_quality
from arenalake.llm.quality_rules import fit_ngram_model, evaluate_quality
from arenalake.llm.text import Texts
from arenalake.llm.text_statistics import BASE_COUNTS, base_counts, feature_matrix
from tests.building import make_dataframe
from tests.comparing import assert_same_rows, collect_dicts, read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_labelled_texts,
    make_numbered_documents,
    prose,
    split_words,
)

LABELS_SCHEMA = "doc_id long, label int"
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(["a ", "b ", "é#", "\n", "\t"]), max_size=60).map(
        "".join
    ),
    min_size=1,
)


def reference_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_training_set(spark, examples):
    labels_df = make_dataframe(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
        LABELS_SCHEMA,
    )
    return make_numbered_documents(spark, [text for text, _ in examples]), labels_df


@given(TEXTS)
@settings(deadline=None)
def test_counts_match_reference_and_features_are_batch_independent(texts):
    batch = Texts(pa.array(texts, pa.string()))
    assert list(zip(*base_counts(batch).values())) == [
        reference_text_stats(text) for text in texts
    ]
    per_text_features = [
        feature_matrix(Texts(pa.array([text], pa.string()))) for text in texts
    ]
    assert np.allclose(feature_matrix(batch), np.vstack(per_text_features))


def test_labelled_sample_ignores_invalid_labels_and_respects_limit(spark):
    docs_df = make_documents(spark, [(n, "t", None) for n in (1, 1, 2, 3, 4, 5, None)])
    labels_df = make_dataframe(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (5, 0), (6, 1), (None, 1)],
        LABELS_SCHEMA,
    )
    assert_same_rows(
        labelled_sample(docs_df, labels_df, 10), [(1, 1.0, "t"), (5, 0.0, "t")]
    )
    assert labelled_sample(docs_df, labels_df, 1).count() == 1


def test_rules_keep_clean_text_and_reject_unseen_junk_and_edge_cases(spark):
    model = fit_ngram_model(*make_training_set(spark, generate_labelled_texts(1, 300)))
    long_text = prose(random.Random(3), 150_000)
    cases = [
        *generate_labelled_texts(2, 100),
        (long_text, 1),
        ("so it goes on and on " * 20, 0),
        *((text, 0) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(doc_id, text, None) for doc_id, (text, _) in enumerate(cases)]
    result_df = evaluate_quality(
        make_documents(spark, [*rows, rows[1], (None, None, None)]), model
    )
    expected = [
        (doc_id, *reference_text_stats(text), bool(label))
        for doc_id, (text, label) in enumerate(cases)
    ]
    assert_same_rows(
        result_df.select("doc_id", *BASE_COUNTS, "kept"),
        [*expected, expected[1], (None, 0, 0, 0, 0, 0, False)],
    )
    assert evaluate_quality(make_documents(spark, []), model).count() == 0


def test_oversized_texts_do_not_dominate_training_sample(spark):
    rng = random.Random(8)
    held_out = generate_labelled_texts(2, 40)
    examples = [
        *generate_labelled_texts(1, 300),
        *((prose(rng, 50) * 2000, 1) for _ in range(60)),
    ]
    model = fit_ngram_model(*make_training_set(spark, examples), max_bytes=500_000)
    result_df = evaluate_quality(
        make_numbered_documents(spark, [text for text, _ in held_out]), model
    )
    expected = [(doc_id, bool(label)) for doc_id, (_, label) in enumerate(held_out)]
    assert_same_rows(result_df.select("doc_id", "kept"), expected)


def test_probabilities_are_calibrated_to_noisy_labels(spark):
    rng = random.Random(4)
    noisy = [
        (text, label if rng.random() < 0.8 else 1 - label)
        for text, label in generate_labelled_texts(5, 2000)
    ]
    held_out = generate_labelled_texts(6, 200)
    results = collect_dicts(
        evaluate_quality(
            make_numbered_documents(spark, [text for text, _ in held_out]),
            fit_ngram_model(*make_training_set(spark, noisy)),
        )
    )
    for label, expected_probability in ((0, 0.2), (1, 0.8)):
        probabilities = [
            row["probability"] for row in results if held_out[row["doc_id"]][1] == label
        ]
        assert np.mean(probabilities) == pytest.approx(expected_probability, abs=0.1)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_falls_back_to_base_rules_when_a_class_is_missing(spark, labels):
    docs_df = make_numbered_documents(
        spark, ["short", *(text for text, _ in generate_labelled_texts(7, 4))]
    )
    result_df = evaluate_quality(
        docs_df, fit_ngram_model(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA))
    )
    assert_same_rows(
        result_df.select("doc_id", "kept", "probability"),
        [(n, n > 0, 0.5) for n in range(5)],
    )


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(1).random((3000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(
            features[:2000], labels[:2000], BoostingConfig(pairs=pairs)
        )
        return model, np.mean(
            (model.probabilities(features[2000:]) > 0.5) == labels[2000:]
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert (1, 3) in model.tables and accuracy > 0.95
    assert fit_and_evaluate(pairs=0)[1] < 0.6


def test_classifier_separates_held_out_texts_and_scores_edge_cases(spark):
    model = fit_quality_model(
        *make_training_set(spark, generate_labelled_texts(1, 300))
    )
    held_out = generate_labelled_texts(2, 100)
    scores = collect_dicts(
        score_quality(
            make_numbered_documents(spark, [text for text, _ in held_out]), model
        )
    )
    assert all((row["score"] > 0.5) == held_out[row["doc_id"]][1] for row in scores)

    edge_case_rows = collect_dicts(
        score_quality(
            make_documents(spark, [(None, text, None) for text in EDGE_CASE_TEXTS * 2]),
            model,
            ["text"],
        )
    )
    score_by_text = {row["text"]: row["score"] for row in edge_case_rows}
    assert (
        len(edge_case_rows) == 2 * len(EDGE_CASE_TEXTS)
        and score_by_text[None] == score_by_text[""]
    )
    assert all(
        0 <= row["score"] == score_by_text[row["text"]] <= 1 for row in edge_case_rows
    )


def test_classifier_returns_neutral_score_without_training_data(spark):
    model = fit_quality_model(
        make_documents(spark, []), make_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert_same_rows(
        score_quality(make_numbered_documents(spark, ["some text"]), model), [(0, 0.5)]
    )
    assert score_quality(make_documents(spark, []), model).count() == 0


def test_quality_verdicts_match_reference_and_labels_on_sample_corpus(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    results = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_verdicts(spark, data_dir))
    }
    for doc in read_input_rows(data_dir, "documents"):
        row, counts = results[doc["doc_id"]], reference_text_stats(doc["text"])
        assert tuple(row[name] for name in BASE_COUNTS) == counts
        assert row["base_failed"] == (
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])
    labelled_results = [
        (results[row["doc_id"]], row["quality"])
        for row in read_input_rows(data_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"] == label
                for row, label in labelled_results
                if not row["base_failed"]
            ]
        )
        > 0.97
    )


def test_classifier_held_out_accuracy_on_sample_corpus(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    scores = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_scores(spark, data_dir))
    }
    held_out = [
        row
        for row in read_input_rows(data_dir, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    assert (
        len(scores) == len(read_input_rows(data_dir, "documents"))
        and len(held_out) > 50
    )
    assert (
        np.mean(
            [scores[row["doc_id"]]["predicted"] == row["quality"] for row in held_out]
        )
        > 0.95
    )
