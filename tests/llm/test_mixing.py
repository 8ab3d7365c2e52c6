"""Tests that source mixing meets its targets exactly, upsamples evenly and is deterministic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from arenalake.llm import mixing, queries
from arenalake.llm.mixing import ShardLayout
from tests.building import make_dataframe
from tests.comparing import assert_same_rows, collect_dicts, read_input_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, split_words

LAYOUT = ShardLayout(block_length=16, shard_blocks=20, seed=5)


def reference_targets(sizes, weights):
    """Compute targets by iteratively redistributing the excess from capped sources to the others."""
    targets, remaining_weights = {}, dict(weights)
    while remaining_weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            source
            for source, weight in remaining_weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(remaining_weights):
            targets[source] = float(
                min(remaining_weights.pop(source) * words_per_weight, 3 * sizes[source])
            )
    return targets


def compute_sizes_and_targets(rows):
    sizes = defaultdict(int)
    for _, text, source in set(rows):
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    return sizes, reference_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    )


def run_mixing(docs, layout=LAYOUT):
    doc_sizes = mixing.compute_document_sizes(docs)
    targets = mixing.source_targets(
        doc_sizes, mixing.cyclic_weights(doc_sizes, (5, 2, 1))
    )
    return targets, mixing.mix(doc_sizes, targets, layout)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["B"] * 3 + ["a"] * 40 + ["hot"] * 200 + ["é"] * 30 + [None] * 20
    regular_rows = [
        (index, prose(rng, rng.randint(1, 90)), source)
        for index, source in enumerate(sources)
    ]
    edge_case_rows = [
        (1000 + index, text, "a") for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        regular_rows[5],
        (None, "no id", "hot"),
        (2000, "", "😀"),
        (2001, prose(rng, 20_000), "hot"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return run_mixing(make_documents(spark, rows))


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_uncorrelated_permutations(size):
    first, second = (
        mixing.permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        size < 100
        or abs(np.corrcoef([first, second, np.arange(size)]) - np.eye(3)).max() < 0.15
    )


def test_each_source_meets_target_using_full_epochs_first(rows, mix):
    sizes, targets = compute_sizes_and_targets(rows)
    assert targets["B"] == 3 * sizes["B"] and targets["hot"] < sizes["hot"]
    assert_same_rows(
        mix[0], [(source, sizes[source], target) for source, target in targets.items()]
    )
    sample_counts = defaultdict(Counter)
    for segment in collect_dicts(mix[1]):
        assert (
            0
            <= segment["start"]
            < segment["start"] + segment["length"]
            <= segment["size"]
        )
        sample_counts[segment["source"]].update(
            (segment["doc_id"], segment["start"] + n) for n in range(segment["length"])
        )
    for source in (source for source, size in sizes.items() if size):
        full_epochs, remainder = divmod(round(targets[source]), sizes[source])
        expected = Counter(
            {
                full_epochs + 1: remainder,
                full_epochs: (sizes[source] - remainder) * (full_epochs > 0),
            }
        )
        assert Counter(sample_counts[source].values()) == expected


def test_shards_are_balanced_and_shuffled_with_full_slots(rows, mix):
    slot_lengths = defaultdict(int)
    shards = defaultdict(dict)
    for segment in sorted(collect_dicts(mix[1]), key=lambda segment: segment["offset"]):
        assert segment["offset"] == slot_lengths[segment["shard"], segment["slot"]]
        slot_lengths[segment["shard"], segment["slot"]] += segment["length"]
        shards[segment["shard"]][segment["slot"]] = segment["source"]
    _, targets = compute_sizes_and_targets(rows)
    assert sum(
        length != LAYOUT.block_length for length in slot_lengths.values()
    ) <= 3 * len(targets)
    assert all(
        sorted(shard) == list(range(len(shard))) and 16 <= len(shard) <= 21
        for shard in shards.values()
    )
    shares = [
        list(shard.values()).count("hot") / len(shard) for shard in shards.values()
    ]
    expected_share = targets["hot"] / sum(targets.values())
    assert np.mean(shares) == pytest.approx(expected_share, abs=0.01)
    assert np.var(shares) == pytest.approx(
        expected_share * (1 - expected_share) / LAYOUT.shard_blocks, rel=0.4
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, rows, mix):
    reordered = make_documents(spark, reversed(rows)).repartition(5)
    assert_same_rows(run_mixing(reordered)[1], mix[1])
    assert (
        not mix[1]
        .exceptAll(run_mixing(reordered, ShardLayout(16, 20, seed=6))[1])
        .isEmpty()
    )


def test_mixed_documents_contain_only_sampled_words(spark, rows, mix):
    docs = make_documents(spark, rows)
    texts = {doc_id: text for doc_id, text, _ in rows}
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    samples = defaultdict(list)
    for segment in sorted(collect_dicts(mix[1]), key=lambda segment: segment["start"]):
        samples[segment["doc_id"], segment["epoch"]] += words[segment["doc_id"]][
            segment["start"] : segment["start"] + segment["length"]
        ]
    result = mixing.mixed_documents(docs, mix[1])
    actual = [(row["doc_id"], row["text"]) for row in collect_dicts(result)]
    assert result.dtypes == docs.dtypes
    plan = (
        mixing.mixed_documents(docs, mix[1])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "cast(document" not in plan
    assert_same_rows(
        [(doc_id, split_words(text)) for doc_id, text in actual],
        [(key[0], sampled_words) for key, sampled_words in samples.items()],
    )
    assert all(
        text == texts[doc_id]
        for doc_id, text in actual
        if split_words(text) == words[doc_id]
    )


def test_duplicate_document_tiebreak_is_independent_of_row_order(spark):
    rows = [(1, "a b", "x", lang) for lang in ("fr", "de", "en")]
    for ordered_rows in (rows, rows[::-1]):
        docs = make_dataframe(
            spark, ordered_rows, "doc_id long, text string, source string, lang string"
        ).coalesce(1)
        assert_same_rows(
            mixing.mixed_documents(docs, run_mixing(docs)[1]), [(1, "a b", "x", "de")]
        )


def test_source_with_zero_or_missing_weight_has_zero_target(spark):
    doc_sizes = mixing.compute_document_sizes(
        make_documents(spark, [(1, "a b", "x"), (2, "a " * 20, "y"), (3, "a", "z")])
    )
    weights = make_dataframe(
        spark, [("x", 1.0), ("y", 0.0), ("absent", 9.0)], "source string, weight double"
    )
    assert_same_rows(
        mixing.source_targets(doc_sizes, weights),
        [("x", 2, 6.0), ("y", 20, 0.0), ("z", 1, 0.0)],
    )


@pytest.mark.parametrize("wordless", [[], [(1, None, None)]])
def test_input_without_words_returns_no_rows(spark, wordless):
    docs = make_documents(spark, wordless)
    assert mixing.mixed_documents(docs, run_mixing(docs)[1]).count() == 0


def test_matches_reference_on_sample_corpus(spark, data_dirs):
    docs = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_input_rows(data_dirs["sf0.001"], "documents")
    ]
    sizes, targets = compute_sizes_and_targets(docs)
    actual = collect_dicts(queries.source_mix(spark, data_dirs["sf0.001"]))
    sampled_word_counts = Counter()
    for row in actual:
        assert row["taken"] <= 3 * row["size"]
        sampled_word_counts[row.pop("source")] += row.pop("taken")
    assert_same_rows(
        actual,
        [
            (doc_id, len(split_words(text)), sizes[source], targets[source])
            for doc_id, text, source in docs
        ],
    )
    assert all(
        abs(sampled_word_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )
