"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pytest

from arenalake.llm import near_dedup, queries, set_sketch
from arenalake.llm.arrays import sizes_to_bounds, splitmix64
from arenalake.llm.near_dedup import near_duplicate_groups
from arenalake.llm.tiles import SimilarityConfig
from tests.comparing import assert_same_rows, read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    prose,
    split_words,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_shingles(text):
    words = split_words((text or "").translate(LOWER_CASE))
    return {
        " ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_groups(texts):
    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        union_size = len(shingles[left]) + len(shingles[right]) - overlap
        if (
            overlap
            and 100 * overlap >= 75 * union_size
            and group_ids[left] != group_ids[right]
        ):
            min_id, max_id = sorted((group_ids[left], group_ids[right]))
            group_ids = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in group_ids.items()
    ]


def mutate_text(rng, text, num_changes):
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def build_sketches(*sets, registers=1024):
    return set_sketch.sketch_sets(
        splitmix64(np.concatenate(sets)),
        sizes_to_bounds([len(values) for values in sets]),
        registers,
    )


@pytest.mark.parametrize("size", [1, 7, 5000])
def test_merged_sketches_equal_sketch_of_union(size):
    first, second, empty = build_sketches(
        np.arange(2 * size), np.arange(size, 3 * size), np.arange(0)
    )
    assert (
        set_sketch.merge(first, second) == build_sketches(np.arange(3 * size)[::-1])[0]
    ).all()
    assert not empty.any()


@pytest.mark.parametrize(
    "own, shared, other", [(100, 600, 100), (0, 30, 10), (900, 100, 0), (50, 0, 70)]
)
def test_max_likelihood_estimate_approximates_jaccard_similarity(own, shared, other):
    sketches = build_sketches(
        np.arange(own + shared), np.arange(own, own + shared + other)
    )
    grid = np.linspace(0, 1, 101)
    sizes = np.array([[own + shared], [shared + other]])
    likelihoods = set_sketch.log_likelihoods(sketches[:1], sketches[1:], *sizes, grid)
    assert grid[likelihoods.argmax()] == pytest.approx(
        shared / (own + shared + other), abs=0.04
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_documents=8, block_shingles=600)],
)
def test_chains_clusters_and_threshold_pairs_match_brute_force(spark, similarity):
    rng = random.Random(1)
    base_text = prose(rng, 100)
    passage = prose(rng, 80)
    long_text = prose(rng, 60_000)
    chain = [prose(rng, 60)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 1))
    texts = [
        *chain,
        base_text,
        *(mutate_text(rng, base_text, rng.randint(1, 6)) for _ in range(70)),
    ]
    texts += [f"{passage} {prose(rng, rng.randint(10, 30))}" for _ in range(50)]
    for words in (prose(rng, 44).split() for _ in range(20)):
        # Sharing 30 of 40 shingles exactly meets the Jaccard threshold; 29 falls below it.
        texts += [" ".join(words), " ".join(words[:34]), " ".join(words[-33:])]
    texts += [
        long_text,
        mutate_text(rng, long_text, 900),
        "One  two",
        "one TWO",
        "one two three",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    expected = brute_force_groups(dict(enumerate(texts)))
    assert_same_rows(
        near_duplicate_groups(make_numbered_documents(spark, texts), similarity),
        expected,
    )


@pytest.fixture
def seats(monkeypatch):
    """Record the number of document-to-tile assignments in each comparison pass."""
    counts, original_links = [], near_dedup._links

    def links_spy(tiles_df, *args):
        counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    return counts


def test_large_near_duplicate_group_scales_linearly(spark, seats):
    rng = random.Random(2)
    original = prose(rng, 150)
    texts = [mutate_text(rng, original, 1) for _ in range(1500)] + [original] * 1500
    groups_df = near_duplicate_groups(
        make_numbered_documents(spark, texts), SimilarityConfig(block_documents=32)
    )
    assert_same_rows(groups_df.groupBy("component_id").count(), [(0, 3000)])
    assert sum(seats) < 2 * 1500


def test_shared_passage_does_not_inflate_candidate_pairs(spark, seats):
    rng = random.Random(3)
    passage = prose(rng, 124)
    texts = [f"{passage} {prose(rng, 30)}" for _ in range(2000)]
    groups_df = near_duplicate_groups(
        make_numbered_documents(spark, texts), SimilarityConfig(block_documents=32)
    )
    assert groups_df.filter("kept").count() == 2000
    # Only small buckets from chance collisions remain. Tiling the hot buckets would replicate each
    # document over 300 times.
    assert sum(seats) < 10 * 2000


def test_shared_passage_fragments_do_not_inflate_candidate_pairs(spark, seats):
    rng = random.Random(4)
    passage = prose(rng, 124).split()
    texts = [" ".join([*passage, prose(rng, 30)]) for _ in range(2000)]
    texts += [" ".join(passage[:100]), " ".join(passage[-100:])]
    groups_df = near_duplicate_groups(
        make_numbered_documents(spark, texts), SimilarityConfig(block_documents=32)
    )
    assert groups_df.filter("kept").count() == len(texts)
    # Each document is compared with the fragments at most once per LSH band.
    assert sum(seats) < 20 * len(texts)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (7, "a b", None),
        (7, "a b", None),
        (-3, "A b", "s"),
        (None, "a b", None),
        (9, None, None),
    ]
    expected = [(7, 1, -3, False), (-3, 1, -3, True), (9, 0, 9, True)]
    assert_same_rows(near_duplicate_groups(make_documents(spark, rows)), expected)
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_near_duplicates_match_brute_force_on_sample_corpus(spark, data_dirs):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_input_rows(data_dirs["sf0.01"], "documents")
    }
    assert_same_rows(
        queries.near_duplicates(spark, data_dirs["sf0.01"]), brute_force_groups(texts)
    )
