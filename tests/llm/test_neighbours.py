"""Tests that nearest-neighbour search has exact scores and high recall against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from arenalake.llm import neighbours, queries
from arenalake.llm.cross_polytope import HashFamily, hadamard
from tests.building import make_dataframe
from tests.comparing import assert_same_rows, collect_dicts, read_input_rows
from tests.llm.corpus import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def search_neighbours(spark, rows, k, bucket_rows=256, **options):
    vectors_df = with_clashing_columns(make_dataframe(spark, rows, VECTORS_SCHEMA))
    index = neighbours.build_index(vectors_df, bucket_rows=bucket_rows)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    probes = neighbours.tune_probes(index, query_df, k).probes
    return collect_dicts(neighbours.search(index, query_df, k, probes, **options))


def recall(results, vectors, k):
    """Validate scores and ranking, then return mean recall@k with every 20th vector as a query."""
    results_by_query, recalls = defaultdict(list), []
    for row in sorted(results, key=lambda row: row["rank"]):
        results_by_query[row["query_id"]].append(row)
    assert sorted(results_by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in results_by_query.items():
        scores = (vectors.astype(float) * vectors[query_id].astype(float)).cumsum(
            axis=1
        )[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert [row["score"] for row in rows] == scores[ids].tolist()
        assert ids == [vec_id for vec_id in exact_ranking if vec_id in set(ids)]
        recalls.append(len(set(ids) & set(exact_ranking[:k])) / k)
    return np.mean(recalls)


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.allclose(hadamard(np.eye(8)), np.kron(h2, np.kron(h2, h2)) / np.sqrt(8))


@pytest.mark.parametrize("bits", [3, 7, 10])
def test_probe_sequence_has_stable_prefix_and_covers_all_buckets(bits):
    family = HashFamily(50, bits, tables=2)
    vectors = np.random.default_rng(1).normal(size=(40, 50))
    all_probes = family.probes(vectors, 1, 1 << bits)
    assert (np.sort(all_probes) == np.arange(1 << bits)).all()
    assert all(
        (family.probes(3 * vectors, 1, count) == all_probes[:, :count]).all()
        for count in (1, 6)
    )


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 24)), 30, axis=0) + 0.2 * rng.normal(
        size=(3000, 24)
    )
    vectors_df = make_dataframe(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = neighbours.build_index(vectors_df, bucket_rows=8)
    tuning = neighbours.tune_probes(index, vectors_df, k=10)
    assert index.rows.count() == 3000 and index.family.bits == 8
    assert tuning.probes <= 2 and tuning.recall >= 0.97


def test_recall_with_varying_norms_duplicate_vectors_and_skewed_buckets(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(1500, 20)) * rng.lognormal(0, 0.5, (1500, 1))).astype(
        np.float32
    )
    vectors[::3] = 3 * vectors[0]
    vectors[1::9] = vectors[0] + 0.01 * rng.normal(size=vectors[1::9].shape)
    results = search_neighbours(
        spark, enumerate(vectors.tolist()), k=10, bucket_rows=8, tile_rows=40
    )
    assert recall(results, vectors, 10) >= 0.9


@pytest.mark.parametrize("listed_buckets", [0, 10_000])
def test_search_returns_exact_top_k_within_probed_buckets(
    spark, monkeypatch, listed_buckets
):
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_KEYS", listed_buckets)
    # Using few distinct component values creates many ties at a query's score cutoff.
    # Dividing by 3 makes the values require double precision.
    vectors = np.random.default_rng(4).choice([-2, -1, 1, 2], (1200, 6)) / 3
    vectors_df = make_dataframe(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    index = neighbours.build_index(vectors_df, tables=3)
    probed_buckets = [index.family.probes(vectors, table, 2) for table in range(3)]
    expected = []
    for query_id in range(0, len(vectors), 20):
        is_candidate = np.any(
            [np.isin(buckets[:, 0], buckets[query_id]) for buckets in probed_buckets],
            axis=0,
        )
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        candidates = [
            int(i)
            for i in np.argsort(-scores, kind="stable")
            if is_candidate[i] and i != query_id
        ]
        expected += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(candidates[:5], 1)
        ]
    result_df = neighbours.search(
        index, vectors_df.filter("vec_id % 20 = 0"), k=5, probes=2, tile_rows=20
    )
    assert_same_rows(result_df, expected)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (2, [2.0]),
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    assert_same_rows(
        search_neighbours(spark, rows, k=20),
        [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)],
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_index_or_query_set_returns_no_rows(spark, rows):
    assert search_neighbours(spark, rows, k=20) == []


def test_recall_on_sample_embeddings(spark, data_dirs):
    rows = sorted(
        read_input_rows(data_dirs["sf0.1"], "embeddings"), key=lambda row: row["vec_id"]
    )
    assert [row["vec_id"] for row in rows] == list(range(len(rows)))
    results = collect_dicts(queries.nearest_neighbours(spark, data_dirs["sf0.1"]))
    assert (
        recall(results, np.array([row["embedding"] for row in rows], np.float32), 20)
        >= 0.9
    )
