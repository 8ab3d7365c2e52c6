"""Tests for graph algorithms and ratings against pure Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from arenalake.analytics import network
from arenalake.analytics.duels import duel_graph, head_to_head
from arenalake.layers.tables import ELO_RATINGS_SCHEMA
from arenalake.models import ratings
from arenalake.operators.graph import communities, cores
from arenalake.operators.graph.components import component_roots
from arenalake.schemas import KILL
from arenalake.scratch import scratch_path, short_lived_scratch
from tests.building import make_dataframe
from tests.comparing import assert_same_rows, run_reference_sql, collect_dicts

KILLS_SCHEMA = "attacker_account_id string, victim_account_id string"


def load_duels(data_dir, events_query="typed_events"):
    """Return (winner, loser, time) for each kill between two distinct non-null accounts."""
    kills = [
        event
        for event in run_reference_sql(data_dir, events_query)
        if event["event_type"] == KILL
    ]
    duels = [
        (k["attacker_account_id"], k["victim_account_id"], k["happened"]) for k in kills
    ]
    return [(a, b, time) for a, b, time in duels if a != b and None not in (a, b)]


def reference_k_cores(kills):
    directed_edges = set(kills)
    neighbours = defaultdict(set)
    for a, b in directed_edges:
        if (b, a) in directed_edges:
            neighbours[a].add(b)
    remaining = set(neighbours)
    core_number = 0
    rows = []
    while remaining:
        node = min(
            remaining, key=lambda candidate: len(neighbours[candidate] & remaining)
        )
        core_number = max(core_number, len(neighbours[node] & remaining))
        rows.append((node, len(neighbours[node]), core_number))
        remaining.remove(node)
    return rows


def assert_near_best_fit(rows, duels):
    """Assert that the fitted strengths' loss is within 0.5% of the minimum found by Newton's method."""
    account_index = {row["account_id"]: i for i, row in enumerate(rows)}
    design = np.zeros((len(duels), len(rows)))
    for i, (winner, loser) in enumerate(duels):
        design[i, [account_index[winner], account_index[loser]]] = -1, 1

    def compute_loss(strengths):
        return np.logaddexp(0, design @ strengths).sum() + strengths @ strengths / 2

    optimum = np.zeros(len(rows))
    for _ in range(25):
        loss_prob = 1 / (1 + np.exp(-design @ optimum))
        hessian = design.T @ (design * (loss_prob * (1 - loss_prob))[:, None]) + np.eye(
            len(rows)
        )
        optimum -= np.linalg.solve(hessian, design.T @ loss_prob + optimum)
    assert compute_loss(
        np.array([row["strength"] for row in rows])
    ) <= 1.005 * compute_loss(optimum)
    assert [row["win_count"] for row in rows] == (design == -1).sum(axis=0).tolist()
    assert [row["loss_count"] for row in rows] == (design == 1).sum(axis=0).tolist()


def test_node_id_hash_collisions_are_retried_with_new_seed(spark, monkeypatch):
    def hash_with_initial_collision(seed, account):
        return F.xxhash64(account) * min(seed, 1)

    monkeypatch.setattr(
        "arenalake.analytics.duels._number", hash_with_initial_collision
    )
    graph = duel_graph(
        head_to_head(
            make_dataframe(spark, [("a", "b"), ("a", "c"), ("a", "a")], KILLS_SCHEMA)
        )
    )
    assert_same_rows(
        graph.accounts.drop("node"), [("a", 2, 0), ("b", 0, 1), ("c", 0, 1)]
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(300), 300)
    star = [(2000, leaf) for leaf in range(1000, 1200)]
    edges_df = make_dataframe(
        spark, [*pairwise(chain), *star, (5000, 5000)], "a long, b long"
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (n, 1000) for n in [*range(1001, 1200), 2000]
    ]
    assert_same_rows(component_roots(edges_df), expected)


def test_k_cores_of_clique_with_attached_cycle_and_long_path(spark):
    pairs = [
        *combinations(range(5), 2),
        *pairwise([4, 5, 6, 7, 4]),
        *pairwise(range(7, 22)),
    ]
    kills = [(f"p{a}", f"p{b}") for pair in pairs for a, b in (pair, pair[::-1])] + [
        ("p0", "p21")
    ]
    assert_same_rows(
        network.kill_trading_cores(make_dataframe(spark, kills, KILLS_SCHEMA)),
        reference_k_cores(kills),
    )


def make_bidirectional_edges(spark, pairs):
    edges = [(*pair[::step], 1) for pair in pairs for step in (1, -1)]
    return make_dataframe(spark, edges, "node long, neighbour long, weight long")


def test_core_numbers_update_incrementally_and_delete_intermediate_results(
    spark, monkeypatch
):
    edges_df = make_bidirectional_edges(
        spark, [*combinations(range(30), 2), *pairwise(range(30, 38))]
    )
    original_h_index, edge_counts = cores._h_index, []

    def spy_h_index(active_edges_df, estimates_df):
        edge_counts.append(active_edges_df.count())
        return original_h_index(active_edges_df, estimates_df)

    monkeypatch.setattr(cores, "_h_index", spy_h_index)
    with short_lived_scratch(spark):
        assert_same_rows(
            cores.core_numbers(edges_df),
            [(node, 29 if node < 30 else 1) for node in range(38)],
        )
        assert len(list(Path(scratch_path(spark, "probe")).parent.iterdir())) == 1
    assert len(edge_counts) > 2 and max(edge_counts[1:]) <= 8


def test_elo_does_not_rewrite_ratings_of_inactive_accounts(spark):
    duels = [(f"idle{n}", "a", datetime(2026, 7, 1)) for n in range(50)]
    duels += [("a", "b", datetime(2026, 7, day)) for day in range(2, 6)]
    duels.append(("idle0", "b", datetime(2026, 7, 6)))
    kills_df = make_dataframe(
        spark,
        [(a, b, time.isoformat()) for a, b, time in duels],
        f"{KILLS_SCHEMA}, event_time string",
    )
    with short_lived_scratch(spark):
        assert_same_rows(ratings.daily_elo(kills_df), reference_elo_ratings(duels))
        tables = [
            pq.read_table(file)
            for file in Path(scratch_path(spark, "probe")).parent.glob("*/*.parquet")
        ]
    written_count = sum(
        len(table) for table in tables if "rating" in table.column_names
    )
    assert written_count == len(reference_elo_ratings(duels))


def test_community_detection_deletes_intermediate_results(spark):
    edges_df = make_bidirectional_edges(
        spark, [*combinations(range(4), 2), *combinations(range(4, 8), 2), (3, 4)]
    )
    with short_lived_scratch(spark):
        result_df = communities.detect_communities(edges_df, seed=1)
        assert len(list(Path(scratch_path(spark, "probe")).parent.iterdir())) == 1
        members_df = (
            result_df.groupBy("community")
            .agg(F.sort_array(F.collect_list("node")))
            .drop("community")
        )
        assert_same_rows(members_df, [([0, 1, 2, 3],), ([4, 5, 6, 7],)])


def test_community_detection_iterates_until_modularity_gain_is_negligible(
    spark, monkeypatch
):
    rng = random.Random(3)
    original_best_communities = communities._best_communities
    gains_by_level = defaultdict(list)
    pairs = {
        tuple(sorted(rng.sample(range(start, start + 25), 2)))
        for start in (0, 20, 40)
        for _ in range(60)
    }

    def spy_best_communities(level, assignments_df):
        moves_df = original_best_communities(level, assignments_df)
        gains_by_level[level.modularity].append(
            moves_df.agg(F.sum("on_offer")).first()[0]
        )
        return moves_df

    monkeypatch.setattr(communities, "_best_communities", spy_best_communities)
    communities.detect_communities(make_bidirectional_edges(spark, pairs), seed=1)
    first_level_gains = gains_by_level[min(gains_by_level)]
    assert (
        len(first_level_gains) > 6
        and first_level_gains[-1] < 0.01 < first_level_gains[4]
    )


@pytest.mark.parametrize("query", ["kill_trading_cores"])
@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_k_cores_match_reference_peeling_algorithm(results, data_dirs, query, data):
    kills = [(winner, loser) for winner, loser, _ in load_duels(data_dirs[data])]
    assert_same_rows(results.rows(query, data), reference_k_cores(kills))


def reference_elo_ratings(duels):
    outcomes_by_day = defaultdict(list)
    for winner, loser, time in duels:
        if time is not None:
            outcomes_by_day[time.date()] += [(winner, loser, 1), (loser, winner, 0)]
    rating, expected = defaultdict(lambda: 1500.0), []
    for day in sorted(outcomes_by_day):
        residuals = defaultdict(list)
        for player, opponent, score in outcomes_by_day[day]:
            residuals[player].append(
                score - 1 / (1 + 10 ** ((rating[opponent] - rating[player]) / 400))
            )
        for account, values in residuals.items():
            rating[account] += 32 * sum(values) / len(values)
            expected.append((account, day, len(values), rating[account]))
    return expected


@pytest.mark.parametrize(
    "query, events",
    [("daily_elo_ratings", "typed_events"), ("elo_ratings_upsert", "merged_events")],
)
@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_elo_ratings_match_python_reference(results, data_dirs, query, events, data):
    assert_same_rows(
        results.rows(query, data),
        reference_elo_ratings(load_duels(data_dirs[data], events)),
    )


def test_late_duel_updates_ratings_only_from_its_date_onward(spark):
    def make_kills_df(duels):
        return make_dataframe(
            spark,
            [(a, b, time.isoformat()) for a, b, time in duels],
            f"{KILLS_SCHEMA}, event_time string",
        )

    existing = [
        (*players, datetime(2026, 7, day))
        for day, players in enumerate(["ab", "ab", "bc", "ca"], start=1)
    ]
    late = [("d", "a", datetime(2026, 7, 3))]
    self_kill = [("a", "a", datetime(2026, 7, 1))]
    stored_df = make_dataframe(
        spark, reference_elo_ratings(existing), ELO_RATINGS_SCHEMA
    )
    updates_df = ratings.compute_elo_updates(
        stored_df,
        make_kills_df(existing + late + self_kill),
        make_kills_df(late + self_kill),
    )
    assert_same_rows(
        updates_df,
        [row for row in reference_elo_ratings(existing + late) if row[1].day >= 3],
    )


@pytest.mark.parametrize("query", ["skill_strength_fit"])
@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_bradley_terry_loss_is_near_optimal(results, data_dirs, query, data):
    duels = [(winner, loser) for winner, loser, _ in load_duels(data_dirs[data])]
    assert_near_best_fit(results.rows(query, data), duels)


def test_bradley_terry_handles_imbalanced_and_disconnected_matchups(spark):
    duels = (
        [("a", "b")] * 3000
        + [("b", "a")] * 1000
        + [("unbeaten", "bot")] * 500
        + [("bot", "c")]
    )
    assert_near_best_fit(
        collect_dicts(
            ratings.bradley_terry(make_dataframe(spark, duels, KILLS_SCHEMA))
        ),
        duels,
    )


def test_community_detection_recovers_player_pools_sharing_a_hub(spark):
    rng = random.Random(5)
    pools = [[f"{prefix}{i:02d}" for i in range(14)] for prefix in "pqr"]
    kills = [tuple(rng.sample(pool, 2)) for pool in pools for _ in range(400)]
    kills += [(player, "bot") for pool in pools for player in pool] * 2
    rows = collect_dicts(
        network.player_communities(make_dataframe(spark, kills, KILLS_SCHEMA), seed=1)
    )
    members = defaultdict(list)
    for row in rows:
        members[row["community_id"]].append(row["account_id"])
    assert sorted(sorted(set(group) - {"bot"}) for group in members.values()) == pools
    assert all(community_id == min(group) for community_id, group in members.items())


@pytest.mark.parametrize("query", ["player_communities"])
@pytest.mark.parametrize("data", ["sf0.01"])
def test_communities_have_high_modularity_and_consistent_metrics(
    results, data_dirs, query, data
):
    rows = results.rows(query, data)
    duels = load_duels(data_dirs[data])
    community_by_account = {row["account_id"]: row["community_id"] for row in rows}
    internal_share = sum(
        community_by_account[a] == community_by_account[b] for a, b, _ in duels
    ) / len(duels)
    volumes = Counter(
        community_by_account[account] for a, b, _ in duels for account in (a, b)
    )
    assert (
        internal_share
        - sum((volume / (2 * len(duels))) ** 2 for volume in volumes.values())
        > 0.5
    )
    reported_share = sum(row["inside_share"] * row["duel_count"] for row in rows) / (
        2 * len(duels)
    )
    assert math.isclose(reported_share, internal_share)
    sizes = Counter(community_by_account.values())
    assert all(row["community_size"] == sizes[row["community_id"]] for row in rows)
