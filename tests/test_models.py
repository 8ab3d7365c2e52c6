"""Tests for the ML models: accuracy on held-out rows and absence of data leakage."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from arenalake.layers import silver
from arenalake.models.cheating import compute_suspicion_scores
from arenalake.models.durations import estimate_durations
from arenalake.models.evaluation import area_under_roc
from arenalake.plans import model_runs
from arenalake.schemas import MATCH_END, GAMEPLAY_TYPES, PICKUP, MATCH_START, TIERS
from tests.building import (
    bronze,
    envelope,
    make_dataframe,
    hit,
    kill,
    format_event_time,
    write_inputs,
)
from tests.comparing import assert_same_rows, run_reference_sql, collect_dicts, run_sql


def column_to_array(rows, column):
    return np.array([row[column] for row in rows], dtype=float)


def split(rows, label_col):
    labelled = [row for row in rows if row[label_col] is not None]
    return [row for row in labelled if not row["is_test"]], [
        row for row in labelled if row["is_test"]
    ]


def is_test(identifier):
    return identifier.endswith(("0", "1", "2"))


def get_cutoff_date(data_dir):
    max_date = run_sql(data_dir, "SELECT max(ingestion_date) FROM bronze_events")[0][
        0
    ].as_py()
    return max_date - timedelta(days=7)


@pytest.mark.parametrize("query", ["playstyle_clusters"])
@pytest.mark.parametrize("data", ["odd", "sf0.01", "sf0.1"])
def test_playstyles_form_four_compact_clusters(results, data_dirs, query, data):
    rows = results.rows(query, data)
    kills = run_reference_sql(data_dirs[data], "silver_kills")
    kill_counts = Counter(k["attacker_account_id"] for k in kills)
    long_range_counts = Counter(
        k["attacker_account_id"] for k in kills if (k["distance"] or 0) > 100
    )
    pickup_counts = Counter(
        p["account_id"] for p in run_reference_sql(data_dirs[data], "silver_pickups")
    )
    action_counts = (
        kill_counts + pickup_counts + Counter(k["victim_account_id"] for k in kills)
    )
    del action_counts[None]
    assert_same_rows(
        [tuple(row.values())[:4] for row in rows],
        [
            (
                a,
                kill_counts[a] / n,
                pickup_counts[a] / n,
                long_range_counts[a] / max(kill_counts[a], 1),
            )
            for a, n in action_counts.items()
        ],
    )
    features = np.array([tuple(row.values())[1:4] for row in rows])
    clusters = column_to_array(rows, "cluster_id").astype(int)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == clusters).mean() >= 0.97
    assert ((features - centroids[clusters]) ** 2).sum() <= (
        (features - features.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("query", ["tier_prediction"])
@pytest.mark.parametrize("data", ["odd", "sf0.1"])
def test_tier_predictions_beat_mean_baseline(results, data_dirs, query, data):
    rows = results.rows(query, data)
    levels = {tier: level for level, tier in enumerate(TIERS)}
    players = run_reference_sql(data_dirs[data], "player_stats")
    assert_same_rows(
        [tuple(row.values())[:3] for row in rows],
        [
            (p["account_id"], levels.get(p["current_tier"]), is_test(p["account_id"]))
            for p in players
        ],
    )
    assert all(0 <= row["predicted_level"] <= 5 for row in rows)
    if data != "odd":
        train, test = split(rows, "tier_level")
        labels = column_to_array(test, "tier_level")
        error = np.linalg.norm(labels - column_to_array(test, "predicted_level"))
        assert error <= 0.9 * np.linalg.norm(
            labels - column_to_array(train, "tier_level").mean()
        )


@pytest.mark.parametrize("query", ["churn_prediction"])
@pytest.mark.parametrize("data", ["odd", "sf0.1"])
def test_churn_probabilities_rank_churned_accounts_higher(
    results, data_dirs, query, data
):
    rows = results.rows(query, data)
    cutoff = get_cutoff_date(data_dirs[data])
    days = run_reference_sql(data_dirs[data], "active_dates")
    days_before_cutoff = Counter(
        day["account_id"] for day in days if day["activity_date"] < cutoff
    )
    retained = {day["account_id"] for day in days if day["activity_date"] >= cutoff}
    assert_same_rows(
        [tuple(row.values())[:4] for row in rows],
        [
            (account, n, account not in retained, is_test(account))
            for account, n in days_before_cutoff.items()
        ],
    )
    assert all(0 <= row["churn_probability"] <= 1 for row in rows)
    if data != "odd":
        _, test = split(rows, "churned")
        scores = column_to_array(test, "churn_probability")
        churned = column_to_array(test, "churned") == 1
        assert (scores[churned][:, None] > scores[~churned]).mean() >= 0.7


@pytest.mark.parametrize("query", ["weapon_recommendations"])
@pytest.mark.parametrize("data", ["odd", "sf0.1"])
def test_recommendations_exclude_used_weapons_and_beat_popularity_baseline(
    results, data_dirs, query, data
):
    cutoff = get_cutoff_date(data_dirs[data])
    train, test = defaultdict(set), defaultdict(set)
    for k in run_reference_sql(data_dirs[data], "kill_events"):
        if None not in (k["attacker_account_id"], k["weapon"], k["happened"]):
            (train if k["happened"].date() < cutoff else test)[
                k["attacker_account_id"]
            ].add(k["weapon"])
    user_counts = Counter(weapon for weapons in train.values() for weapon in weapons)
    by_popularity = sorted(
        user_counts, key=lambda weapon: (-user_counts[weapon], weapon)
    )
    recommendations = defaultdict(list)
    for row in sorted(results.rows(query, data), key=lambda row: row["place"]):
        recommendations[row["account_id"]].append(row)
    assert recommendations.keys() <= train.keys()
    hits = baseline_hits = 0
    for account, used_weapons in train.items():
        candidates = [weapon for weapon in by_popularity if weapon not in used_weapons]
        rows = recommendations[account]
        weapons = {row["weapon"] for row in rows}
        assert [row["place"] for row in rows] == [1, 2, 3][: len(candidates)]
        assert len(weapons & set(candidates)) == len(rows)
        assert (np.diff(column_to_array(rows, "score")) <= 0).all()
        hits += len(weapons & test[account])
        baseline_hits += len(set(candidates[:3]) & test[account])
    assert data == "odd" or hits > 1.2 * baseline_hits


@pytest.mark.parametrize("query", ["lost_end_duration_estimate"])
@pytest.mark.parametrize("data", ["odd", "sf0.1"])
def test_duration_estimates_beat_mean_baseline(results, data_dirs, query, data):
    rows = results.rows(query, data)
    durations_by_match = defaultdict(list)
    for match in run_reference_sql(data_dirs[data], "silver_matches"):
        durations_by_match[match["match_id"]].append(match["duration_seconds"] or 0)
    durations_by_match.pop(None, None)
    assert_same_rows(
        [tuple(row.values())[:3] for row in rows],
        [
            (m, min((d for d in durations if d > 0), default=None), is_test(m))
            for m, durations in durations_by_match.items()
        ],
    )
    assert all(0 < row["estimated_seconds"] < math.inf for row in rows)
    if data != "odd":
        train, test = split(rows, "duration_seconds")
        labels = column_to_array(test, "duration_seconds")
        error = abs(labels - column_to_array(test, "estimated_seconds")).mean()
        assert (
            error
            <= 0.5
            * abs(labels - column_to_array(train, "duration_seconds").mean()).mean()
        )


def test_long_match_estimates_are_robust_to_timestamp_and_duration_outliers(spark):
    rng, events = random.Random(8), []
    for i in range(400):
        match_id, duration = f"m{i}", rng.randint(4000, 7000)
        timestamps = [rng.uniform(0, duration) for _ in range(20)] + [90_000] * (
            i % 7 == 0
        )
        reported_duration = 2_000_000_000 if i % 100 == 5 else duration
        events += [
            envelope(f"{match_id} {ts}", PICKUP, match_id, ts) for ts in timestamps
        ]
        events += [
            envelope(f"{match_id} s", MATCH_START, match_id),
            envelope(
                f"{match_id} e",
                MATCH_END,
                match_id,
                duration,
                duration_seconds=reported_duration,
            ),
        ]
    _, test = split(
        collect_dicts(estimate_durations(silver.typed_events(bronze(spark, events)))),
        "duration_seconds",
    )
    labels = column_to_array(test, "duration_seconds")
    assert (
        abs(labels - column_to_array(test, "estimated_seconds")).mean()
        <= 0.5 * abs(labels - labels.mean()).mean()
    )


@pytest.mark.parametrize("query", ["model_scorecard"])
@pytest.mark.parametrize("data", ["odd", "sf0.1"])
def test_scorecard_matches_numpy_reference(results, query, data):
    def compute_errors(model, label_col, prediction_col, power):
        train, test = split(results.rows(model, data), label_col)
        predictions = (
            column_to_array(test, prediction_col),
            column_to_array(train, label_col).mean(),
        )
        return len(test), *[
            (abs(column_to_array(test, label_col) - p) ** power).mean() ** (1 / power)
            for p in predictions
        ]

    _, test = split(results.rows("churn_prediction", data), "churned")
    scores = column_to_array(test, "churn_probability")
    churned = column_to_array(test, "churned") == 1
    concordance = (np.sign(scores[churned][:, None] - scores[~churned]) + 1) / 2
    duration_metrics = compute_errors(
        "lost_end_duration_estimate", "duration_seconds", "estimated_seconds", power=1
    )
    assert_same_rows(
        results.rows(query, data),
        [
            (
                "tier",
                "rmse",
                *compute_errors(
                    "tier_prediction", "tier_level", "predicted_level", power=2
                ),
            ),
            (
                "churn",
                "auc",
                len(test),
                concordance.mean() if concordance.size else None,
                0.5,
            ),
            ("duration", "mae", *duration_metrics),
        ],
    )


def test_auc_counts_tied_scores_as_half(spark):
    held_out = [(True, 1.0), (True, 0.4), (False, 0.4), (False, 0.0)]
    rows = [*[(*row, True) for row in held_out], (False, 1.0, False)]
    scored = make_dataframe(spark, rows, "left boolean, chance double, is_test boolean")
    assert_same_rows(area_under_roc(scored, "left", "chance"), [("auc", 4, 0.875, 0.5)])


def test_held_out_tiers_do_not_leak_into_model(spark, results, odd_rows, tmp_path):
    snapshots = [
        {**row, "tier": "Master"} if is_test(row["account_id"] or "") else row
        for row in odd_rows["profile_snapshots"]
    ]
    data_dir = write_inputs(tmp_path, {**odd_rows, "profile_snapshots": snapshots})
    columns = ["account_id", "predicted_level"]
    assert_same_rows(
        model_runs.tier_prediction(spark, data_dir).select(columns),
        results.table("tier_prediction", "odd").select(columns).to_pylist(),
    )


def test_held_out_match_end_events_do_not_leak_into_model(
    spark, results, odd_rows, tmp_path
):
    end_overrides = {
        "event_time": format_event_time(77),
        "payload": json.dumps({"duration_seconds": 77}),
    }
    events = [
        (
            {**row, **end_overrides}
            if row["event_type"] == MATCH_END and is_test(row["match_id"] or "")
            else row
        )
        for row in odd_rows["bronze_events"]
    ]
    data_dir = write_inputs(tmp_path, {"bronze_events": events})
    columns = ["match_id", "estimated_seconds"]
    assert_same_rows(
        model_runs.lost_end_duration_estimate(spark, data_dir).select(columns),
        results.table("lost_end_duration_estimate", "odd").select(columns).to_pylist(),
    )


def test_synthetic_cheaters_get_highest_suspicion_scores(spark):
    rng, events = random.Random(6), []
    players = [f"fair{i}" for i in range(40)] + ["farmer", "sniper", "brute"]
    for player in players:
        for i in range(60 if player == "farmer" else 12):
            weapon, typical_distance = rng.choice([("pistol", 15), ("rifle", 200)])
            distance = typical_distance * rng.lognormvariate(
                1.5 if player == "sniper" else 0, 0.4
            )
            damage = 30 * rng.lognormvariate(1.2 if player == "brute" else 0, 0.3)
            common_kwargs = {
                "attacker": player,
                "victim": "target",
                "match_id": f"m{i % 6}",
            }
            events.append(
                kill(
                    f"k {player} {i}", weapon=weapon, distance=distance, **common_kwargs
                )
            )
            events.append(
                hit(
                    f"h {player} {i}", damage_type="Gun", damage=damage, **common_kwargs
                )
            )
    events.append(
        kill("one corrupt distance", "fair0", "target", weapon="rifle", distance=1e12)
    )
    profiles = make_dataframe(
        spark, [(p, "Gold") for p in players], "account_id string, current_tier string"
    )
    scores = compute_suspicion_scores(
        silver.events_of_types(bronze(spark, events), GAMEPLAY_TYPES), profiles
    )
    ranked = sorted(collect_dicts(scores), key=lambda row: -row["suspicion_score"])
    top_signals = {row["account_id"]: row["main_signal"] for row in ranked[:3]}
    assert top_signals == {"farmer": "kill_rate", "sniper": "reach", "brute": "damage"}
    assert ranked[2]["suspicion_score"] > 2 * ranked[3]["suspicion_score"]


@pytest.mark.parametrize("query", ["cheat_suspect_scores"])
@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_suspicion_scores_are_finite_and_one_per_account(results, query, data):
    rows = results.rows(query, data)
    assert len({row["account_id"] for row in rows}) == len(rows) > 0
    assert all(0 <= row["suspicion_score"] < math.inf for row in rows)
