"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import UTC, timedelta

import pytest

from arenalake.analytics.sketches import find_hot_matches
from arenalake.schemas import ACCOUNT_FIELDS, PAYLOAD_FIELDS
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    read_input_rows,
)

PARAMETRIZE_DATASETS = pytest.mark.parametrize("data", ["odd", "sf0.01"])


def assert_within_five_percent(rows, active_dates):
    accounts_by_period = defaultdict(set)
    dates_by_period = defaultdict(set)
    for row in active_dates:
        day = row["activity_date"]
        for period in [
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ]:
            accounts_by_period[period].add(row["account_id"])
            dates_by_period[period].add(day)
    expected = [(*period, len(dates)) for period, dates in dates_by_period.items()]
    assert_same_rows([tuple(row.values())[:3] for row in rows], expected)
    for row in rows:
        exact_count = len(accounts_by_period[row["grain"], row["period_start"]])
        assert abs(row["player_estimate"] - exact_count) <= 0.05 * exact_count


@pytest.mark.parametrize("query", ["approx_active_players"])
@pytest.mark.parametrize("data", ["odd", "sf0.1"])
def test_player_estimates_are_within_five_percent(results, data_dirs, query, data):
    assert_within_five_percent(
        results.rows(query, data), run_reference_sql(data_dirs[data], "active_dates")
    )


@pytest.mark.parametrize("query", ["active_players_upsert"])
@PARAMETRIZE_DATASETS
def test_upserted_player_estimates_include_existing_and_new_events(
    results, data_dirs, query, data
):
    active_dates = [
        {"account_id": event[field], "activity_date": event["happened"].date()}
        for event in run_reference_sql(data_dirs[data], "merged_events")
        for field in PAYLOAD_FIELDS.get(event["event_type"], ())
        if field in ACCOUNT_FIELDS and None not in (event[field], event["happened"])
    ]
    assert_within_five_percent(results.rows(query, data), active_dates)


@pytest.mark.parametrize("query", ["approx_delivery_lag"])
@PARAMETRIZE_DATASETS
def test_lag_percentiles_are_within_rank_error_bound(results, data_dirs, query, data):
    lags_by_group = defaultdict(list)
    for row in run_reference_sql(data_dirs[data], "deliveries"):
        if row["stage"] == "bronze" and row["happened"] is not None:
            lag = row["kafka_timestamp"] - row["happened"].replace(tzinfo=UTC)
            lags_by_group[row["ingestion_date"], row["event_type"]].append(
                lag.total_seconds()
            )
    rows = results.rows(query, data)
    assert len(rows) == len(lags_by_group)
    for row in rows:
        sorted_lags = sorted(lags_by_group[row["ingestion_date"], row["event_type"]])
        assert row["row_count"] == len(sorted_lags)
        for column, quantile in {
            "p50_seconds": 0.5,
            "p95_seconds": 0.95,
            "p99_seconds": 0.99,
        }.items():
            min_rank = max(math.floor((quantile - 0.002) * len(sorted_lags)), 1)
            max_rank = min(
                math.ceil((quantile + 0.002) * len(sorted_lags)) + 1, len(sorted_lags)
            )
            assert (
                sorted_lags[min_rank - 1] - 1e-6
                <= row[column]
                <= sorted_lags[max_rank - 1] + 1e-6
            )


@pytest.mark.parametrize("query", ["approx_hot_matches"])
@PARAMETRIZE_DATASETS
def test_hot_matches_include_heavy_hitters_and_exclude_infrequent_keys(
    results, data_dirs, query, data
):
    events = [
        row
        for row in read_input_rows(data_dirs[data], "bronze_events")
        if row["match_id"] is not None
    ]
    partition_totals = Counter(row["kafka_partition"] for row in events)
    exact_counts = Counter((row["kafka_partition"], row["match_id"]) for row in events)
    hot_matches = {
        (row["kafka_partition"], row["match_id"]): row
        for row in results.rows(query, data)
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * partition_totals[key[0]]
    } <= hot_matches.keys()
    for key, row in hot_matches.items():
        assert row["partition_rows"] == partition_totals[key[0]]
        assert (
            abs(row["row_estimate"] - exact_counts[key])
            <= 0.005 * partition_totals[key[0]]
            <= exact_counts[key]
        )


def test_finds_hot_match_when_cardinality_far_exceeds_sketch_capacity(spark):
    events_df = spark.range(300_000, numPartitions=7).selectExpr(
        "0 as kafka_partition",
        "case when id % 100 = 0 then 'hot' when id % 250 = 1 then 'warm' else string(id) end as match_id",
    )
    [row] = collect_dicts(find_hot_matches(events_df))
    assert row["match_id"] == "hot" and abs(row["row_estimate"] - 3000) <= 600


@pytest.mark.parametrize("query", ["approx_replay_filter"])
@PARAMETRIZE_DATASETS
def test_replay_filter_has_no_false_negatives_and_few_false_positives(
    results, data_dirs, query, data
):
    rows = results.rows(query, data)
    seen_ids = {
        row["event_id"] for row in read_input_rows(data_dirs[data], "bronze_events")
    }
    incoming_ids = [
        row["event_id"] for row in run_reference_sql(data_dirs[data], "topic_envelopes")
    ]
    assert Counter(row["event_id"] for row in rows) == Counter(
        event_id for event_id in incoming_ids if event_id is not None
    )
    assert all(row["maybe_seen"] for row in rows if row["event_id"] in seen_ids)
    false_positives = {row["event_id"] for row in rows if row["maybe_seen"]} - seen_ids
    assert len(false_positives) <= 0.02 * len(set(incoming_ids) - seen_ids)
