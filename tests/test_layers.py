"""Tests for the layer tables, using a small event log with hand-computed expected results."""

import json
import math
from datetime import date

import pytest

from arenalake.plans import job_runs, layer_tables
from arenalake.schemas import MATCH_END, KILL, PAYLOAD_FIELDS, PICKUP, MATCH_START
from tests.building import make_bronze_rows, envelope, hit, kill, snapshot, write_inputs
from tests.comparing import assert_same_rows, run_reference_sql, read_input_rows

JANUARY = "2026-01-15"
APRIL = "2026-04-15"
JULY = "2026-07-15"
LOG = [
    envelope("e01", MATCH_START, "m1", map_name="Isle", mode="solo", team_size=1),
    kill("e02", "A", "B", weapon="rifle", distance=12.5),
    kill("e03", "A", "C", weapon="bow", distance=80),
    kill("e03", "A", "C", weapon="bow", distance=80),
    kill("e04", None, None, attacker_nickname="ann", weapon="rifle"),
    hit("e05", "A", "B", damage=55.5, damage_type="Gun"),
    envelope("e06", PICKUP, "m1", account_id="A", item_id="rifle", category="Weapon"),
    envelope("e07", MATCH_END, "m1", duration_seconds=1200, survivor_count=1),
    envelope("e08", MATCH_START, "m2", map_name="Dunes", mode="duo", team_size=2),
    kill("e09", "B", "C", match_id="m2", weapon="axe"),
    kill("e10", "B", "D", match_id="m2", weapon="axe"),
    kill("e11", "C", "D", match_id="m2", weapon="club"),
    envelope("e12", PICKUP, "m2", account_id=None, item_id="gauze", category="Healing"),
    envelope("e13", MATCH_END, "m3", duration_seconds=1080, survivor_count=3),
    envelope("e14", MATCH_START, "m3", map_name="Jungle", mode="squad", team_size=4),
    # A synthetic payload, deliberately truncated.
    {**envelope("e15", PICKUP, "m3"), "payload": "{broken"},
    envelope("e16", MATCH_END, "m4", duration_seconds=1500, survivor_count=2),
    envelope("e17", "LogUnknown", "m3"),
    # A duplicate with a different event type must not turn the event into a kill.
    envelope("e17", KILL, "m3", attacker_account_id="E"),
]
SNAPSHOTS = [
    snapshot("A", "ann", "Gold", JANUARY),
    snapshot("A", "ann", "Gold", APRIL),
    snapshot("A", "ann", "Platinum", JULY),
    snapshot("B", "bo", "Silver", JANUARY),
    snapshot("B", "bo", "Gold", APRIL),
    snapshot("B", "bo", "Silver", JULY),
    snapshot("C", "cy", "Bronze", JANUARY),
    snapshot("C", "cy2", "Bronze", APRIL),
    snapshot("C", "cy", "Bronze", JULY),
    snapshot("E", "eve", None, JANUARY),
    snapshot("E", "eve", None, APRIL),
]


@pytest.fixture(scope="module")
def small_log(spark, tmp_path_factory):
    tables = {"bronze_events": make_bronze_rows(LOG), "profile_snapshots": SNAPSHOTS}
    return write_inputs(tmp_path_factory.mktemp("small"), tables)


def test_profile_scd_versions_every_change_including_reverts(spark, small_log):
    expected = [
        ("A", "ann", "Gold", JANUARY, JULY, False),
        ("A", "ann", "Platinum", JULY, None, True),
        ("B", "bo", "Silver", JANUARY, APRIL, False),
        ("B", "bo", "Gold", APRIL, JULY, False),
        ("B", "bo", "Silver", JULY, None, True),
        ("C", "cy", "Bronze", JANUARY, APRIL, False),
        ("C", "cy2", "Bronze", APRIL, JULY, False),
        ("C", "cy", "Bronze", JULY, None, True),
        ("E", "eve", None, JANUARY, None, True),
    ]
    assert_same_rows(layer_tables.player_profile_scd(spark, small_log), expected)


def test_player_stats_handle_zero_deaths_zero_kills_and_ties(spark, small_log):
    expected = [
        ("A", 2, 0, 2.0, "bow", "ann", "Platinum"),
        ("B", 2, 1, 2.0, "axe", "bo", "Silver"),
        ("C", 1, 2, 0.5, "club", "cy", "Bronze"),
        ("D", 0, 2, 0.0, None, None, None),
    ]
    assert_same_rows(layer_tables.player_stats(spark, small_log), expected)


def test_match_summary_counts_anonymous_kills_and_omits_orphan_end_events(
    spark, small_log
):
    expected = [
        ("m1", "Isle", "solo", 1, 1200, 1, True, 3),
        ("m2", "Dunes", "duo", 2, None, None, False, 3),
        ("m3", "Jungle", "squad", 4, 1080, 3, True, 0),
    ]
    assert_same_rows(layer_tables.match_summary(spark, small_log), expected)


def test_malformed_pickups_are_counted_under_null_category(spark, small_log):
    expected = [("Healing", 1), ("Weapon", 1), (None, 1)]
    assert_same_rows(layer_tables.item_category_stats(spark, small_log), expected)


def test_quality_metrics_on_small_log(spark, small_log):
    metrics = job_runs.quality_metrics(spark, small_log)
    assert_same_rows(metrics.drop("run_timestamp"), [(2, 1, 1 / 3, 17, 3)])


@pytest.mark.parametrize("query", ["quality_metrics"])
@pytest.mark.parametrize("data", ["odd", "sf0.01", "empty"])
def test_quality_metrics_count_match_table_rows(results, data_dirs, query, data):
    bronze_rows = read_input_rows(data_dirs[data], "bronze_events")
    num_events = len({row["event_id"] for row in bronze_rows})
    matches = run_reference_sql(data_dirs[data], "silver_matches")
    num_incomplete = sum(not match["is_complete"] for match in matches)
    [row] = results.rows(query, data)
    assert row.pop("run_timestamp") is not None
    expected = (
        len(bronze_rows) - num_events,
        num_incomplete,
        num_incomplete / max(len(matches), 1),
        num_events,
        len(matches),
    )
    assert_same_rows([row], [expected])


@pytest.mark.parametrize("query", ["bronze_ingest"])
@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_bronze_contains_all_decoded_records(results, data_dirs, query, data):
    rows = results.rows(query, data)
    assert all(isinstance(row.pop("ingestion_date"), date) for row in rows)
    assert_same_rows(rows, run_reference_sql(data_dirs[data], "envelope_decode"))


@pytest.mark.parametrize("query", ["envelope_encode"])
@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_encoded_envelopes_match_source_actions(results, data_dirs, query, data):
    actions = {
        row["action_id"]: row
        for row in read_input_rows(data_dirs[data], "match_actions")
    }
    categories = {
        r["action_id"]: r["category"]
        for r in run_reference_sql(data_dirs[data], "item_classify")
    }
    rows = results.rows(query, data)
    assert len(rows) == len(actions) == len({row["event_id"] for row in rows} - {None})
    for row in rows:
        action = actions[row["action_id"]]
        assert (row["event_type"], row["match_id"]) == (
            action["event_type"],
            action["match_id"],
        )
        assert row["event_time"] == (
            action["action_time"] and action["action_time"].isoformat()
        )
        detail = {
            **(action["detail"] or {}),
            "category": categories.get(row["action_id"]),
        }
        valid_values = {
            k: v
            for k, v in detail.items()
            if not isinstance(v, float) or math.isfinite(v)
        }
        schema_fields = PAYLOAD_FIELDS.get(row["event_type"], {})
        assert json.loads(row["payload"]) == {
            name: valid_values.get(name) for name in schema_fields
        }
        assert "\\u" not in row["payload"]
