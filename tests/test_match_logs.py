"""Tests for processing downloaded match logs, checked against plain Python reference implementations."""

import gzip
import json
from collections import Counter, defaultdict

import pytest

from arenalake.jobs import inspection
from arenalake.plans.inputs import Inputs
from arenalake.schemas import KILL, KNOWN_TYPES, PAYLOAD_FIELDS
from arenalake.sources.match_logs import extract_log_urls
from arenalake.sources.table import read_table
from tests.comparing import assert_same_rows, run_reference_sql, read_input_rows

PARAMETRIZE_DATASETS = pytest.mark.parametrize("data", ["odd", "sf0.01"])


def load_parseable_logs(data_dir):
    logs = {}
    for row in read_input_rows(data_dir, "match_logs"):
        is_gzipped = row["body"].startswith(b"\x1f\x8b")
        try:
            events = json.loads(
                gzip.decompress(row["body"]) if is_gzipped else row["body"]
            )
        except (ValueError, EOFError, OSError):
            continue
        if isinstance(events, list) and all(
            isinstance(event, dict) for event in events
        ):
            logs[row["log_url"]] = events
    return logs


def get_player_id(player):
    return player.get("id") if isinstance(player, dict) else None


@pytest.mark.parametrize("query", ["match_log_scan"])
@PARAMETRIZE_DATASETS
def test_scan_returns_all_events_from_parseable_logs(results, data_dirs, query, data):
    expected = [
        (
            url,
            index,
            e.get("_T"),
            e.get("at"),
            get_player_id(e.get("actor")),
            get_player_id(e.get("target")),
        )
        for url, events in load_parseable_logs(data_dirs[data]).items()
        for index, e in enumerate(events, start=1)
    ]
    assert_same_rows(results.rows(query, data), expected)


def extract_payload(event):
    def get_field_value(field):
        if not field.endswith(("account_id", "nickname")):
            return event.get(field)
        player = event.get("target" if field.startswith("victim") else "actor")
        return (
            player.get("id" if field.endswith("id") else "name")
            if isinstance(player, dict)
            else None
        )

    return {field: get_field_value(field) for field in PAYLOAD_FIELDS[event["_T"]]}


@pytest.mark.parametrize("query", ["match_log_import"])
@PARAMETRIZE_DATASETS
def test_import_publishes_known_events_with_match_id(
    spark, results, data_dirs, query, data
):
    candidates_by_url = defaultdict(list)
    for match_id, url in extract_log_urls(
        Inputs(spark, data_dirs[data]).table("match_responses")
    ).collect():
        candidates_by_url[url].append(match_id)
    match_id_by_url = {
        url: match_ids[0]
        for url, match_ids in candidates_by_url.items()
        if len(match_ids) == 1
    }
    expected = [
        (
            url,
            index,
            event["_T"],
            match_id_by_url.get(url),
            event.get("at"),
            extract_payload(event),
        )
        for url, events in load_parseable_logs(data_dirs[data]).items()
        for index, event in enumerate(events, start=1)
        if event.get("_T") in KNOWN_TYPES
    ]
    rows = results.rows(query, data)
    columns = ("log_url", "event_index", "event_type", "match_id", "event_time")
    assert len({row["event_id"] for row in rows} - {None}) == len(expected) > 0
    assert_same_rows(
        [(*map(row.get, columns), json.loads(row["payload"])) for row in rows], expected
    )


@pytest.mark.parametrize("query", ["inspect_match_logs"])
@PARAMETRIZE_DATASETS
def test_inspection_profiles_first_log_with_a_kill(results, data_dirs, query, data):
    logs = load_parseable_logs(data_dirs[data])
    selected_logs = {}
    expected = []
    entries = run_reference_sql(data_dirs[data], "sampled_match_assets")
    for entry in sorted(entries, key=lambda entry: entry["entry_index"]):
        events = logs.get(entry["log_url"], [])
        if entry["entry_index"] <= 8 and any(
            event.get("_T") == KILL for event in events
        ):
            selected_logs.setdefault(entry["sample_id"], (entry["match_id"], events))
    for sample_id, (match_id, events) in selected_logs.items():
        type_counts = Counter(event.get("_T") for event in events)
        for rank, (event_type, count) in enumerate(type_counts.most_common(), start=1):
            first_event = next(
                event for event in events if event.get("_T") == event_type
            )
            event_json = json.dumps(
                first_event, ensure_ascii=False, separators=(",", ":")
            )[:2000]
            example = event_json if event_type in KNOWN_TYPES else None
            expected.append(
                (sample_id, match_id, event_type, count, len(events), rank, example)
            )
    assert expected
    assert_same_rows(results.rows(query, data), expected)


def test_unreadable_logs_and_unmatched_samples_are_reported(
    spark, data_dirs, odd_rows, tmp_path
):
    load_table = Inputs(spark, data_dirs["odd"]).table
    output_dir = str(tmp_path)
    inspection.scan_logs(load_table("match_logs"), output_dir)
    unreadable_urls = (
        dict(odd_rows["match_logs"]).keys()
        - load_parseable_logs(data_dirs["odd"]).keys()
    )
    assert_same_rows(
        read_table(spark, f"{output_dir}/unreadable_logs"), zip(unreadable_urls)
    )
    sources = map(load_table, ("sample_responses", "match_responses", "match_logs"))
    profiled_ids = {
        row.sample_id
        for row in inspection.inspect_samples(*sources, output_dir).collect()
    }
    unmatched_ids = dict(odd_rows["sample_responses"]).keys() - profiled_ids
    assert_same_rows(
        read_table(spark, f"{output_dir}/unmatched_samples"), zip(unmatched_ids)
    )
