"""Tests that fault injection and sampling apply the specified rates and leave other data unchanged."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from arenalake.faults import FAULTS
from arenalake.jobs.encode import build_dated_envelopes, write_day_files
from arenalake.jobs.inject import write_faulty_log
from arenalake.jobs.sample import write_match_sample
from arenalake.layers.silver import deduplicate
from arenalake.schemas import (
    ACCOUNT_FIELDS,
    DELIVERY_ORDER,
    MATCH_END,
    LIFECYCLE_TYPES,
    RECORD_ID,
    MATCH_START,
)
from arenalake.sources.bronze import read_bronze, with_stored_position
from arenalake.sources.inputs import read_input
from arenalake.sources.table import read_table
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    read_input_rows,
)

PARAMETRIZE_DATASETS = pytest.mark.parametrize("data", ["odd", "sf0.01"])


@pytest.fixture
def pairs(results, data_dirs, query, data):
    """Pair each Bronze row with its corresponding result row by record ID."""

    def sort_by_record_id(rows):
        return sorted(rows, key=lambda row: [row[name] for name in RECORD_ID])

    bronze_rows = read_input_rows(data_dirs[data], "bronze_events")
    row_pairs = list(
        zip(
            sort_by_record_id(bronze_rows),
            sort_by_record_id(results.rows(query, data)),
            strict=True,
        )
    )
    for old, new in row_pairs:
        assert all(
            old[name] == new[name] for name in (old.keys() & new.keys()) - {"payload"}
        )
    return row_pairs


def assert_near_rate(selected_count, eligible_count, rate):
    assert (
        abs(selected_count - rate * eligible_count)
        <= 5 * math.sqrt(rate * eligible_count) + 1
    )


def parse_json_object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("query", ["inject_null_ids"])
@PARAMETRIZE_DATASETS
def test_null_id_injection_changes_only_account_fields_of_selected_rows(pairs):
    eligible_rows = [
        new for old, new in pairs if old["event_type"] not in LIFECYCLE_TYPES
    ]
    selected_count = sum(new["is_picked"] for _, new in pairs)
    assert selected_count == sum(new["is_picked"] for new in eligible_rows) > 0
    assert_near_rate(selected_count, len(eligible_rows), 0.03)
    for old, new in pairs:
        fields = parse_json_object(old["payload"])
        if new["is_picked"] and fields is not None:
            nulled_fields = {name: None for name in ACCOUNT_FIELDS if name in fields}
            assert json.loads(new["payload"]) == {**fields, **nulled_fields}
        else:
            assert new["payload"] == old["payload"]


@pytest.mark.parametrize("query", ["inject_duplicates"])
@PARAMETRIZE_DATASETS
def test_duplicates_exactly_one_percent_of_eligible_rows_per_day(pairs):
    eligible_counts = Counter(
        old["ingestion_date"]
        for old, _ in pairs
        if old["event_type"] not in LIFECYCLE_TYPES
    )
    duplicated_rows = [new for _, new in pairs if new["copy_count"] != 1]
    assert all(
        new["copy_count"] == 2 and new["event_type"] not in LIFECYCLE_TYPES
        for new in duplicated_rows
    )
    expected_counts = Counter(
        {day: count // 100 for day, count in eligible_counts.items()}
    )
    assert Counter(new["ingestion_date"] for new in duplicated_rows) == expected_counts


@pytest.mark.parametrize("query", ["inject_lost_ends"])
@pytest.mark.parametrize("data", ["odd", "sf0.1"])
def test_drops_exactly_the_end_events_of_selected_matches(pairs):
    ended_match_ids = {
        old["match_id"] for old, _ in pairs if old["event_type"] == MATCH_END
    } - {None}
    selected_match_ids = {new["match_id"] for _, new in pairs if new["is_dropped"]}
    assert selected_match_ids and selected_match_ids <= ended_match_ids
    assert_near_rate(len(selected_match_ids), len(ended_match_ids), 0.05)
    for old, new in pairs:
        assert new["is_dropped"] is (
            old["event_type"] == MATCH_END and old["match_id"] in selected_match_ids
        )


@pytest.mark.parametrize("query", ["inject_disorder"])
@PARAMETRIZE_DATASETS
def test_daily_permutation_is_uncorrelated_with_delivery_order(pairs):
    positions_by_day = defaultdict(list)
    for _, new in sorted(
        pairs, key=lambda pair: [pair[0][name] for name in DELIVERY_ORDER]
    ):
        positions_by_day[new["ingestion_date"]].append(new["new_position"])
    for positions in positions_by_day.values():
        ranks = list(range(1, len(positions) + 1))
        assert sorted(positions) == ranks
        assert (
            len(ranks) < 100
            or abs(np.corrcoef(positions, ranks)[0, 1]) < 5 / len(ranks) ** 0.5
        )


@pytest.mark.parametrize("fault", FAULTS)
def test_faults_are_independent_of_partitioning(spark, data_dirs, fault):
    bronze_df = read_input(spark, data_dirs["odd"], "bronze_events")
    assert_same_rows(
        FAULTS[fault](bronze_df, 3),
        FAULTS[fault](bronze_df.repartition(5, "event_type"), 3),
    )


@pytest.mark.parametrize("fault", ["duplicates", "disorder"])
def test_deduplicated_output_is_unaffected_by_duplicates_or_reordering(
    spark, data_dirs, tmp_path, fault
):
    log_dir = str(tmp_path / "log")
    write_faulty_log(
        read_input(spark, data_dirs["odd"], "bronze_events"), [fault], log_dir, seed=3
    )
    assert_matches_sql(
        deduplicate(read_bronze(spark, log_dir)), data_dirs["odd"], "event_dedup"
    )


def test_reordered_events_are_written_in_permuted_order(spark, data_dirs, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    bronze_df = read_input(session, data_dirs["odd"], "bronze_events").filter(
        "ingestion_date = '2026-08-01'"
    )
    written_df = write_faulty_log(
        bronze_df.repartition(5, "match_id"),
        ["disorder"],
        str(tmp_path / "log"),
        seed=3,
    )
    files = sorted((tmp_path / "log").glob("*/*.parquet"))
    stored_offsets = [
        offset
        for file in files
        for offset in pq.read_table(file)["kafka_offset"].to_pylist()
    ]
    by_position_df = with_stored_position(written_df, "position").orderBy("position")
    assert len(files) > 1
    for ordered_df in (FAULTS["disorder"](bronze_df, 3), by_position_df):
        assert [
            row["kafka_offset"] for row in collect_dicts(ordered_df)
        ] == stored_offsets


def test_faults_combine_and_duplicates_include_events_with_nulled_ids(
    spark, data_dirs, tmp_path
):
    bronze_df = read_input(spark, data_dirs["sf0.1"], "bronze_events")
    written_df = write_faulty_log(
        bronze_df, sorted(FAULTS), str(tmp_path / "log"), seed=3
    )
    assert (
        written_df.distinct().count()
        == FAULTS["lost-ends"](bronze_df, 3).count()
        < bronze_df.count()
    )
    assert (
        not written_df.groupBy(written_df.columns)
        .count()
        .filter("count = 2 AND is_picked")
        .isEmpty()
    )


@pytest.mark.parametrize("query", ["actions_to_day_files"])
@pytest.mark.parametrize("data", ["odd", "sf0.1"])
def test_day_files_with_injected_faults_are_fully_published(
    results, data_dirs, query, data
):
    rows = results.rows(query, data)
    rows_by_day = defaultdict(list)
    start_dates = defaultdict(list)
    encoded_by_id = {
        row["action_id"]: row for row in results.rows("envelope_encode", data)
    }
    for action in read_input_rows(data_dirs[data], "match_actions"):
        if action["event_type"] == MATCH_START and None not in (
            action["match_id"],
            action["action_time"],
        ):
            start_dates[action["match_id"]].append(action["action_time"].date())
    assert sorted(row["action_id"] for row in rows) == sorted(encoded_by_id)
    for row in sorted(rows, key=lambda row: row["action_id"]):
        original = encoded_by_id[row["action_id"]]
        fields = json.loads(original.pop("payload"))
        nulled_fields = {
            name: None
            for name in ACCOUNT_FIELDS
            if name in fields and row["is_blanked"]
        }
        assert (
            json.loads(row["payload"]) == {**fields, **nulled_fields}
            and original.items() <= row.items()
        )
        assert row["file_day"] == min(start_dates[row["match_id"]], default=None)
        assert row["day_positions"] or row["event_type"] == MATCH_END
        rows_by_day[row["file_day"]].append(row)
    for day_rows in rows_by_day.values():
        positions = [position for row in day_rows for position in row["day_positions"]]
        gameplay_rows = [
            row for row in day_rows if row["event_type"] not in LIFECYCLE_TYPES
        ]
        assert sorted(positions) == list(range(1, len(positions) + 1))
        assert (
            sum(len(row["day_positions"]) - 1 for row in gameplay_rows)
            == len(gameplay_rows) // 100
        )
        assert (
            len(day_rows) < 100
            or abs(np.corrcoef(positions, sorted(positions))[0, 1])
            < 5 / len(day_rows) ** 0.5
        )
    assert_near_rate(sum(row["is_blanked"] for row in rows), len(rows), 0.03)


def test_large_day_is_split_into_json_array_files_in_action_order(
    spark, data_dirs, tmp_path
):
    envelopes_df = build_dated_envelopes(
        *(
            read_input(spark, data_dirs["odd"], name)
            for name in ("match_actions", "item_lists")
        )
    )
    write_day_files(envelopes_df, f"{tmp_path}/landing", envelopes_per_file=7)
    arrays = [
        json.loads(file.read_bytes())
        for file in sorted((tmp_path / "landing").iterdir())
    ]
    expected_rows = collect_dicts(
        envelopes_df.orderBy(envelopes_df["file_day"].asc_nulls_last(), "action_id")
    )
    assert max(map(len, arrays)) == 7
    written_ids = [element["event_id"] for array in arrays for element in array]
    assert written_ids == [row["event_id"] for row in expected_rows]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_samples_ten_percent_of_matches_per_mode_with_all_events(
    spark, data_dirs, tmp_path, tables
):
    data_dir = data_dirs[tables]
    matches = collect_dicts(
        write_match_sample(
            read_input(spark, data_dir, "bronze_events"), str(tmp_path), 3
        )
    )
    events = run_reference_sql(data_dir, "event_dedup")
    modes_by_match = defaultdict(set)
    for start in run_reference_sql(data_dir, "match_starts"):
        modes_by_match[start["match_id"]].add(start["mode"])
    event_counts = Counter(
        event["match_id"] for event in events if event["match_id"] is not None
    )
    assert_same_rows(
        [tuple(match.values())[:3] for match in matches],
        [
            (match_id, min(modes_by_match[match_id] - {None}, default=None), n)
            for match_id, n in event_counts.items()
        ],
    )
    sampled_matches = {
        match["match_id"]: match["mode"] for match in matches if match["is_sampled"]
    }
    matches_per_mode = Counter(match["mode"] for match in matches)
    assert Counter(sampled_matches.values()) == {
        mode: math.ceil(n / 10) for mode, n in matches_per_mode.items()
    }
    assert_same_rows(
        read_table(spark, str(tmp_path / "events")),
        [e for e in events if e["match_id"] in sampled_matches],
    )
