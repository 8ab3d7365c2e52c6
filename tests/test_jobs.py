"""Tests that batch jobs produce correct tables after reruns and interruptions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from arenalake.jobs import alerts, merge
from arenalake.jobs.derived import Matches
from arenalake.jobs.end_to_end import run_all_stages
from arenalake.jobs.export import Export, replay_export
from arenalake.jobs.gold import refresh_gold, update_gold
from arenalake.jobs.ingest import ingest_topic
from arenalake.jobs.publish import publish_files
from arenalake.jobs.quarantine import RecordValidator, RepairedRecords
from arenalake.jobs.reconcile import LakeMismatchError, verify_lake
from arenalake.jobs.silver import refresh_silver
from arenalake.layers.envelopes import decode_records
from arenalake.layers.silver import deduplicate
from arenalake.layers.tables import GoldTables, LakeLayout, SilverTables
from arenalake.plans.catalog import all_queries
from arenalake.plans.inputs import Inputs
from arenalake.schemas import ENVELOPE_FIELDS, KILL, PICKUP, RECORD_ID, MATCH_START
from arenalake.sources.bronze import store_bronze
from arenalake.sources.table import read_table
from arenalake.sources.topic import FolderTopic
from tests.building import (
    bronze,
    append_stream_file,
    envelope,
    make_dataframe,
    kill,
    record,
    format_event_time,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_reference_sql
from tests.stopping import stopped_at, unreadable


@pytest.fixture
def inputs(spark, data_dirs):
    return Inputs(spark, data_dirs["odd"])


@pytest.fixture
def lake(tmp_path):
    return LakeLayout(str(tmp_path))


def test_refreshes_recover_from_interruptions(spark, inputs, lake):
    args = (spark, inputs.bronze_folder(), lake.silver, inputs.snapshot_folder())
    with stopped_at(f"{lake.silver}/matches"):
        refresh_silver(*args)
    assert SilverTables(spark, lake.silver).metrics.read().count() == 0
    with pytest.raises(FileNotFoundError):
        refresh_gold(spark, lake.silver, lake.gold)
    refresh_silver(*args)
    with stopped_at(f"{lake.gold}/player_stats"):
        refresh_gold(spark, lake.silver, lake.gold)
    row_counts = refresh_gold(spark, lake.silver, lake.gold)

    reference_queries = {
        name: f"silver_{name}" for name in ("kills", "damages", "pickups", "matches")
    }
    for name, sql in {
        **reference_queries,
        "player_profile_scd": "player_profile_scd",
    }.items():
        assert_matches_sql(
            spark.read.parquet(f"{lake.silver}/{name}"), inputs.data_dir, sql
        )
    for name in ("player_stats", "match_summary", "item_category_stats"):
        assert_matches_sql(
            spark.read.parquet(f"{lake.gold}/{name}"), inputs.data_dir, name
        )
        assert row_counts[name] == len(run_reference_sql(inputs.data_dir, name))
    for report in ("weapon_stats", "incomplete_matches", "kills_with_tier_at_event"):
        assert_matches_sql(
            all_queries()[report](spark, lake.root), inputs.data_dir, report
        )


def test_pipeline_resumes_at_failed_stage(spark, inputs, lake):
    args = (spark, inputs.landing_folder(), inputs.snapshot_folder(), lake.root)
    with stopped_at(f"{lake.silver}/quality_metrics"):
        run_all_stages(*args)
    assert GoldTables(spark, lake.gold).players.state().version == 0
    assert run_all_stages(*args) == ["silver", "gold"]
    players = GoldTables(spark, lake.gold).players.read()
    assert_matches_sql(players, inputs.data_dir, "files_to_gold_run")


def test_merges_recover_from_interruptions_and_are_idempotent(spark, inputs, lake):
    refresh_silver(spark, inputs.bronze_folder(), lake.silver, inputs.snapshot_folder())
    refresh_gold(spark, lake.silver, lake.gold)
    silver = SilverTables(spark, lake.silver)
    gold = GoldTables(spark, lake.gold)

    def run_merges():
        merge.merge_backlog(spark, inputs.topic(), lake.silver)
        merge.merge_profiles(silver, inputs.table("profile_updates"))
        update_gold(spark, lake.silver, lake.gold)

    with stopped_at(silver.facts["kills"].path):
        run_merges()
    with pytest.raises(RuntimeError, match="different events"):
        refresh_gold(spark, lake.silver, lake.gold)
    for table in (silver.history, gold.players):
        with stopped_at(table.path):
            run_merges()
    run_merges()
    tables = [
        *silver.facts.values(),
        silver.matches,
        silver.history,
        *vars(gold).values(),
    ]
    files_before = [sorted(table.read().inputFiles()) for table in tables]
    run_merges()
    assert [sorted(table.read().inputFiles()) for table in tables] == files_before

    facts = run_reference_sql(inputs.data_dir, "silver_facts_merge")
    for name, table in silver.facts.items():
        expected = [(fact["event_id"],) for fact in facts if fact["fact_table"] == name]
        assert_same_rows(table.read().select("event_id"), expected)
    merged_tables = {
        "silver_matches_upsert": silver.matches,
        "profile_scd_merge": silver.history,
        "player_stats_upsert": gold.players,
    }
    for sql, table in merged_tables.items():
        assert_matches_sql(table.read_with_change_type(), inputs.data_dir, sql)
    refresh_gold(spark, lake.silver, f"{lake.root}/rebuilt")
    for name in ("match_summary", "item_category_stats"):
        rebuilt = read_table(spark, f"{lake.root}/rebuilt/{name}")
        assert_same_rows(read_table(spark, f"{lake.gold}/{name}"), rebuilt)


def test_gold_update_fully_recomputes_after_silver_rebuild(
    spark, data_dirs, inputs, lake
):
    for source in (Inputs(spark, data_dirs["sf0.001"]), inputs):
        refresh_silver(
            spark, source.bronze_folder(), lake.silver, source.snapshot_folder()
        )
        update_gold(spark, lake.silver, lake.gold)
    for name in ("player_stats", "match_summary", "item_category_stats"):
        assert_matches_sql(
            spark.read.parquet(f"{lake.gold}/{name}"), inputs.data_dir, name
        )


def test_gold_update_reads_only_new_facts_even_after_interruption(
    spark, lake, tmp_path
):
    (tmp_path / "none.json").write_text("[]")
    store_bronze(
        bronze(spark, [kill("e1", "A", "B"), envelope("e2", PICKUP, category="Ammo")]),
        lake.bronze,
    )
    refresh_silver(spark, lake.bronze, lake.silver, f"{tmp_path}/none.json")
    refresh_gold(spark, lake.silver, lake.gold)
    silver = SilverTables(spark, lake.silver)
    gold = GoldTables(spark, lake.gold)

    old_files = [
        file
        for table in silver.facts.values()
        for file in Path(table.path).rglob("*.parquet")
    ]
    late_events = [
        envelope("e3", MATCH_START),
        kill("e4", "A", None),
        envelope("e5", PICKUP, category="Ammo"),
    ]
    merge.insert_new_events(silver, bronze(spark, late_events))
    with unreadable(old_files):
        Matches(silver).catch_up()
        with stopped_at(gold.matches.path):
            update_gold(spark, lake.silver, lake.gold)
        update_gold(spark, lake.silver, lake.gold)

    assert_same_rows(gold.matches.read().select("match_id", "total_kills"), [("m1", 2)])
    assert_same_rows(
        gold.players.read().select("account_id", "kill_count"), [("A", 2), ("B", 0)]
    )
    assert_same_rows(gold.items.read(), [("Ammo", 2)])


def test_verify_lake_identifies_stale_layer(spark, inputs, lake):
    store_bronze(
        bronze(spark, [kill("e1", "A", "B"), kill("e1", "A", "B")]), lake.bronze
    )
    refresh_silver(spark, lake.bronze, lake.silver, inputs.snapshot_folder())
    refresh_gold(spark, lake.silver, lake.gold)
    verify_lake(spark, lake.root)

    new_events = bronze(spark, [kill("e2", "A", None)])
    new_events.write.mode("append").partitionBy("ingestion_date").parquet(lake.bronze)
    with pytest.raises(
        LakeMismatchError, match=": event_ids is 1, not 2; events is 1, not 2$"
    ):
        verify_lake(spark, lake.root)
    kills = SilverTables(spark, lake.silver).facts["kills"]
    kills.append(kills.read())
    with pytest.raises(
        LakeMismatchError, match=": event_ids is 1, not 2; kills is 2, not 1"
    ):
        verify_lake(spark, lake.root)
    refresh_silver(spark, lake.bronze, lake.silver)
    with pytest.raises(LakeMismatchError, match=": player_kills is 1, not 2$"):
        verify_lake(spark, lake.root)


def test_verify_lake_detects_missing_matches_wrong_totals_and_missing_versions(
    spark, inputs, lake
):
    store_bronze(inputs.bronze(), lake.bronze)
    refresh_silver(spark, lake.bronze, lake.silver, inputs.snapshot_folder())
    refresh_gold(spark, lake.silver, lake.gold)
    silver = SilverTables(spark, lake.silver)
    summary = GoldTables(spark, lake.gold).matches
    summary.replace(summary.read().withColumn("total_kills", F.lit(0).cast("bigint")))
    with pytest.raises(LakeMismatchError, match=r": match_kills is 0, not \d+$"):
        verify_lake(spark, lake.root)

    silver.matches.replace(silver.matches.read().limit(3))
    silver.history.replace(silver.history.read().filter("is_current"))
    refresh_gold(spark, lake.silver, lake.gold)
    with pytest.raises(
        LakeMismatchError, match=" matches is 3, not .*; profile_versions is"
    ):
        verify_lake(spark, lake.root)


def test_repeated_refreshes_store_each_event_once(spark, lake, tmp_path):
    (tmp_path / "none.json").write_text("[]")
    store_bronze(
        bronze(
            spark,
            [envelope("e1", MATCH_START), kill("e2", "A", "B"), envelope("e3", None)],
        ),
        lake.bronze,
    )
    file_counts = []
    for _ in range(3):
        refresh_silver(spark, lake.bronze, lake.silver, f"{tmp_path}/none.json")
        refresh_gold(spark, lake.silver, lake.gold)
        file_counts.append(
            sum(
                "quality_metrics" not in file.parts
                for file in tmp_path.rglob("*.parquet")
            )
        )
    assert len(set(file_counts)) == 1
    stored_rows = [
        row
        for file in Path(lake.silver).rglob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    ]
    assert sorted(row["event_id"] for row in stored_rows if "event_id" in row) == [
        "e1",
        "e2",
        "e3",
    ]
    assert pq.read_table(f"{lake.gold}/player_stats").num_rows == 2


def test_silver_includes_repaired_kill_when_quarantine_dir_is_set(
    spark, lake, tmp_path
):
    # The lowercase event type is a synthetic defect for this test.
    append_stream_file(
        Path(lake.topic),
        [
            record({**kill("e1", "A", "B"), "event_type": KILL.lower()}, 0),
            record(kill("e2", "B", "A"), 1),
        ],
    )
    topic = FolderTopic(spark, lake.topic)
    quarantine_path = f"{tmp_path}/screening"
    ingest_topic(spark, topic, lake.bronze, lake.bronze_progress)
    RecordValidator(spark, quarantine_path).catch_up(topic.stream())
    RepairedRecords(spark, quarantine_path).catch_up()
    for repairs_dir, expected in (
        (None, [("e2",)]),
        (quarantine_path, [("e1",), ("e2",)]),
    ):
        assert (
            refresh_silver(
                spark, lake.bronze, lake.silver, quarantine_dir=repairs_dir
            ).total_events
            == 2
        )
        assert_same_rows(
            spark.read.parquet(f"{lake.silver}/kills").select("event_id"), expected
        )


def test_rejects_history_with_multiple_current_versions(spark):
    history = make_dataframe(
        spark,
        [("A", True), ("B", True), ("B", True)],
        "account_id string, is_current boolean",
    )
    with pytest.raises(ValueError, match="B has 2"):
        merge.check_one_current_version(history)


def test_each_record_is_accepted_or_quarantined_exactly_once(spark, inputs, tmp_path):
    validator = RecordValidator(spark, str(tmp_path))
    records = inputs.topic().read()
    for _ in range(2):
        validator.catch_up(inputs.topic().stream())
    accepted = validator.passed.read()
    quarantined = validator.quarantined.read()
    assert accepted.count() + quarantined.count() == records.count()
    rejected = records.join(accepted, list(RECORD_ID), "left_anti")
    assert_same_rows(
        quarantined.select(records.columns), rejected.select(records.columns)
    )


def test_repair_fixes_only_unambiguous_defects_and_is_idempotent(spark, tmp_path):
    # The defects in these records are synthetic.
    valid_event = kill("e", "A", "B")
    defects = [
        {"event_type": f" {KILL.lower()}", "event_time": "1785585600250"},
        {"event_time": "2026-08-01 12:00:00Z"},
        {"match_id": None},
        {"event_time": "n/a"},
        {"event_id": None},
        {"event_type": KILL.lower(), "payload": "{"},
    ]
    records = [
        {**record({**valid_event, **defect}, n), "record_key": b"m1"}
        for n, defect in enumerate(defects)
    ]
    quarantine_path = str(tmp_path / "screening")
    repairs = RepairedRecords(spark, quarantine_path)
    for batch in (records[:2], records[2:], []):
        append_stream_file(tmp_path / "topic", batch)
        RecordValidator(spark, quarantine_path).catch_up(
            FolderTopic(spark, str(tmp_path / "topic")).stream()
        )
        repairs.catch_up()
    assert_same_rows(
        repairs.table.read().select(
            "event_type", "match_id", "event_time", "repaired_fields"
        ),
        [
            (KILL, "m1", format_event_time(0.25), "event_type,event_time"),
            (KILL, "m1", format_event_time(0), "event_time"),
            (KILL, "m1", format_event_time(0), "match_id"),
        ],
    )


def test_no_alert_is_recorded_twice(spark, inputs, tmp_path):
    history = inputs.table("quality_history")
    limits = inputs.table("quality_limits")
    run_inputs = (history.orderBy("run_timestamp").limit(10), history, history)
    added_counts = [
        alerts.record_alerts(metrics, limits, str(tmp_path)) for metrics in run_inputs
    ]
    assert added_counts[0] > 0 and added_counts[1] > 0 and added_counts[2] == 0
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/alerts"), inputs.data_dir, "quality_breaches"
    )
    invalid_rules = read_table(spark, f"{tmp_path}/uncheckable_rules").select(
        "rule_name"
    )
    assert_same_rows(invalid_rules, [("unset",), ("unknown",), ("nameless",)])


def test_export_overwrites_previous_export(spark, inputs, tmp_path):
    export = Export(spark, str(tmp_path))
    snapshots = inputs.table("profile_snapshots")
    for _ in range(3):
        export.replace(inputs.bronze(), snapshots)
    assert spark.read.json(export.events.path).count() == inputs.bronze().count()
    assert not list((tmp_path / "_tables").rglob("part-*"))
    assert_same_rows(read_table(spark, f"{tmp_path}/snapshots"), snapshots)


def test_export_can_be_published_and_replay_preserves_deduplicated_events(
    spark, inputs, tmp_path
):
    events = inputs.bronze()
    Export(spark, f"{tmp_path}/export").replace(
        events, inputs.table("profile_snapshots")
    )
    published, replayed = (
        FolderTopic(spark, f"{tmp_path}/{name}") for name in ("published", "replayed")
    )
    publish_files(spark, f"{tmp_path}/export/events", published, f"{tmp_path}/report")
    assert_same_rows(
        decode_records(published.read()).select(*ENVELOPE_FIELDS),
        events.select(*ENVELOPE_FIELDS),
    )

    replay_export(spark, f"{tmp_path}/export", replayed)
    restored = deduplicate(decode_records(replayed.read()))
    assert events.select(*ENVELOPE_FIELDS).distinct().count() > restored.count()
    assert_same_rows(
        restored.select(*ENVELOPE_FIELDS), deduplicate(events).select(*ENVELOPE_FIELDS)
    )
