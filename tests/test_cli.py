"""Tests that each pipeline stage can run independently from the CLI."""

import json
import re
import shlex
from datetime import date

import pytest

from arenalake import cli
from arenalake.layers.envelopes import decode_records
from arenalake.schemas import ENVELOPE_FIELDS, MATCH_START
from arenalake.sources.inputs import input_path
from arenalake.sources.table import read_table
from arenalake.sources.topic import FolderTopic
from tests.building import append_stream_file, envelope, kill, record, snapshot
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands @ to the test's temporary directory."""
    monkeypatch.setattr(cli, "start_session", lambda name, settings: spark)
    return lambda command_line: cli.main(
        shlex.split(command_line.replace("@", f"{tmp_path}/"))
    )


def test_stages_run_individually(spark, run, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    events = [envelope("e1", MATCH_START), kill("e2", "A", "B", weapon="bow")]
    (tmp_path / "landing" / "2026-08-01.json").write_text(json.dumps(events, indent=2))
    (tmp_path / "profiles.json").write_text(
        json.dumps([snapshot("A", "ann", "Gold", "2026-01-15")])
    )
    rule = {"rule_name": "loss", "metric": "loss_ratio", "max_value": 0.1}
    (tmp_path / "limits.json").write_text(json.dumps([rule]))

    run("publish --landing-dir @landing --topic @topic --report-dir @report")
    run(
        "ingest --topic @topic --bronze-dir @bronze --progress-dir @p --processing-date 2026-09-01"
    )
    run(
        "silver --bronze-dir @bronze --silver-dir @silver --snapshots-path @profiles.json"
    )
    run("gold --silver-dir @silver --gold-dir @gold")
    run(
        "check-quality --silver-dir @silver --limits-path @limits.json --alerts-dir @quality"
    )
    run("follow-bronze --bronze-dir @bronze --out-dir @live")
    run("query --name player_weapon_ranking --data-dir @ --out-dir @ranking")
    run("update-ratings --silver-dir @silver --gold-dir @gold")
    run("verify --lake-dir @")
    run(
        "sql --lake-dir @ --statement 'select weapon from kills join bronze using (event_id)' --out-dir @sql"
    )
    run("show --table-dir @gold/player_stats")

    expected = [
        ("A", 1, 0, 1.0, "bow", "ann", "Gold"),
        ("B", 0, 1, 0.0, None, None, None),
    ]
    assert_same_rows(read_table(spark, f"{tmp_path}/gold/player_stats"), expected)
    assert_same_rows(
        read_table(spark, f"{tmp_path}/ranking"), [("A", "bow", 1, 1.0, 1)]
    )
    ratings_df = read_table(spark, f"{tmp_path}/gold/elo_ratings")
    assert_same_rows(ratings_df.select("rating"), [(1516.0,), (1484.0,)])
    assert read_table(spark, f"{tmp_path}/quality/alerts").count() == 1
    assert read_table(spark, f"{tmp_path}/live/kills").count() == 1
    assert_same_rows(spark.read.parquet(f"{tmp_path}/sql"), [("bow",)])
    assert (tmp_path / "bronze" / "ingestion_date=2026-09-01").is_dir()
    assert "favorite_weapon" in capsys.readouterr().out


def test_run_all_raises_alerts_and_late_events_update_activity_table(
    spark, run, tmp_path
):
    (tmp_path / "landing").mkdir()
    events = [envelope("e1", MATCH_START), kill("e2", "A", "B")]
    (tmp_path / "landing" / "2026-08-01.json").write_text(json.dumps(events))
    (tmp_path / "none.json").write_text("[]")
    rule = {"rule_name": "loss", "metric": "loss_ratio", "max_value": 0.1}
    (tmp_path / "limits.json").write_text(json.dumps([rule]))

    run(
        "run-all --landing-dir @landing --snapshots-path @none.json --limits-path @limits.json --lake-dir @"
    )
    alerts_df = read_table(spark, f"{tmp_path}/quality/alerts")
    assert_same_rows(alerts_df.select("rule_name", "observed_value"), [("loss", 1.0)])

    run("update-activity --silver-dir @silver --gold-dir @gold")
    late_events = [
        kill("e3", "A", "C"),
        kill("e4", "A", None, at=24 * 3600),
        kill("e2", "X", "Y"),
    ]
    append_stream_file(
        tmp_path / "backlog",
        [record(event, offset) for offset, event in enumerate(late_events)],
    )
    run("merge-backlog --topic @backlog --silver-dir @silver")
    for _ in range(2):
        run("update-activity --silver-dir @silver --gold-dir @gold")

    assert read_table(spark, f"{tmp_path}/gold/player_sketches").count() == 3
    assert_same_rows(
        read_table(spark, f"{tmp_path}/gold/active_players"),
        [
            ("day", date(2026, 8, 1), 1, 3),
            ("day", date(2026, 8, 2), 1, 1),
            ("week", date(2026, 7, 27), 2, 3),
            ("all", None, 2, 3),
        ],
    )


def test_encoded_actions_are_published_unchanged(
    spark, run, results, data_dirs, tmp_path
):
    actions_path, lists_path = (
        input_path(data_dirs["odd"], name) for name in ("match_actions", "item_lists")
    )
    for faults in ("--faults duplicates lost-ends", ""):
        run(
            f"encode --actions-path {actions_path} --item-lists-path {lists_path} --landing-dir @landing {faults}"
        )
    file_names = [file.name for file in (tmp_path / "landing").iterdir()]
    assert all(
        re.fullmatch(r"(\d{4}-\d\d-\d\d|undated)-\d{8}\.json", name)
        for name in file_names
    )
    run("publish --landing-dir @landing --topic @topic --report-dir @report")
    assert_same_rows(
        decode_records(FolderTopic(spark, f"{tmp_path}/topic").read()).select(
            *ENVELOPE_FIELDS
        ),
        results.table("envelope_encode", "odd").select(ENVELOPE_FIELDS).to_pylist(),
    )


@pytest.mark.parametrize(
    "command_line",
    [
        "gold --silver-dir @typo --gold-dir @out",
        "update-ratings --silver-dir @typo --gold-dir @out",
        "update-activity --silver-dir @typo --gold-dir @out",
        "merge-backlog --topic @ --silver-dir @out",
        "merge-snapshots --snapshots-path @none.json --silver-dir @out",
        "check-quality --silver-dir @typo --limits-path @none.json --alerts-dir @out",
        "follow-tiers --topic @ --silver-dir @typo --out-dir @out",
        "repair --quarantine-dir @out",
        "sql --lake-dir @typo --statement 'select 1' --out-dir @out",
    ],
)
def test_missing_source_raises_without_writing_output(run, tmp_path, command_line):
    (tmp_path / "none.json").write_text("[]")
    with pytest.raises(FileNotFoundError):
        run(command_line)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "arguments", ["gold --silver-dir x", "query --name nothing --data-dir x"]
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
