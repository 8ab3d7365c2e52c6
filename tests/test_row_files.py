"""Tests for reading row files in each supported format. The corrupt files are synthetic."""

import json

import pytest

from arenalake import schemas
from arenalake.jobs.export import Export
from arenalake.sources.day_files import LandingFolder, file_envelopes, land_files
from arenalake.sources.row_files import read_snapshots
from tests.building import bronze, append_stream_file, make_dataframe, kill
from tests.comparing import assert_same_rows

SNAPSHOTS = [
    {
        "account_id": "A",
        "nickname": "안\n",
        "season": "S1",
        "tier": "Gold",
        "snapshot_date": "2026-01-15",
    },
    {
        "account_id": "B",
        "nickname": "",
        "season": None,
        "tier": None,
        "snapshot_date": "2026-01-15",
    },
]
JSON_ARRAY = json.dumps(SNAPSHOTS, indent=2)
JSON_LINES = "\n".join(map(json.dumps, SNAPSHOTS))


def test_all_formats_return_same_snapshots(spark, tmp_path):
    (tmp_path / "all.json").write_text(JSON_ARRAY)
    (tmp_path / "all.jsonl").write_text(JSON_LINES)
    append_stream_file(tmp_path / "all.parquet", SNAPSHOTS, schemas.SNAPSHOT_SCHEMA)
    Export(spark, f"{tmp_path}/export").replace(
        bronze(spark, []), make_dataframe(spark, SNAPSHOTS, schemas.SNAPSHOT_SCHEMA)
    )
    for name in ("all.json", "*.json", "all.jsonl", "all.parquet/", "export/snapshots"):
        assert_same_rows(read_snapshots(spark, f"{tmp_path}/{name}"), SNAPSHOTS)


@pytest.mark.parametrize(
    "text",
    [JSON_ARRAY[:-3], JSON_ARRAY + JSON_ARRAY, JSON_LINES],
    ids=["cut", "two arrays", "lines"],
)
def test_malformed_json_array_raises_instead_of_dropping_rows(spark, tmp_path, text):
    (tmp_path / "season.json").write_text(text)
    with pytest.raises(Exception, match=r"not one complete JSON array.*season\.json"):
        read_snapshots(spark, str(tmp_path)).collect()


def test_daily_files_support_json_lines(spark, tmp_path):
    events = [kill("e1", "A\u2028", "B"), kill("e2", "B", "A")]
    jsonl_bytes = "".join(
        f"{json.dumps(event, ensure_ascii=False)}\r\n\n" for event in events
    ).encode()
    files = {
        "whole.jsonl": jsonl_bytes,
        "cut.jsonl": jsonl_bytes[:-9],
        "bytes.jsonl": b'{"a": "\xff"}',
        "x.json": jsonl_bytes,
    }
    for name, body in files.items():
        (tmp_path / name).write_bytes(body)
    assert_same_rows(
        file_envelopes(LandingFolder(spark, str(tmp_path)).parsed()),
        [
            ("whole.jsonl", position, *event.values())
            for position, event in enumerate(events, start=1)
        ],
    )


def test_land_files_preserves_names_that_are_long_when_escaped(spark, tmp_path):
    names = [
        f"{'서울' * 40}/2026-08-01.json",
        "x" * 140,
        "x" * 141,
        "landed1=.d/a.json",
        "",
    ]
    landing_dir = str(tmp_path / "landing")
    land_files(
        make_dataframe(
            spark, [(name, "[]") for name in names], "file_name string, body string"
        ),
        landing_dir,
    )
    assert_same_rows(
        LandingFolder(spark, landing_dir).parsed(), [(name, []) for name in names]
    )
