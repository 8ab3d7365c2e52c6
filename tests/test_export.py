"""Tests that export and replay preserve day partitions and delivery order with minimal shuffles and writes."""

import gzip
import json
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from arenalake import schemas
from arenalake.jobs.export import Export, replay_export, with_export_day
from arenalake.layers.envelopes import decode_records
from arenalake.operators import joins, running
from arenalake.schemas import DELIVERY_ORDER, PICKUP, MATCH_START
from arenalake.sources.topic import FolderTopic
from tests.building import NOON, make_dataframe
from tests.comparing import assert_same_rows, collect_dicts

DAY_1, DAY_2 = date(2026, 7, 1), date(2026, 7, 2)


def export_deliveries(spark, export_dir, **options):
    """Export 600 events with sequential IDs in delivery order. Half of them share one timestamp."""
    match_ids = [None, "hot", "m1", "hot", "m2"]
    event_time = "2026-07-01T12:00:00"
    rows = [
        (
            str(n),
            MATCH_START,
            match_ids[n % 5],
            event_time,
            "{}",
            n // 100,
            n % 100,
            NOON + timedelta(max(n, 300)),
            DAY_1,
        )
        for n in reversed(range(600))
    ]
    bronze_df = make_dataframe(spark, rows, schemas.BRONZE_SCHEMA)
    snapshots_df = make_dataframe(spark, [], schemas.SNAPSHOT_SCHEMA)
    Export(spark, export_dir).replace(bronze_df, snapshots_df, **options)


def test_export_and_replay_each_shuffle_and_write_envelopes_once(
    spark, tmp_path, monkeypatch, capsys
):
    session, written_dfs = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_init = DataFrameWriter.__init__

    def spy_writer_init(writer, df):
        # Other tests may have background queries running in separate sessions.
        if df.sparkSession is session:
            written_dfs.append(df)
            df.explain("formatted")
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_writer_init)
    export_deliveries(session, f"{tmp_path}/export")
    replay_export(
        session, f"{tmp_path}/export", FolderTopic(session, f"{tmp_path}/topic")
    )
    shuffles = re.findall(
        r"\) Exchange\nInput .*(?:payload|record_value)#", capsys.readouterr().out
    )
    envelope_writes = [
        df for df in written_dfs if {"payload", "record_value"} & set(df.columns)
    ]
    assert (len(shuffles), len(envelope_writes)) == (2, 2)


@pytest.mark.parametrize("broadcast_keys", [0, joins.MAX_BROADCAST_KEYS])
def test_gzipped_export_is_replayed_in_delivery_order(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    export_deliveries(spark, f"{tmp_path}/export", compression="gzip")
    files = (tmp_path / "export" / "events").glob("export_day=*/part-*")
    events = [
        json.loads(line)
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert sorted(int(event["event_id"]) for event in events) == list(range(600))

    topic = FolderTopic(spark, f"{tmp_path}/topic", 3)
    replay_export(spark, f"{tmp_path}/export", topic)
    replayed_rows = collect_dicts(decode_records(topic.read()).orderBy(*DELIVERY_ORDER))
    next_offsets = Counter()
    assert [int(row["event_id"]) for row in replayed_rows] == list(range(600))
    for row in replayed_rows:
        assert row["kafka_offset"] == next_offsets[row["kafka_partition"]]
        next_offsets[row["kafka_partition"]] += 1


@pytest.mark.parametrize("broadcast_keys", [0, joins.MAX_BROADCAST_KEYS])
def test_export_day_uses_first_match_start_regardless_of_event_time(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    # The unparseable timestamps are synthetic test data.
    events = [
        (MATCH_START, "night", "2026-07-01T23:59:00", DAY_1),
        (MATCH_START, "night", "2026-07-02T00:01:00", DAY_1),
        (PICKUP, "night", "2026-06-30T10:00:00", DAY_1),
        (PICKUP, "night", "0001-01-01T00:00:00", DAY_1),
        (PICKUP, "night", "soon", DAY_1),
        (PICKUP, "night", None, DAY_1),
        (MATCH_START, "noon", "2026-07-02T12:00:00", DAY_2),
        (None, "noon", "2026-07-02 at noon", DAY_2),
        (MATCH_START, "unreadable", "2026-07-02 at noon", None),
        (PICKUP, "startless", "2026-07-02T12:00:00", None),
        (PICKUP, "startless", None, None),
        (MATCH_START, None, "2026-07-02T12:00:00", None),
    ]
    rows = [
        (str(n), *event[:3], "{}", 0, n, NOON, DAY_2) for n, event in enumerate(events)
    ]
    result_df = with_export_day(make_dataframe(spark, rows * 2, schemas.BRONZE_SCHEMA))
    assert_same_rows(
        result_df.select("event_type", "match_id", "event_time", "export_day"),
        events * 2,
    )


@pytest.mark.parametrize("count", [0, 5, 5000])
def test_range_blocks_stay_ordered_and_small_when_leading_sort_field_ties(spark, count):
    sort_keys = [
        None,
        (None, None),
        (None, 3),
        (1, None),
        *((1, n) for n in range(count)),
    ][:count]
    df = make_dataframe(
        spark,
        list(enumerate(sort_keys))[::-1],
        "n int, place struct<micros: bigint, offset: bigint>",
    )
    blocks = [
        row["block"]
        for row in collect_dicts(running.assign_range_blocks(df, "place").orderBy("n"))
    ]
    assert len(blocks) == count and blocks == sorted(blocks)
    assert all(size < 500 for size in Counter(blocks).values())
