"""Tests for publishing daily files to the topic and ingesting it into Bronze. The truncated file is synthetic."""

import json
from collections import Counter, defaultdict
from datetime import date

import pytest

from arenalake import schemas
from arenalake.jobs import compaction
from arenalake.jobs.ingest import ingest_topic
from arenalake.jobs.publish import PublishReport, publish_files
from arenalake.layers.envelopes import decode_records
from arenalake.schemas import DELIVERY_ORDER, ENVELOPE_FIELDS, PICKUP
from arenalake.sources import topic as topics
from arenalake.sources.bronze import read_bronze, store_bronze, stream_bronze
from arenalake.sources.inputs import read_input
from arenalake.sources.table import read_table
from arenalake.streaming.facts import LiveFacts
from arenalake.streaming.runner import ProgressMismatchError
from tests.building import NOON, append_stream_file, envelope, make_dataframe, record
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    read_input_rows,
)
from tests.stopping import stopped_at, unreadable

DAY_1, DAY_2 = date(2026, 9, 1), date(2026, 9, 2)
MESSAGES_SCHEMA = (
    "record_key binary, record_value binary, file_name string, position int"
)


@pytest.mark.parametrize("query", ["publish_event_files"])
@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_publish_preserves_content_order_and_key_partitioning(
    results, data_dirs, query, data
):
    sent_counts, expected = Counter(), []
    envelopes = run_reference_sql(data_dirs[data], "file_envelopes")
    for row in sorted(envelopes, key=lambda row: (row["file_name"], row["position"])):
        sent_counts[row["match_id"]] += 1
        expected.append(
            (
                row["match_id"],
                sent_counts[row["match_id"]],
                *map(row.get, ENVELOPE_FIELDS),
            )
        )
    rows = results.rows(query, data)
    partitions_by_key = defaultdict(set)
    for row in rows:
        partitions_by_key[row["record_key"]].add(row.pop("topic_partition"))
    assert_same_rows(rows, expected)
    assert all(
        len(partitions) == 1
        for key, partitions in partitions_by_key.items()
        if key is not None
    )


def test_publishing_twice_continues_offsets_and_delivery_order(spark, tmp_path):
    events = [
        envelope(f"e{n}", PICKUP, [None, "m1", "m2", "경기"][n % 4]) for n in range(12)
    ]
    files = {
        "eu/1 a+b%.json": json.dumps(events[:5], indent=2),
        "eu/2.json": json.dumps(events)[:-5],
        "eu/3.json": "",
        "eu/_4.json": json.dumps(events),
        "_asia/east/1.json": json.dumps(events),
        "notes.txt": "not a day file",
        "us.json": json.dumps(events[5:], ensure_ascii=False),
    }
    landing_dir = tmp_path / "landing zone"
    for name, body in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(body, encoding="utf-8")
    topic = topics.FolderTopic(spark, str(tmp_path / "topic"), 3)
    report_dir = str(tmp_path / "report")
    assert publish_files(spark, str(landing_dir), topic, report_dir) == PublishReport(
        2, 4, 12
    )
    with unreadable((tmp_path / "topic").glob("*.parquet")):
        assert publish_files(
            spark, str(landing_dir), topic, report_dir
        ) == PublishReport(2, 4, 12)
    assert_same_rows(
        read_table(spark, report_dir).select("file_name", "is_valid", "envelope_count"),
        [
            ("eu/1 a+b%.json", True, 5),
            ("eu/2.json", False, 0),
            ("eu/3.json", False, 0),
            ("eu/_4.json", False, 0),
            ("_asia/east/1.json", False, 0),
            ("us.json", True, 7),
        ],
    )
    delivered = collect_dicts(decode_records(topic.read()).orderBy(*DELIVERY_ORDER))
    assert [
        {name: row[name] for name in ENVELOPE_FIELDS} for row in delivered
    ] == events * 2
    for partition in range(3):
        offsets = [
            row["kafka_offset"]
            for row in delivered
            if row["kafka_partition"] == partition
        ]
        assert offsets == list(range(len(offsets)))


def test_offsets_follow_send_order_when_assigned_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = [b"hot", b"m1", b"hot", None, b"m2", b"hot", b"m3"]
    messages = [
        (keys[n % 7], b"%d" % n, f"{n // 5:02d}.json", n % 5 + 1) for n in range(200)
    ]
    topic = topics.FolderTopic(session, str(tmp_path), 3)
    topic.send(make_dataframe(session, reversed(messages), MESSAGES_SCHEMA))
    delivered = collect_dicts(topic.read().orderBy(*DELIVERY_ORDER))
    next_offsets = Counter()
    assert [int(row["record_value"]) for row in delivered] == list(range(200))
    for row in delivered:
        assert row["kafka_offset"] == next_offsets[row["kafka_partition"]]
        next_offsets[row["kafka_partition"]] += 1


def test_kafka_address_parsing_and_column_mapping(spark):
    topic = topics.open_topic(spark, "kafka://one:9092,two:9092/match-events")
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "match-events",
        "startingOffsets": "earliest",
    }
    with pytest.raises(ValueError):
        topics.open_topic(spark, "kafka://one:9092")
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    received_df = topics.from_kafka_columns(
        make_dataframe(spark, [(b"k", b"v", "t", 1, 2, NOON)], kafka_schema)
    )
    assert received_df.dtypes == make_dataframe(spark, [], schemas.RECORD_SCHEMA).dtypes
    assert_same_rows(received_df, [(b"k", b"v", 1, 2, NOON)])
    messages_df = make_dataframe(
        spark,
        [(b"m", b"3", "b", 1), (b"m", b"2", "a", 10), (b"m", b"1", "a", 9)],
        MESSAGES_SCHEMA,
    )
    outgoing_df = topics.to_kafka_columns(messages_df.repartition(3))
    assert collect_dicts(outgoing_df) == [
        {"key": b"m", "value": value} for value in (b"1", b"2", b"3")
    ]


def test_hot_key_is_split_into_ordered_bounded_kafka_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    messages_df = make_dataframe(
        session,
        [(b"hot", b"%d" % n, f"{n // 150}.json", n) for n in reversed(range(400))],
        MESSAGES_SCHEMA,
    )
    batches = [
        collect_dicts(topics.to_kafka_columns(batch_df))
        for batch_df in topics.split_into_batches(messages_df, records_per_wave=80)
    ]
    assert [int(row["value"]) for batch in batches for row in batch] == list(range(400))
    assert max(map(len, batches)) < 200


def test_missing_kafka_connector_fails_fast_with_package_name(spark):
    address = "kafka://one:9092/match-events"
    assert topics.get_session_config(address) == {
        "spark.jars.packages": topics.KAFKA_CONNECTOR
    }
    with pytest.raises(
        RuntimeError, match="--packages org.apache.spark:spark-sql-kafka"
    ):
        topics.open_topic(spark, address).check_usable()


def test_folder_topic_continues_offsets_after_external_writes(spark, tmp_path):
    append_stream_file(tmp_path / "topic", [record(envelope("e", PICKUP), 41)])
    topic = topics.FolderTopic(spark, f"{tmp_path}/topic", partitions=1)
    topic.send(make_dataframe(spark, [(b"m1", b"{}", "a.json", 1)], MESSAGES_SCHEMA))
    assert_same_rows(topic.read().select("kafka_offset"), [(41,), (42,)])


@pytest.fixture
def ingest(spark, tmp_path):
    """Return a helper that publishes records at the given offsets and ingests them into `tmp_path / bronze`."""

    def publish_and_ingest(
        ingestion_date, *offsets, progress="progress", bronze="bronze"
    ):
        append_stream_file(
            tmp_path / "topic", [record(envelope(f"e{n}", PICKUP), n) for n in offsets]
        )
        topic = topics.FolderTopic(spark, str(tmp_path / "topic"))
        ingest_topic(
            spark,
            topic,
            str(tmp_path / bronze),
            str(tmp_path / progress),
            ingestion_date,
        )
        return read_bronze(spark, str(tmp_path / bronze)).select(
            "kafka_offset", "ingestion_date"
        )

    return publish_and_ingest


def test_ingestion_preserves_old_partitions_and_hides_uncommitted_files(
    spark, ingest, tmp_path
):
    ingest(DAY_1, 0, 1)
    first_partition_dir = tmp_path / "bronze" / f"ingestion_date={DAY_1}"
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in first_partition_dir.iterdir()
    }
    with stopped_at(f"{tmp_path}/bronze"):
        ingest(DAY_2, 2)
    assert spark.read.parquet(f"{tmp_path}/bronze").count() == 2
    with stopped_at(f"{tmp_path}/bronze", after_commit=True):
        ingest(DAY_2)
    assert_same_rows(ingest(DAY_2), [(0, DAY_1), (1, DAY_1), (2, DAY_2)])
    assert {
        file: file.stat().st_mtime_ns for file in first_partition_dir.iterdir()
    } == original_mtimes


@pytest.mark.parametrize("swapped", ["progress", "bronze"])
def test_ingestion_rejects_mismatched_checkpoint_and_table(ingest, swapped):
    ingest(DAY_1, 0)
    with pytest.raises(ProgressMismatchError):
        ingest(DAY_2, 1, **{swapped: "fresh"})


def test_ingestion_and_downstream_consumers_resume_after_compaction(
    spark, ingest, tmp_path
):
    bronze_dir = str(tmp_path / "bronze")
    live_facts = LiveFacts(spark, str(tmp_path / "live"))
    ingest(DAY_1, 0)
    live_facts.catch_up(stream_bronze(spark, bronze_dir))
    ingest(DAY_1, 1)
    assert compaction.compact_bronze(spark, bronze_dir, through=DAY_1) == 1
    ingest(DAY_2, 2)
    ingest(DAY_2, 3)
    with unreadable((tmp_path / "bronze").glob(f"*={DAY_1}/*.parquet")):
        assert [
            compaction.compact_bronze(spark, bronze_dir, through=DAY_2)
            for _ in range(2)
        ] == [1, 0]
    assert len(list(tmp_path.glob("**/bronze/**/*.parquet"))) == 2
    expected = [(0, DAY_1), (1, DAY_1), (2, DAY_2), (3, DAY_2)]
    assert_same_rows(
        spark.read.parquet(bronze_dir).select("kafka_offset", "ingestion_date"),
        expected,
    )
    live_facts.catch_up(stream_bronze(spark, bronze_dir))
    assert_same_rows(
        live_facts.read("pickups").select("event_id"), [(f"e{n}",) for n in range(4)]
    )


def test_compaction_is_not_committed_on_row_loss(
    spark, data_dirs, tmp_path, monkeypatch
):
    bronze_df = read_input(spark, data_dirs["odd"], "bronze_events")
    bronze_dir = str(tmp_path / "bronze")
    store_bronze(bronze_df.repartition(12), bronze_dir)
    with monkeypatch.context() as patch:
        patch.setattr(compaction, "_arranged_in_files", lambda df, *_: df.offset(1))
        with pytest.raises(RuntimeError, match="differ"):
            compaction.compact_bronze(spark, bronze_dir, through=date.max)
    assert_same_rows(read_bronze(spark, bronze_dir), bronze_df)
    compacted_days = compaction.compact_bronze(
        spark, bronze_dir, through=date.max, target_file_bytes=30_000
    )
    assert_same_rows(read_bronze(spark, bronze_dir), bronze_df)
    assert (
        compacted_days
        < len(spark.read.parquet(bronze_dir).inputFiles())
        < 6 * compacted_days
    )


@pytest.mark.parametrize("query", ["bronze_compaction"])
@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_compaction_writes_one_file_per_small_partition(
    results, data_dirs, query, data
):
    rows_by_date = defaultdict(list)
    for row in read_input_rows(data_dirs[data], "bronze_events"):
        rows_by_date[row["ingestion_date"]].append(row)
    actual = results.rows(query, data)
    for row in actual:
        kafka_partitions = {
            input_row["kafka_partition"]
            for input_row in rows_by_date[row["ingestion_date"]]
        }
        assert (
            row.pop("files_before") >= len(kafka_partitions)
            and row.pop("files_after") == 1
        )
    expected = [
        (
            day,
            len(rows),
            len({row["event_id"] for row in rows} - {None}),
            sum(len((row["payload"] or "").encode()) for row in rows),
            min(row["kafka_timestamp"] for row in rows),
            max(row["kafka_timestamp"] for row in rows),
        )
        for day, rows in rows_by_date.items()
    ]
    assert_same_rows(actual, expected)
