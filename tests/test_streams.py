"""Tests that streaming tables produce the same results regardless of batch boundaries and restarts."""

import random
from datetime import datetime, timedelta
from functools import partial

import pytest

from arenalake import schemas
from arenalake.plans.inputs import Inputs
from arenalake.schemas import MATCH_END, PICKUP, MATCH_START
from arenalake.sources.topic import FolderTopic, stream_parquet
from arenalake.streaming.dedup import LiveEvents
from arenalake.streaming.facts import LiveFacts
from arenalake.streaming.kill_counts import LiveKillsByTier, LiveWeaponTrends
from arenalake.streaming.kill_damage import LiveKillDamagePairs
from arenalake.streaming.lifecycle import LiveMatchStatus
from arenalake.streaming.player_totals import LivePlayerTotals
from arenalake.streaming.quality import LiveQualityAlerts
from arenalake.streaming.runner import ProgressMismatchError
from arenalake.streaming.sessions import LivePlayerSessions
from tests.building import (
    NOON,
    append_stream_file,
    envelope,
    make_dataframe,
    hit,
    kill,
    record,
    format_event_time,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import stopped_at, unreadable


def at(seconds):
    return datetime.fromisoformat(format_event_time(seconds))


def run_batches_with_interruption(
    catch_up, rows, source_dir, schema, interrupted_table
):
    """Process rows in three random batches, interrupting the second after a commit to `interrupted_table`."""
    shuffled = random.Random(1).sample(rows, len(rows))
    for batch_index in range(3):
        append_stream_file(source_dir, shuffled[batch_index::3], schema)
        if batch_index == 1:
            with stopped_at(
                f"{source_dir.parent}/live/{interrupted_table}", after_commit=True
            ):
                catch_up()
        else:
            catch_up()


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that publishes records to a topic and runs a streaming job until it catches up."""

    def send_and_catch_up(job, *records):
        append_stream_file(tmp_path / "topic", records)
        job.catch_up(FolderTopic(spark, str(tmp_path / "topic")).stream())

    return send_and_catch_up


@pytest.mark.parametrize(
    "definition, live_table, stop",
    [
        ("stream_event_dedup", LiveEvents, "events"),
        ("stream_weapon_trends", LiveWeaponTrends, "windows"),
        ("stream_kills_by_tier", LiveKillsByTier, "pairs"),
        ("stream_match_lifecycle", LiveMatchStatus, "matches"),
        ("stream_player_sessions", LivePlayerSessions, "activity"),
        ("stream_player_sessions", LivePlayerSessions, "sessions"),
        ("stream_kill_damage_join", LiveKillDamagePairs, "blows"),
        ("stream_player_totals", LivePlayerTotals, "totals"),
        ("stream_quality_alerts", LiveQualityAlerts, "hours"),
    ],
)
def test_results_are_unaffected_by_batching_and_restarts(
    spark, odd_rows, data_dirs, tmp_path, definition, live_table, stop
):
    if live_table is LiveKillsByTier:
        profiles_df = Inputs(spark, data_dirs["odd"]).current_profiles()
        live_table = partial(live_table, current_profiles=profiles_df)
    topic_dir = tmp_path / "topic"
    create_job = partial(live_table, spark, str(tmp_path / "live"))

    def catch_up():
        create_job().catch_up(FolderTopic(spark, str(topic_dir)).stream())

    run_batches_with_interruption(
        catch_up, odd_rows["topic_records"], topic_dir, schemas.RECORD_SCHEMA, stop
    )
    assert_matches_sql(create_job().read(), data_dirs["odd"], definition)


def test_streaming_facts_match_batch_rebuild(spark, odd_rows, data_dirs, tmp_path):
    job = LiveFacts(spark, str(tmp_path / "live"))
    bronze_dir = tmp_path / "bronze"

    def catch_up():
        job.catch_up(stream_parquet(spark, str(bronze_dir), schemas.BRONZE_SCHEMA))

    run_batches_with_interruption(
        catch_up,
        odd_rows["bronze_events"],
        bronze_dir,
        schemas.BRONZE_SCHEMA,
        "damages",
    )
    for name in job.tables:
        assert_matches_sql(job.read(name), data_dirs["odd"], f"silver_{name}")
        assert (
            "Exchange"
            not in job.read(name)._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize(
    "live_table",
    [
        LiveEvents,
        LiveWeaponTrends,
        LiveMatchStatus,
        LivePlayerSessions,
        LiveKillDamagePairs,
        LivePlayerTotals,
        LiveQualityAlerts,
    ],
)
def test_small_batch_does_not_read_old_partitions(spark, tmp_path, send, live_table):
    def make_match_records(day):
        event_kwargs = {"match_id": f"m{day}", "at": day * 86_400}
        events = [
            envelope(f"s{day}", MATCH_START, **event_kwargs),
            hit(f"h{day}", "A", "B", **event_kwargs),
        ]
        events += [
            kill(f"k{day}", "A", "B", **event_kwargs),
            envelope(f"e{day}", MATCH_END, **event_kwargs),
        ]
        return [
            record(event, 4 * day + n, event_kwargs["at"] + 9)
            for n, event in enumerate(events)
        ]

    job = live_table(spark, str(tmp_path / "live"))
    send(job, *[row for day in (0, 1, 2, 3, 20) for row in make_match_records(day)])
    initial_count = job.read().count()
    cutoff_micros = (NOON + timedelta(days=10)).timestamp() * 1e6
    old_daily_files = tmp_path.glob("live/*/*=2026-08-0?/*.parquet")
    hourly_files = tmp_path.glob("live/*/hour_start=*/*.parquet")
    superseding_records = [
        {**row, "kafka_partition": -1} for row in make_match_records(20)
    ]
    with unreadable(
        [
            *old_daily_files,
            *(
                file
                for file in hourly_files
                if int(file.parent.name.split("=")[1]) < cutoff_micros
            ),
        ]
    ):
        send(job, *superseding_records, *make_match_records(21))
    assert job.read().count() == (
        initial_count if live_table is LivePlayerTotals else initial_count * 6 // 5
    )


def test_match_status_transitions_from_running_to_lost_to_complete(
    spark, tmp_path, send
):
    job = LiveMatchStatus(spark, str(tmp_path / "live"))
    send(
        job,
        record(envelope("s", MATCH_START), 0),
        record(envelope("p", PICKUP, "m2"), 1, seconds=3600),
    )
    assert_same_rows(job.read(), [("m1", at(0), None, "running")])
    send(job, record(envelope("q", PICKUP, "m2"), 2, seconds=3601))
    assert_same_rows(job.read(), [("m1", at(0), None, "lost")])
    send(job, record(envelope("e", MATCH_END, at=900), 3, seconds=900_000))
    assert_same_rows(job.read(), [("m1", at(0), at(900), "complete")])


def test_late_event_merges_sessions_across_midnight(spark, tmp_path, send):
    job = LivePlayerSessions(spark, str(tmp_path / "live"))
    midnight = 12 * 3600
    first_kill = kill("e1", "A", None, at=midnight - 1900)
    last_kill = kill("e2", "A", None, at=midnight + 1700)
    send(job, record(first_kill, 0), record(last_kill, 1))
    assert job.read().count() == 2
    send(job, record(kill("e1", "A", None, match_id="m2", at=midnight - 100), 2))
    assert_same_rows(
        job.read(), [("A", at(midnight - 1900), at(midnight + 1700), 2, 2)]
    )


def test_running_stream_processes_each_micro_batch(spark, tmp_path):
    job = LivePlayerSessions(spark, str(tmp_path / "live"))
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    query = job.start(FolderTopic(spark, str(topic_dir)).stream(), every_seconds=1)
    try:
        for i in range(3):
            records_df = make_dataframe(
                spark,
                [record(kill(f"e{i}", "A", None, at=i), i)],
                schemas.RECORD_SCHEMA,
            )
            records_df.write.mode("append").parquet(str(topic_dir))
            query.processAllAvailable()
            assert_same_rows(job.read(), [("A", at(0), at(i), i + 1, 1)])
    finally:
        query.stop()


def test_late_event_extends_multi_day_session(spark, tmp_path, send):
    job = LivePlayerSessions(spark, str(tmp_path / "live"))
    num_intervals = 100
    send(
        job,
        *[
            record(kill(f"e{n}", "A", None, at=1800 * n), n)
            for n in range(num_intervals + 1)
        ],
    )
    send(job, record(kill("late", "A", None, at=-1800), 500))
    assert_same_rows(
        job.read(), [("A", at(-1800), at(1800 * num_intervals), num_intervals + 2, 1)]
    )


def test_long_running_session_extends_without_reading_old_partitions(
    spark, tmp_path, send
):
    job = LivePlayerSessions(spark, str(tmp_path / "live"))
    num_intervals = 100
    session_end = 1800 * num_intervals
    old_events = [
        kill(f"e{n}", "A", None, match_id=f"m{n // 50}", at=1800 * n)
        for n in range(num_intervals + 1)
    ]
    send(job, *map(record, old_events, range(len(old_events))))
    # Reuse the event and match IDs of the first and latest events, and add an unseen pair.
    id_pairs = [("e0", "m0"), ("e100", "m2"), ("new", "m3")]
    new_events = [
        kill(event_id, "A", None, match_id=match_id, at=session_end + 60)
        for event_id, match_id in id_pairs
    ]
    hourly_partitions = sorted(tmp_path.glob("live/activity/hour_start=*"))
    with unreadable(
        file
        for partition in hourly_partitions[:-1]
        for file in partition.glob("*.parquet")
    ):
        send(job, *map(record, new_events, range(500, 503)))
    assert_same_rows(
        job.read(), [("A", at(0), at(session_end + 60), num_intervals + 2, 4)]
    )


def test_late_hit_joins_to_kill_across_midnight(spark, tmp_path, send):
    job = LiveKillDamagePairs(spark, str(tmp_path / "live"))
    midnight = 12 * 3600
    send(job, record(kill("k", "A", "B", at=midnight + 4), 0))
    assert_same_rows(job.read(), [("k", "m1", at(midnight + 4), None, None, None)])
    send(job, record(hit("h", "A", "B", at=midnight - 6, damage=9), 1))
    assert_same_rows(
        job.read(), [("k", "m1", at(midnight + 4), "h", at(midnight - 6), 9.0)]
    )


def test_kill_damage_join_handles_min_and_max_timestamps(spark, tmp_path, send):
    job = LiveKillDamagePairs(spark, str(tmp_path / "live"))
    events = [
        {
            **make_event(make_event.__name__, "A", "B"),
            "event_time": event_time.isoformat(),
        }
        for event_time in (datetime.min, datetime.max)
        for make_event in (kill, hit)
    ]
    send(job, *map(record, events, range(4)))
    expected = [
        ("kill", "m1", event_time, "hit", event_time, None)
        for event_time in (datetime.min, datetime.max)
    ]
    assert_same_rows(job.read(), expected)


def test_duplicate_with_earlier_delivery_time_retracts_counted_kill(
    spark, tmp_path, send
):
    job = LivePlayerTotals(spark, str(tmp_path / "live"))
    send(
        job,
        record(kill("e1", "A", "B", at=5), 10),
        record(kill("e2", "A", "C", at=9), 11),
    )
    send(job, record(envelope("e2", PICKUP), 12, seconds=0))
    assert_same_rows(job.read(), [("A", 1, 0, 1.0, at(5)), ("B", 0, 1, 0.0, at(5))])


def test_alert_clears_when_hourly_quality_recovers(spark, tmp_path, send):
    job = LiveQualityAlerts(spark, str(tmp_path / "live"))
    send(job, record(envelope(None, PICKUP), 0))
    assert job.alerts.read().count() == 1
    send(
        job,
        *[record(envelope(f"e{offset}", PICKUP), offset) for offset in range(1, 50)],
    )
    assert job.alerts.read().count() == 0
    assert_same_rows(job.read().drop("hour_start"), [(50, 1, 0, False)])


def test_rejects_new_checkpoint_for_existing_tables(spark, tmp_path, send):
    job = LiveEvents(spark, str(tmp_path / "live"))
    job.events.upsert(job.events.read(), {"batch": 0})
    with pytest.raises(ProgressMismatchError):
        send(job, record(envelope("e", PICKUP), 0))
