"""CLI entry points. Each takes a Spark session and plain arguments."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import SparkSession

from arenalake.faults import FAULTS
from arenalake.jobs import inspection, merge
from arenalake.jobs.activity import update_activity
from arenalake.jobs.alerts import check_quality
from arenalake.jobs.compaction import compact_bronze
from arenalake.jobs.encode import land_actions
from arenalake.jobs.end_to_end import refresh_lake, run_all_stages
from arenalake.jobs.export import export_log, replay_export
from arenalake.jobs.gold import refresh_gold, update_gold
from arenalake.jobs.ingest import ingest_topic
from arenalake.jobs.inject import write_faulty_log
from arenalake.jobs.log_import import publish_logs
from arenalake.jobs.publish import publish_files
from arenalake.jobs.quarantine import RecordValidator, RepairedRecords
from arenalake.jobs.ratings import update_ratings
from arenalake.jobs.reconcile import verify_lake
from arenalake.jobs.sample import write_match_sample
from arenalake.jobs.silver import refresh_silver
from arenalake.layers.profiles import current_profiles
from arenalake.layers.tables import SilverTables
from arenalake.plans.catalog import all_queries
from arenalake.sources import table
from arenalake.sources.bronze import read_bronze, stream_bronze
from arenalake.sources.inputs import read_input
from arenalake.sources.match_logs import read_log_files
from arenalake.sources.topic import Topic
from arenalake.streaming.dedup import LiveEvents
from arenalake.streaming.facts import LiveFacts
from arenalake.streaming.kill_counts import LiveKillsByTier, LiveWeaponTrends
from arenalake.streaming.kill_damage import LiveKillDamagePairs
from arenalake.streaming.lifecycle import LiveMatchStatus
from arenalake.streaming.player_totals import LivePlayerTotals
from arenalake.streaming.quality import LiveQualityAlerts
from arenalake.streaming.runner import await_termination
from arenalake.streaming.sessions import LivePlayerSessions
from arenalake.views import create_views

LIVE_TABLES = {
    "events": LiveEvents,
    "weapon-trends": LiveWeaponTrends,
    "match-status": LiveMatchStatus,
    "player-sessions": LivePlayerSessions,
    "player-totals": LivePlayerTotals,
    "kill-damage": LiveKillDamagePairs,
    "quality-alerts": LiveQualityAlerts,
}


def quarantine(spark: SparkSession, topic: Topic, out_dir: str) -> None:
    """Validate new topic records and write valid and quarantined records to separate tables."""
    RecordValidator(spark, out_dir).catch_up(topic.stream())


def repair(spark: SparkSession, quarantine_dir: str) -> None:
    """Write repaired copies of newly quarantined records that have an unambiguous fix."""
    RepairedRecords(spark, quarantine_dir).catch_up()


def follow_topic(
    spark: SparkSession,
    view: Literal[*LIVE_TABLES],
    topic: Topic,
    out_dir: str,
    every_seconds: int | None = None,
) -> None:
    """Update a live table from new topic records, once or at a fixed interval."""
    await_termination(
        LIVE_TABLES[view](spark, out_dir).start(topic.stream(), every_seconds)
    )


def follow_tiers(
    spark: SparkSession,
    topic: Topic,
    silver_dir: str,
    out_dir: str,
    every_seconds: int | None = None,
) -> None:
    """Update the live kills-by-tier table, using Silver profiles as of startup."""
    profiles = current_profiles(
        SilverTables(spark, silver_dir).history.required().read()
    )
    await_termination(
        LiveKillsByTier(spark, out_dir, profiles).start(topic.stream(), every_seconds)
    )


def follow_bronze(
    spark: SparkSession, bronze_dir: str, out_dir: str, every_seconds: int | None = None
) -> None:
    """Update the live kill, damage and pickup tables from new Bronze files."""
    await_termination(
        LiveFacts(spark, out_dir).start(stream_bronze(spark, bronze_dir), every_seconds)
    )


def inject(
    spark: SparkSession,
    faults: Sequence[Literal[*FAULTS]],
    bronze_dir: str,
    out_dir: str,
    seed: int = 0,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Copy Bronze, or a range of its ingestion dates, with injected faults to test downstream jobs."""
    write_faulty_log(
        read_bronze(spark, bronze_dir, first_day, last_day), faults, out_dir, seed
    )


def sample(
    spark: SparkSession,
    bronze_dir: str,
    out_dir: str,
    seed: int = 0,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Sample one in ten matches, stratified by mode, and write all their events.

    If an ingestion date range is given, only events ingested in that range are sampled and written.
    """
    write_match_sample(
        read_bronze(spark, bronze_dir, first_day, last_day), out_dir, seed
    )


def scan_logs(spark: SparkSession, logs_dir: str, out_dir: str) -> None:
    """Parse a directory of downloaded match logs, optionally gzipped, into an events table."""
    inspection.scan_logs(read_log_files(spark, logs_dir), out_dir)


def import_logs(
    spark: SparkSession, data_dir: str, topic: Topic, report_dir: str
) -> None:
    """Publish events of known types from stored match logs as envelopes, and report unreadable logs."""
    logs, responses = (
        read_input(spark, data_dir, name) for name in ("match_logs", "match_responses")
    )
    publish_logs(logs, responses, topic, report_dir)


def inspect_samples(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Profile the event types of one stored log for each sample of matches."""
    input_names = ("sample_responses", "match_responses", "match_logs")
    inspection.inspect_samples(
        *[read_input(spark, data_dir, name) for name in input_names], out_dir
    )


def query(
    spark: SparkSession,
    name: Literal[*all_queries()],
    data_dir: str,
    out_dir: str | None = None,
) -> None:
    """Run a query on a lake or a directory of input tables; write the result or print its first rows."""
    result = all_queries()[name](spark, data_dir)
    if out_dir is None:
        result.show()
    else:
        table.write_table(result, out_dir)


def sql(
    spark: SparkSession, lake_dir: str, statement: str, out_dir: str | None = None
) -> None:
    """Run Spark SQL on a lake's tables; write the result as plain Parquet or print its first rows."""
    create_views(spark, lake_dir)
    result = spark.sql(statement)
    if out_dir is None:
        result.show()
    else:
        result.write.parquet(out_dir)


def show(spark: SparkSession, table_dir: str) -> None:
    """Print a stored table's first rows."""
    table.read_table(spark, table_dir).show()


COMMANDS = {
    "encode": land_actions,
    "publish": publish_files,
    "ingest": ingest_topic,
    "silver": refresh_silver,
    "gold": refresh_gold,
    "run-all": run_all_stages,
    "refresh-lake": refresh_lake,
    "merge-backlog": merge.merge_backlog,
    "merge-snapshots": merge.merge_snapshots,
    "update-gold": update_gold,
    "update-ratings": update_ratings,
    "update-activity": update_activity,
    "compact": compact_bronze,
    "export": export_log,
    "replay-export": replay_export,
    "check-quality": check_quality,
    "verify": verify_lake,
    "quarantine": quarantine,
    "repair": repair,
    "follow-topic": follow_topic,
    "follow-tiers": follow_tiers,
    "follow-bronze": follow_bronze,
    "inject": inject,
    "sample": sample,
    "scan-logs": scan_logs,
    "import-logs": import_logs,
    "inspect-samples": inspect_samples,
    "query": query,
    "sql": sql,
    "show": show,
}
