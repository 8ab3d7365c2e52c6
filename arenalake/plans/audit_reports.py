"""Data quality reports on the raw data."""

from pyspark.sql import DataFrame, SparkSession

from arenalake.audits import content, deliveries, matches, snapshots, traffic
from arenalake.jobs.sample import write_match_sample
from arenalake.layers import quality, silver
from arenalake.layers.envelopes import decode_records
from arenalake.plans.inputs import MATCH_COLUMNS, SEED, Inputs, open_inputs
from arenalake.schemas import MATCH_END, KILL, LIFECYCLE_TYPES, PICKUP
from arenalake.scratch import scratch_path
from arenalake.sources import day_files, match_logs


def _read_stage_envelopes(inputs: Inputs) -> dict[str, DataFrame]:
    return {
        "files": day_files.file_envelopes(
            day_files.parse_files(inputs.table("event_files"))
        ),
        "topic": decode_records(inputs.topic().read()),
        "bronze": inputs.bronze(),
    }


def event_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the envelopes from day files, the topic and Bronze, tagged by stage for event tracing.

    Duplicates are kept. Invalid day files contribute no rows.
    """
    return deliveries.union_stage_envelopes(
        _read_stage_envelopes(open_inputs(spark, data_dir))
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events present in each combination of day files, topic and Bronze.

    Shows what is still in flight and what was sent twice. An event is in conflict if its copies differ
    in any field other than the id.
    """
    return deliveries.reconcile_stages(
        _read_stage_envelopes(open_inputs(spark, data_dir))
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events delivered more than once, the time between copies, and whether they conflict.

    A single version indicates retries. Multiple versions mean a producer reused an id for different
    content, which deduplication discards.
    """
    return deliveries.duplicate_deliveries(open_inputs(spark, data_dir).bronze())


def reissued_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that duplicate an earlier one under a new id, which deduplication cannot detect.

    These are double-counted downstream, and a reissued start or end duplicates the rows of its match.
    """
    return deliveries.reissued_events(open_inputs(spark, data_dir).bronze())


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly record counts with a same-hour baseline to detect outages and spikes.

    Every hour gets a row, even if it has no records. The baseline is the median over the previous seven
    days that had records in that hour, or null if there are none yet.
    """
    return traffic.hourly_volume(open_inputs(spark, data_dir).bronze())


def watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many deliveries a stream would drop at each of several watermark delays.

    Run this before setting a watermark: a single clock running ahead can make the stream drop far more
    than the records that are actually late.
    """
    return traffic.estimate_watermark_drops(open_inputs(spark, data_dir).bronze())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which past event dates receive late data on each ingestion date.

    Shows how far back daily reports must be recomputed. Rows with an unparseable timestamp are grouped
    under a null event date.
    """
    return deliveries.late_arrivals(open_inputs(spark, data_dir).bronze())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic offset ranges missing from Bronze.

    Each gap includes the broker timestamps of the adjacent records, to help locate the outage. Only
    gaps between a partition's first and last offsets are reported.
    """
    return deliveries.offset_gaps(open_inputs(spark, data_dir).bronze())


def topic_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Bronze's consumer lag for each topic partition.

    Includes the backlog in records and bytes, when it began, and whether offsets are missing between
    Bronze and the backlog.
    """
    inputs = open_inputs(spark, data_dir)
    return deliveries.topic_lag(inputs.topic().read(), inputs.bronze())


def key_affinity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each match stayed in one topic partition and how far out of order it arrived.

    An event is out of order if one with a later event time precedes it in the same match and partition.
    """
    return deliveries.key_affinity(open_inputs(spark, data_dir).bronze())


def quality_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duplicate and loss metrics as of the end of each ingestion date.

    Backfills the quality history for days without recorded metrics. Metrics are cumulative, and the
    open match count decreases when late end events arrive.
    """
    bronze_df = open_inputs(spark, data_dir).bronze()
    events_df = silver.deduplicate(
        silver.nullify_other_types(bronze_df, LIFECYCLE_TYPES)
    )
    return quality.daily_metrics(bronze_df, events_df)


def event_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of each event type in the raw log, with its first example.

    Duplicate deliveries are counted. Misspelled or missing types get their own rows so that they can
    be detected.
    """
    return content.event_type_frequency(open_inputs(spark, data_dir).bronze())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed payload fields and JSON types with the declared schema.

    Silver ignores undeclared fields and may parse mistyped ones as null, so use this report to detect
    a producer's schema change and the date it began.
    """
    return content.payload_schema_drift(
        silver.deduplicate(open_inputs(spark, data_dir).bronze())
    )


def recover_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing account ids by looking up nicknames in other events of the same match.

    Returns one row per anonymous attacker, victim or player picking up an item. The id is filled in only
    if exactly one account used that nickname in the match.
    """
    return content.recover_account_ids(
        open_inputs(spark, data_dir).events(KILL, PICKUP)
    )


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, conflicting and invalid profile snapshots per date.

    The profile history silently keeps one snapshot per account and date; this report counts the rows
    it drops.
    """
    return snapshots.snapshot_quality_counts(
        open_inputs(spark, data_dir).table("profile_snapshots")
    )


def match_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each match's events by type and flag whether it contains a kill.

    Matches without a start event are included, and unknown types are counted together.
    """
    return matches.match_event_counts(open_inputs(spark, data_dir).all_events())


def incomplete_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches with suspected log loss and how much of each log was received.

    These are the rows of the match table without an end event. The event count and last event time
    distinguish a truncated log from one that is missing only its end event.
    """
    inputs = open_inputs(spark, data_dir)
    events_df = inputs.reusable(inputs.all_events(*LIFECYCLE_TYPES), MATCH_COLUMNS)
    return matches.incomplete_matches(events_df)


def match_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphans, duplicate starts and ends, reversed times, wrong durations and out-of-range events.

    The match table only records whether an end event exists. This returns one row for each other issue
    in a match, and no rows for a valid match.
    """
    return matches.integrity_issues(open_inputs(spark, data_dir).all_events(MATCH_END))


def match_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of matches stratified by mode, and return every match with a sample flag.

    Whole matches are sampled, so joins and aggregates within a match remain valid. The sample is
    deterministic for a given seed.
    """
    bronze_df = open_inputs(spark, data_dir).bronze()
    return write_match_sample(bronze_df, scratch_path(spark, "sample"), SEED)


def sampled_match_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches listed by the game service, with their log URLs and download status.

    A match's log is the first asset in its stored response. Entries with a URL that has not been
    downloaded yet form a downloader's work queue.
    """
    read_table = open_inputs(spark, data_dir).table
    return match_logs.resolve_sampled_assets(
        read_table("sample_responses"),
        read_table("match_responses"),
        read_table("match_logs"),
    )
