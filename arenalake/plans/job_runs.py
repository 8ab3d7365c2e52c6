"""Queries that run the batch jobs in empty scratch directories and return their persisted output."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake import schemas
from arenalake.functions.nulls import all_present
from arenalake.functions.numbers import zero_if_null, total
from arenalake.functions.times import utc_date
from arenalake.jobs import alerts, compaction, inspection
from arenalake.jobs.end_to_end import refresh_lake, run_all_stages
from arenalake.jobs.export import Export, replay_export
from arenalake.jobs.gold import refresh_gold
from arenalake.jobs.ingest import ingest_topic, load_history
from arenalake.jobs.log_import import publish_logs
from arenalake.jobs.publish import publish_files
from arenalake.jobs.quarantine import RecordValidator, RepairedRecords
from arenalake.jobs.reconcile import control_totals
from arenalake.jobs.silver import record_run, refresh_silver
from arenalake.layers import silver
from arenalake.layers.envelopes import decode_records
from arenalake.layers.tables import GoldTables, LakeLayout, SilverTables
from arenalake.locations import Location
from arenalake.operators.unions import union_all
from arenalake.plans.inputs import Inputs
from arenalake.schemas import (
    ENVELOPE_FIELDS,
    GAMEPLAY_TYPES,
    LIFECYCLE_TYPES,
    RECORD_ID,
)
from arenalake.scratch import materialize, scratch_path
from arenalake.session import run_concurrently
from arenalake.sources.bronze import read_bronze, store_bronze
from arenalake.sources.day_files import LandingFolder, file_counts
from arenalake.sources.inputs import input_path
from arenalake.sources.table import Table
from arenalake.sources.topic import FolderTopic, with_send_rank

RESTART_DATES = (date(2026, 9, 1), date(2026, 9, 2), date(2026, 9, 3))


def _create_scratch_lake(spark: SparkSession) -> LakeLayout:
    return LakeLayout(scratch_path(spark, "lake"))


def _summarize_tables(
    tables: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    """Return `table_name`, `row_count` and the given aggregates for each table, including empty ones."""
    labeled_dfs = [
        df.withColumns({"table_name": F.lit(name), "is_row": F.lit(True)})
        for name, df in tables.items()
    ]
    table_names_df = (
        labeled_dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(tables))).alias("table_name"))
    )
    return (
        union_all([*labeled_dfs, table_names_df])
        .groupBy("table_name")
        .agg(F.count("is_row").alias("row_count"), *aggregates)
    )


def event_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity and record counts of each daily file in the landing directory.

    This pre-publish check counts envelopes, distinct events and matches, and envelopes missing a
    required field. Invalid files are counted as empty.
    """
    landing = LandingFolder(spark, Inputs(spark, data_dir).landing_folder())
    return file_counts(landing.parsed_once())


def publish_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily files and return the topic records, ranked by send order within each match.

    Records are keyed by match, so a match's events share a partition and stay ordered by file name,
    then by position in the file.
    """
    lake = _create_scratch_lake(spark)
    topic = FolderTopic(spark, lake.topic)
    publish_files(
        spark, Inputs(spark, data_dir).landing_folder(), topic, lake.publish_report
    )
    return decode_records(
        with_send_rank(topic.read()), "record_key", "send_rank"
    ).select(
        F.col("record_key").cast("string"),
        "send_rank",
        F.col("kafka_partition").alias("topic_partition"),
        *ENVELOPE_FIELDS,
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available topic records and return the Bronze table.

    Downstream tables are rebuilt from Bronze, so it retains every record with its partition and
    offset, including late, duplicate and malformed records.
    """
    lake = _create_scratch_lake(spark)
    ingest_topic(
        spark, Inputs(spark, data_dir).topic(), lake.bronze, lake.bronze_progress
    )
    return read_bronze(spark, lake.bronze)


def bronze_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze after three daily runs: all but the last day's records, no new records, then the rest.

    Demonstrates that restarts are safe: each run resumes from the checkpoint, and each record is
    written exactly once, with the ingestion date of the first run that read it.
    """
    lake = _create_scratch_lake(spark)
    records_df = Inputs(spark, data_dir).table("topic_records")
    record_date = utc_date(F.unix_micros("kafka_timestamp"))
    is_before_last_day = record_date < records_df.agg(F.max(record_date)).scalar()
    for batch_filter, run_date in zip(
        (is_before_last_day, None, ~is_before_last_day), RESTART_DATES, strict=True
    ):
        if batch_filter is not None:
            records_df.filter(batch_filter).write.mode("append").parquet(lake.topic)
        ingest_topic(
            spark,
            FolderTopic(spark, lake.topic),
            lake.bronze,
            lake.bronze_progress,
            run_date,
        )
    return read_bronze(spark, lake.bronze).select(
        *RECORD_ID, "event_id", "event_time", "ingestion_date"
    )


def envelope_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic records that fail validation, each with its first failure reason.

    Checks run in order: value, JSON, required fields, event type, event time, payload and key. The
    raw bytes are retained for debugging producer errors.
    """
    validator = RecordValidator(spark, scratch_path(spark, "screening"))
    validator.catch_up(Inputs(spark, data_dir).topic().stream())
    return validator.quarantined.read().select(
        *RECORD_ID, "reason", "event_id", "value_bytes"
    )


def quarantine_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repairable quarantined records as valid envelopes with their repaired fields.

    Only unambiguous errors are fixed, such as an event type in the wrong case. IDs and payloads are never
    fabricated. A Silver refresh that is given the quarantine uses these in place of the originals.
    """
    validation_dir = scratch_path(spark, "screening")
    RecordValidator(spark, validation_dir).catch_up(
        Inputs(spark, data_dir).topic().stream()
    )
    repairs = RepairedRecords(spark, validation_dir)
    repairs.catch_up()
    return repairs.table.read()


def _build_silver_lake(spark: SparkSession, data_dir: str, runs: int) -> LakeLayout:
    inputs = Inputs(spark, data_dir)
    lake = _create_scratch_lake(spark)
    load_bronze = partial(store_bronze, inputs.bronze(), lake.bronze)
    _, snapshots_dir = run_concurrently(spark, load_bronze, inputs.snapshot_folder)
    for _ in range(runs):
        refresh_silver(spark, lake.bronze, lake.silver, snapshots_dir)
    return lake


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, entity and flagged-row counts for each Silver table after two refreshes.

    The second refresh must overwrite the five data tables and append one metrics row. Flagged rows are
    facts missing an account ID, incomplete matches, expired profile versions and runs with data loss.
    """
    tables = SilverTables(spark, _build_silver_lake(spark, data_dir, runs=2).silver)
    is_missing_account = ~all_present("attacker_account_id", "victim_account_id")
    table_specs = {
        "kills": (tables.facts["kills"], "match_id", is_missing_account),
        "damages": (tables.facts["damages"], "match_id", is_missing_account),
        "pickups": (tables.facts["pickups"], "match_id", F.isnull("account_id")),
        "matches": (tables.matches, "match_id", ~F.col("is_complete")),
        "player_profile_scd": (tables.history, "account_id", ~F.col("is_current")),
        "quality_metrics": (
            tables.metrics,
            F.lit(None).cast("string"),
            F.col("loss_ratio") > 0,
        ),
    }
    return _summarize_tables(
        {
            name: table.read().select(entity_col, flag_col).toDF("entity", "is_flagged")
            for name, (table, entity_col, flag_col) in table_specs.items()
        },
        F.count_distinct("entity").alias("entity_count"),
        F.count_if("is_flagged").alias("flagged_count"),
    )


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, event and unknown-value counts for each Gold table after two refreshes.

    Gold reads only persisted Silver tables, and the refresh must be idempotent. Unknown values are
    null player tiers, match durations and item categories.
    """
    lake = _build_silver_lake(spark, data_dir, runs=1)
    for _ in range(2):
        refresh_gold(spark, lake.silver, lake.gold)
    tables = GoldTables(spark, lake.gold)
    table_specs = {
        "player_stats": (tables.players, "kill_count", "current_tier"),
        "match_summary": (tables.matches, "total_kills", "duration_seconds"),
        "item_category_stats": (tables.items, "pickup_count", "category"),
    }
    return _summarize_tables(
        {
            name: table.read()
            .select(count_col, F.isnull(attribute_col))
            .toDF("events", "is_unknown")
            for name, (table, count_col, attribute_col) in table_specs.items()
        },
        total("events").alias("event_total"),
        zero_if_null(F.max("events")).alias("event_max"),
        F.count_if("is_unknown").alias("unknown_count"),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake and return its control totals, as expected from one layer and observed in the next.

    A mismatch means that a job dropped or duplicated rows.
    """
    lake = _build_silver_lake(spark, data_dir, runs=1)
    refresh_gold(spark, lake.silver, lake.gold)
    return control_totals(spark, lake.root)


def files_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end on the daily files and return the Gold player statistics.

    Publishing, ingestion, Silver and Gold each read the previous stage's persisted output, as in a
    scheduled run. Deduplication keeps the first copy sent of each event.
    """
    inputs = Inputs(spark, data_dir)
    lake = _create_scratch_lake(spark)
    landing_dir, snapshots_dir = run_concurrently(
        spark, inputs.landing_folder, inputs.snapshot_folder
    )
    run_all_stages(spark, landing_dir, snapshots_dir, lake.root)
    return GoldTables(spark, lake.gold).players.read()


def scheduled_lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lake after each of two scheduled runs, before and after the topic backlog arrives.

    Each run ingests, refreshes Silver, records quality alerts and refreshes Gold. Metrics are computed
    by reading the table directories as plain Parquet, as an external tool would.
    """
    inputs = Inputs(spark, data_dir)
    lake = _create_scratch_lake(spark)
    _, snapshots_dir = run_concurrently(
        spark,
        partial(load_history, inputs.bronze(), lake.bronze),
        inputs.snapshot_folder,
    )
    Location(spark, lake.topic).make_folder()

    def refresh_and_summarize(run_number: int) -> DataFrame:
        limits_path = input_path(data_dir, "quality_limits")
        refresh_lake(
            spark, FolderTopic(spark, lake.topic), lake.root, snapshots_dir, limits_path
        )
        return materialize(
            _summarize_lake(spark, lake).select(
                F.lit(run_number).alias("run_number"), "*"
            )
        )

    first_run_df = refresh_and_summarize(1)
    inputs.table("topic_records").write.mode("append").parquet(lake.topic)
    return first_run_df.union(refresh_and_summarize(2))


def _summarize_lake(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """Return one row with the lake's table row counts and the latest run's metrics and breached rules."""

    def scalar_aggregate(path: str, aggregate: Column) -> Column:
        return spark.read.parquet(path).agg(aggregate).scalar()

    row_count = F.count("*")
    runs_df = spark.read.parquet(f"{lake.silver}/quality_metrics")
    is_latest_run = (
        F.col("run_timestamp") == runs_df.agg(F.max("run_timestamp")).scalar()
    )
    breaches_df = (
        spark.read.schema(alerts.ALERT_SCHEMA)
        .parquet(f"{lake.quality}/alerts")
        .filter(is_latest_run)
    )
    return runs_df.filter(is_latest_run).select(
        spark.read.schema(schemas.BRONZE_SCHEMA)
        .parquet(lake.bronze)
        .agg(row_count)
        .scalar()
        .alias("bronze_rows"),
        scalar_aggregate(f"{lake.silver}/kills", row_count).alias("kill_rows"),
        scalar_aggregate(f"{lake.silver}/damages", row_count).alias("damage_rows"),
        scalar_aggregate(f"{lake.silver}/pickups", row_count).alias("pickup_rows"),
        scalar_aggregate(f"{lake.gold}/player_stats", row_count).alias("player_rows"),
        "total_events",
        "duplicate_count",
        "total_matches",
        "incomplete_matches",
        "loss_ratio",
        scalar_aggregate(f"{lake.gold}/player_stats", total("kill_count")).alias(
            "player_kills"
        ),
        scalar_aggregate(f"{lake.gold}/match_summary", total("total_kills")).alias(
            "match_kills"
        ),
        scalar_aggregate(
            f"{lake.gold}/item_category_stats", total("pickup_count")
        ).alias("category_pickups"),
        breaches_df.agg(F.sort_array(F.collect_list("rule_name")))
        .scalar()
        .alias("breached_rules"),
    )


def republish_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the same files twice and return one row of Bronze and Silver metrics per run.

    The publisher does not track what it has sent, so Silver must deduplicate a full replay. The second
    run adds only duplicates.
    """
    landing_dir = Inputs(spark, data_dir).landing_folder()
    lake = _create_scratch_lake(spark)
    topic = FolderTopic(spark, lake.topic)
    tables = SilverTables(spark, lake.silver)
    summary_dfs = []
    for run_number in (1, 2):
        publish_files(spark, landing_dir, topic, lake.publish_report)
        ingest_topic(spark, topic, lake.bronze, lake.bronze_progress)
        refresh_silver(spark, lake.bronze, lake.silver)
        metrics_df = tables.metrics.written_since(run_number - 1)
        dfs_to_count = {
            "bronze_rows": read_bronze(spark, lake.bronze),
            "kill_rows": tables.facts["kills"].read(),
        }
        summary_dfs.append(
            metrics_df.select(
                F.lit(run_number).alias("run_number"),
                *[
                    F.lit(df.count()).cast("bigint").alias(name)
                    for name, df in dfs_to_count.items()
                ],
                "total_events",
                "duplicate_count",
                "total_matches",
                "incomplete_matches",
                "loss_ratio",
            )
        )
    return union_all(summary_dfs)


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row of duplicate and data loss metrics that a run appends to the run history.

    The metrics cover all of Bronze. Events are counted after deduplication, and the loss ratio is the
    fraction of match table rows with no end event.
    """
    inputs = Inputs(spark, data_dir)
    history_table = Table(
        spark, scratch_path(spark, "quality_metrics"), schemas.RUN_METRICS_SCHEMA
    )
    history_table.append(inputs.table("quality_history"))
    events_df = silver.deduplicate(
        silver.nullify_other_types(inputs.bronze(), LIFECYCLE_TYPES)
    )
    return record_run(history_table, inputs.bronze(), events_df)


def quality_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every recorded Silver run against the quality thresholds and return the alert table.

    A run breaches a rule by exceeding its maximum. `is_new` marks the first in a series of consecutive
    breaches to avoid repeated notifications.
    """
    inputs = Inputs(spark, data_dir)
    alerts_dir = scratch_path(spark, "alerts")
    alerts.record_alerts(
        inputs.table("quality_history"), inputs.table("quality_limits"), alerts_dir
    )
    return alerts.alert_table(spark, alerts_dir).read()


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Bronze and return each date partition's file counts before and after.

    Frequent ingestion creates many small files that slow down scans. The other columns are computed
    from the compacted table to verify that its rows are unchanged.
    """
    bronze_dir = scratch_path(spark, "bronze")
    store_bronze(
        _simulate_ingest_partitioning(Inputs(spark, data_dir).bronze()), bronze_dir
    )

    def count_files_per_day(output_col: str) -> DataFrame:
        files_by_date = compaction.list_data_files(spark, bronze_dir).groupBy(
            "ingestion_date"
        )
        return materialize(files_by_date.agg(F.count("*").alias(output_col)))

    files_before_df = count_files_per_day("files_before")
    compaction.compact_bronze(spark, bronze_dir, through=date.max)
    return (
        read_bronze(spark, bronze_dir)
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("event_id_count"),
            total(F.octet_length("payload")).alias("payload_bytes"),
            F.min("kafka_timestamp").alias("first_timestamp"),
            F.max("kafka_timestamp").alias("last_timestamp"),
        )
        .join(files_before_df, "ingestion_date")
        .join(count_files_per_day("files_after"), "ingestion_date")
    )


def _simulate_ingest_partitioning(bronze: DataFrame) -> DataFrame:
    """Repartition into separate tasks per topic partition, simulating batches by date and offset range."""
    kafka_partitions = bronze.agg(F.collect_set("kafka_partition")).first()[0] or [0]
    tasks_per_partition = bronze.sparkSession.sparkContext.defaultParallelism
    partition_index = F.array_position(
        F.lit(kafka_partitions), F.col("kafka_partition")
    )
    batch_id = F.unix_date("ingestion_date") + F.shiftright("kafka_offset", 20)
    task_id = partition_index * tasks_per_partition + F.pmod(
        batch_id, F.lit(tasks_per_partition)
    )
    return bronze.repartitionById(
        len(kafka_partitions) * tasks_per_partition, task_id.cast("int")
    )


def daily_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw log as JSON, partitioned by match start date, and read it back.

    A match that spans midnight stays in one directory. Envelopes whose match has no parseable start go
    to a separate directory and have a null `export_day`.
    """
    inputs = Inputs(spark, data_dir)
    export = Export(spark, scratch_path(spark, "export"))
    export.replace(inputs.bronze(), inputs.table("profile_snapshots"))
    return export.events.read().select("export_day", *ENVELOPE_FIELDS)


def export_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the JSON export to a new topic and return its envelopes, which match those in Bronze.

    The original delivery order is preserved, so a lake restored from them has identical Silver tables.
    """
    inputs = Inputs(spark, data_dir)
    export_dir = scratch_path(spark, "export")
    Export(spark, export_dir).replace(
        inputs.bronze(), inputs.table("profile_snapshots"), compression="gzip"
    )
    topic = FolderTopic(spark, scratch_path(spark, "topic"))
    replay_export(spark, export_dir, topic)
    return decode_records(topic.read()).select(*ENVELOPE_FIELDS)


def match_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event in the downloaded match logs, whether gzipped or uncompressed.

    Compression is detected from the content, not the URL. A log that cannot be fully parsed yields no
    rows and is reported.
    """
    logs_df = Inputs(spark, data_dir).table("match_logs")
    return inspection.scan_logs(logs_df, scratch_path(spark, "log_scan"))


def match_log_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the downloaded match logs and return the topic records with their source log positions.

    Only the five known event types are published. The last four columns show what Silver will parse from
    each payload: actor, victim, label (weapon, damage type or item) and amount (distance or damage).
    """
    read_table = Inputs(spark, data_dir).table
    lake = _create_scratch_lake(spark)
    topic = FolderTopic(spark, lake.topic)
    positions_df = publish_logs(
        read_table("match_logs"),
        read_table("match_responses"),
        topic,
        lake.publish_report,
    )
    published_df = decode_records(topic.read()).withColumn(
        "sent_payload", F.col("payload")
    )
    parsed_df = silver.with_payload_fields(
        published_df, GAMEPLAY_TYPES
    ).withColumnRenamed("sent_payload", "payload")
    return positions_df.join(parsed_df, "event_id").select(
        "log_url",
        "event_index",
        *ENVELOPE_FIELDS,
        F.coalesce("attacker_account_id", "account_id").alias("actor_account_id"),
        "victim_account_id",
        F.coalesce("weapon", "damage_type", "item_id").alias("label"),
        F.coalesce("distance", "damage").alias("amount"),
    )


def inspect_match_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event types and examples from the first log containing a kill in each match sample.

    Used to design payload schemas and validate them against real game data. Only the first eight entries
    of a sample are tried, and examples are truncated to 2,000 characters.
    """
    read_table = Inputs(spark, data_dir).table
    inspect = partial(
        inspection.inspect_samples, out_dir=scratch_path(spark, "inspection")
    )
    return inspect(
        read_table("sample_responses"),
        read_table("match_responses"),
        read_table("match_logs"),
    )
