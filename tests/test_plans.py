"""Tests for physical plan properties that only affect performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from arenalake import schemas
from arenalake.audits.content import event_type_frequency
from arenalake.jobs.compaction import compact_bronze
from arenalake.jobs.silver import rebuild_events
from arenalake.layers.tables import SilverTables
from arenalake.operators.joins import null_safe_join
from arenalake.plans import audit_reports, game_reports, layer_tables
from arenalake.sources.bronze import read_bronze, store_bronze
from tests.building import bronze, envelope, make_dataframe, kill, lineage
from tests.comparing import assert_same_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def verbose(spark):
    """Return a session whose plans show scan filters and columns without truncation."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_dedup_drops_duplicates_before_single_shuffle(spark, data_dirs):
    plan = get_executed_plan(layer_tables.event_dedup(spark, data_dirs["sf0.001"]))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_payloads_are_parsed_once_in_jvm_after_dedup(spark, data_dirs):
    kills_df = layer_tables.silver_kills(spark, data_dirs["sf0.001"])
    plan = get_executed_plan(kills_df.filter("weapon is not null and distance > 0"))
    after_shuffle, _ = plan.split("Exchange")
    assert after_shuffle.count("from_json") == plan.count("from_json") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "report", [audit_reports.match_event_counts, audit_reports.offset_gaps]
)
def test_reports_prune_unused_payload_column(spark, data_dirs, report):
    assert "payload" not in get_executed_plan(report(spark, data_dirs["sf0.001"]))


def test_date_range_prunes_compacted_and_uncompacted_partitions(
    spark, verbose, tmp_path
):
    bronze_dir = str(tmp_path / "bronze")
    days = [date(2026, 8, day) for day in range(1, 5)]
    rows = [
        {**kill(f"e{n}", "A", "B"), **lineage(n), "ingestion_date": day}
        for n, day in enumerate(days)
    ]
    store_bronze(
        make_dataframe(spark, rows, schemas.BRONZE_SCHEMA).union(
            make_dataframe(spark, rows, schemas.BRONZE_SCHEMA)
        ),
        bronze_dir,
    )
    assert compact_bronze(spark, bronze_dir, through=days[1]) == 2

    filtered_df = read_bronze(verbose, bronze_dir, first_day=days[1], last_day=days[2])
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2026-08-02", get_executed_plan(filtered_df)
    )
    assert_same_rows(filtered_df.select("event_id"), [("e1",), ("e2",)] * 2)


def test_lake_report_uses_predicate_pushdown_and_column_pruning(
    spark, verbose, tmp_path
):
    rebuild_events(
        SilverTables(spark, f"{tmp_path}/silver"), bronze(spark, [kill("e1", "A", "B")])
    )

    plan = get_executed_plan(game_reports.player_weapon_ranking(verbose, str(tmp_path)))
    assert plan.count("FileScan") == 1 and "silver/kills]" in plan
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(attacker_account_id\)", plan)
    assert "ReadSchema: struct<attacker_account_id:string,weapon:string>" in plan


def test_ranks_high_cardinality_event_types_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counts = {None: 2, **{f"type{i}": i % 3 + 1 for i in range(300)}}
    events = [
        envelope("e", event_type)
        for event_type, count in counts.items()
        for _ in range(count)
    ]

    expected_order = sorted(
        counts,
        key=lambda event_type: (-counts[event_type], event_type is None, event_type),
    )
    ranked_df = event_type_frequency(bronze(session, events))
    assert_same_rows(
        ranked_df.select("frequency_rank", "event_type"),
        enumerate(expected_order, start=1),
    )


def test_join_between_aggregations_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id, 1) as key", "id"
    )
    lookup_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    result_df = (
        null_safe_join(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("id") - F.col("first")))
    )
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)
