"""Reconcile Bronze, Silver and Gold to detect missing or duplicated rows."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.functions.numbers import total
from arenalake.layers.profiles import profile_history
from arenalake.layers.silver import is_type, match_pairing_aggs
from arenalake.layers.tables import GoldTables, LakeLayout, SilverTables
from arenalake.operators.unions import union_all
from arenalake.schemas import FACT_TABLES, KILL, LIFECYCLE_TYPES, MATCH_START
from arenalake.sources.bronze import read_bronze

log = logging.getLogger(__name__)


class LakeMismatchError(RuntimeError):
    """Raised when a control total differs between two lake layers."""


def verify_lake(spark: SparkSession, lake_dir: str) -> None:
    """Raise unless Silver contains every Bronze event exactly once and Gold totals reconcile with Silver."""
    mismatches = (
        control_totals(spark, lake_dir)
        .filter(F.col("expected") != F.col("found"))
        .collect()
    )
    if mismatches:
        messages = sorted(
            f"{row.figure} is {row.found}, not {row.expected}" for row in mismatches
        )
        raise LakeMismatchError(f"in {lake_dir}: {'; '.join(messages)}")
    log.info("the layers of %s agree", lake_dir)


def control_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return one row per metric (`figure`) with its source (`expected`) and target (`found`) values."""
    lake = LakeLayout(lake_dir)
    silver = SilverTables(spark, lake.silver)
    gold = GoldTables(spark, lake.gold)
    events_df = silver.events()
    matches_df = silver.matches.read()
    history_df = silver.history.read()
    snapshots_df = silver.snapshots.read()
    fact_dfs = {name: table.read() for name, table in silver.facts.items()}
    # Silver may be ahead of Bronze after a backlog merge, but must never lag behind it.
    all_ids_df = (
        read_bronze(spark, lake.bronze)
        .select("event_id")
        .union(events_df.select("event_id"))
    )
    row_count = F.count("*")
    expected = [
        _aggregate_metrics(
            all_ids_df.distinct(), events=row_count, event_ids=row_count
        ),
        _aggregate_metrics(
            events_df.select("event_id", "event_type").distinct(),
            **{
                name: F.count_if(is_type(event_type))
                for name, event_type in FACT_TABLES.items()
            },
        ),
        _aggregate_metrics(
            _expected_match_counts(silver.events(*LIFECYCLE_TYPES, KILL)),
            matches=total("rows"),
            incomplete_matches=total("lost_rows"),
            match_kills=total(F.col("rows") * F.col("kills")),
        ),
        _aggregate_metrics(
            snapshots_df, current_profiles=F.count_distinct("account_id")
        ),
        _aggregate_metrics(profile_history(snapshots_df), profile_versions=row_count),
        _aggregate_metrics(
            fact_dfs["kills"],
            player_kills=F.count("attacker_account_id"),
            player_deaths=F.count("victim_account_id"),
        ),
        _aggregate_metrics(matches_df, summarised_matches=row_count),
        _aggregate_metrics(fact_dfs["pickups"], categorised_pickups=row_count),
    ]
    actual = [
        _aggregate_metrics(events_df, events=row_count),
        _aggregate_metrics(
            events_df.select("event_id").distinct(), event_ids=row_count
        ),
        *[_aggregate_metrics(df, **{name: row_count}) for name, df in fact_dfs.items()],
        _aggregate_metrics(
            matches_df,
            matches=row_count,
            incomplete_matches=F.count_if(~F.col("is_complete")),
        ),
        _aggregate_metrics(
            history_df,
            current_profiles=F.count_if("is_current"),
            profile_versions=row_count,
        ),
        _aggregate_metrics(
            gold.players.read(),
            player_kills=total("kill_count"),
            player_deaths=total("death_count"),
        ),
        _aggregate_metrics(
            gold.matches.read(),
            summarised_matches=row_count,
            match_kills=total("total_kills"),
        ),
        _aggregate_metrics(
            gold.items.read(), categorised_pickups=total("pickup_count")
        ),
    ]
    return (
        union_all(expected)
        .toDF("figure", "expected")
        .join(union_all(actual).toDF("figure", "found"), "figure")
    )


def _expected_match_counts(events_df: DataFrame) -> DataFrame:
    """Return each match's expected counts of match table `rows`, incomplete rows (`lost_rows`) and `kills`."""
    counts_df = events_df.groupBy("match_id").agg(
        F.count_if(is_type(MATCH_START)).alias("starts"),
        F.count_if(is_type(KILL) & F.col("match_id").isNotNull()).alias("kills"),
        *match_pairing_aggs(),
    )
    return counts_df.selectExpr(
        "starts * rows_per_start AS rows",
        "starts * lost_per_start AS lost_rows",
        "kills",
    )


def _aggregate_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the aggregates and unpivot them into one name-value row each."""
    totals_df = df.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return totals_df.unpivot([], list(aggregates), "figure", "value")
