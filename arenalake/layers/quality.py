"""Data quality metrics and threshold checks for Silver runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.nulls import all_present
from arenalake.functions.numbers import safe_divide, total
from arenalake.layers.silver import is_type, match_pairing_aggs
from arenalake.operators.joins import null_safe_join
from arenalake.operators.unions import union_all
from arenalake.schemas import MATCH_END, LIFECYCLE_TYPES, MATCH_START

METRICS = (
    "duplicate_count",
    "incomplete_matches",
    "loss_ratio",
    "total_events",
    "total_matches",
)


def _lifecycle_match_id() -> Column:
    """Return the match id of start and end events. Others share a null key and aggregate map-side."""
    return F.when(is_type(*LIFECYCLE_TYPES), F.col("match_id")).alias("lifecycle_match")


def run_metrics(bronze: DataFrame, events: DataFrame) -> DataFrame:
    """Compute one row of metrics on duplicates and missing match ends from Bronze and its events."""
    per_match = events.groupBy(_lifecycle_match_id()).agg(
        F.count("*").alias("events"),
        F.count_if(is_type(MATCH_START)).alias("starts"),
        *match_pairing_aggs()
    )
    delivery_counts = bronze.agg(F.count("*").alias("deliveries"))
    total_matches = total(F.col("starts") * F.col("rows_per_start"))
    incomplete_matches = total(F.col("starts") * F.col("lost_per_start"))
    return union_all([per_match, delivery_counts]).agg(
        (total("deliveries") - total("events")).alias("duplicate_count"),
        incomplete_matches.alias("incomplete_matches"),
        safe_divide(incomplete_matches, total_matches).alias("loss_ratio"),
        total("events").alias("total_events"),
        total_matches.alias("total_matches"),
        F.current_timestamp().alias("run_timestamp"),
    )


def daily_metrics(bronze: DataFrame, events: DataFrame) -> DataFrame:
    """Compute cumulative duplicate and loss metrics as of the end of each ingestion date.

    Each row, event and match changes a metric on a single day. These deltas are summed per day and
    accumulated into running totals, so the history takes one pass instead of one per day.
    """
    day = F.col("ingestion_date")
    per_match_day = events.groupBy(_lifecycle_match_id(), day).agg(
        F.count("*").alias("events"),
        F.bool_or(is_type(MATCH_START)).alias("has_start"),
        F.bool_or(is_type(MATCH_END) & F.col("event_time").isNotNull()).alias(
            "has_end"
        ),
    )
    match_window = Window.partitionBy("lifecycle_match")
    has_match_id = F.col("lifecycle_match").isNotNull()
    started_on = F.min(F.when(has_match_id & F.col("has_start"), day)).over(
        match_window
    )
    ended_on = F.min(F.when(has_match_id & F.col("has_end"), day)).over(match_window)
    closed_on = F.when(
        all_present(started_on, ended_on), F.greatest(started_on, ended_on)
    )
    deltas = per_match_day.select(
        day,
        "events",
        (day == started_on).cast("int").alias("started"),
        (day == closed_on).cast("int").alias("closed"),
    )
    delivery_counts = bronze.groupBy(day).agg(F.count("*").alias("deliveries"))
    count_cols = ("deliveries", "events", "started", "closed")
    running_totals = (
        union_all([deltas, delivery_counts])
        .groupBy(day)
        .agg(*[total(name).alias(name) for name in count_cols])
        .select(
            day,
            *[F.sum(name).over(Window.orderBy(day)).alias(name) for name in count_cols]
        )
    )
    open_matches = F.col("started") - F.col("closed")
    return running_totals.select(
        day,
        F.col("events").alias("total_events"),
        (F.col("deliveries") - F.col("events")).alias("duplicate_count"),
        F.col("started").alias("started_matches"),
        open_matches.alias("open_matches"),
        safe_divide(open_matches, "started").alias("loss_ratio"),
    )


def _is_valid_rule() -> Column:
    is_known_metric = F.coalesce(F.col("metric").isin(*METRICS), F.lit(False))
    return is_known_metric & F.col("max_value").isNotNull()


def find_invalid_rules(rules: DataFrame) -> DataFrame:
    """Return rules that can never fire because their metric is unknown or their threshold is null."""
    return rules.filter(~_is_valid_rule())


def find_rule_breaches(history: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per run and breached rule; `is_new` is false if the previous run also breached it."""
    metric_values = history.select(
        "run_timestamp", *[F.col(name).cast("double") for name in METRICS]
    ).unpivot("run_timestamp", list(METRICS), "metric", "observed_value")
    metric_window = Window.partitionBy("metric").orderBy("run_timestamp")
    metric_values = metric_values.withColumn(
        "previous_value", F.lag("observed_value").over(metric_window)
    )
    is_breached = F.col("observed_value") > F.col("max_value")
    was_breached = F.col("previous_value") > F.col("max_value")
    return null_safe_join(
        metric_values, rules.filter(_is_valid_rule()), ["metric"], "inner", is_breached
    ).select(
        "run_timestamp",
        "rule_name",
        "metric",
        "observed_value",
        "max_value",
        F.coalesce(~was_breached, F.lit(True)).alias("is_new"),
    )
