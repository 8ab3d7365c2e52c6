"""Survival analysis of players within matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.numbers import floor_div
from arenalake.functions.times import MINUTE, parse_micros
from arenalake.layers.silver import is_role, is_type, with_roles
from arenalake.operators.joins import null_safe_join
from arenalake.schemas import MATCH_END, KILL, LIFECYCLE_TYPES, MATCH_START


def survival_curves(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate per mode after each minute with a death or censoring.

    Survivors are censored at the match end, or at their last event if the end event is missing, so
    lost logs do not inflate a mode's death rate. Reads `events` twice.
    """
    minute_asc_window = Window.partitionBy("mode").orderBy("minute")
    minute_desc_window = Window.partitionBy("mode").orderBy(F.desc("minute"))
    return (
        _survival_durations(events.filter(F.col("match_id").isNotNull()))
        .groupBy("mode", floor_div(F.col("stay"), MINUTE).alias("minute"))
        .agg(F.count_if("died").alias("death_count"), F.count("*").alias("leavers"))
        .withColumn("at_risk", F.sum("leavers").over(minute_desc_window))
        .withColumn(
            "survival",
            F.product(1 - F.col("death_count") / F.col("at_risk")).over(
                minute_asc_window
            ),
        )
        .select("mode", "minute", "at_risk", "death_count", "survival")
    )


def _survival_durations(events: DataFrame) -> DataFrame:
    """Return survival time from match start (`stay`) and a `died` flag per player in a started match."""
    event_micros = parse_micros("event_time")
    matches = (
        events.filter(is_type(*LIFECYCLE_TYPES))
        .groupBy("match_id")
        .agg(
            F.min("mode").alias("mode"),
            F.min(F.when(is_type(MATCH_START), event_micros)).alias("start"),
            F.min(F.when(is_type(MATCH_END), event_micros)).alias("end"),
        )
    )
    players = (
        with_roles(
            events.withColumn("micros", event_micros),
            "match_id",
            "event_type",
            "micros",
        )
        .groupBy("match_id", "account_id")
        .agg(
            F.min(F.when(is_role("victim") & is_type(KILL), F.col("micros"))).alias(
                "death"
            ),
            F.max("micros").alias("last_seen"),
        )
    )
    duration = F.coalesce("death", "end", "last_seen") - F.col("start")
    return null_safe_join(
        players, matches, ["match_id"], "inner", duration >= 0
    ).select("mode", duration.alias("stay"), F.col("death").isNotNull().alias("died"))
