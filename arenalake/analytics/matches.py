"""Match metrics: volume, concurrency and scoreboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.numbers import zero_if_null, total
from arenalake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    parse_micros,
    micros_to_timestamp_ntz,
)
from arenalake.layers.silver import (
    is_role,
    is_type,
    match_starts,
    match_pairing_aggs,
    with_roles,
)
from arenalake.operators.joins import null_safe_join
from arenalake.operators.running import BlockedOrder, with_preceding_sum
from arenalake.schemas import MATCH_END, KILL, MATCH_START
from arenalake.scratch import materialize

_CUBE_GRAINS = ["map_mode", "map", "mode", "all"]


def map_mode_cube(events: DataFrame) -> DataFrame:
    """Aggregate match count, lost-log ratio, kills and duration by map and mode, with all subtotals.

    `events` is a materialized table of start, end and kill events. The result equals aggregating the
    match summary, but each start is weighted by its match's end count instead of joined to each end.
    """
    has_match_id = F.col("match_id").isNotNull()
    duration = F.when(has_match_id, F.col("duration_seconds").cast("double"))
    match_totals = events.groupBy("match_id").agg(
        *match_pairing_aggs(),
        F.count_if(has_match_id & is_type(KILL)).alias("kills"),
        F.count(duration).alias("durations"),
        F.sum(duration).alias("seconds"),
    )
    metrics = {
        "match_count": F.sum("rows_per_start"),
        "loss_ratio": F.sum("lost_per_start") / F.sum("rows_per_start"),
        "kill_total": F.sum(F.col("rows_per_start") * F.col("kills")),
        "mean_duration_seconds": F.try_divide(F.sum("seconds"), F.sum("durations")),
    }
    grain = F.get(F.lit(_CUBE_GRAINS), F.grouping_id().cast("int")).alias("grain")
    return (
        null_safe_join(match_starts(events), match_totals, ["match_id"])
        .cube("map_name", "mode")
        .agg(grain, *[metric.alias(name) for name, metric in metrics.items()])
        .select("grain", "map_name", "mode", *metrics)
    )


def player_match_totals(events: DataFrame) -> DataFrame:
    """Aggregate kills, deaths, pickups, damage and earliest `death_micros` per match and account."""
    is_attacker, is_victim, is_picker = map(is_role, ("attacker", "victim", "picker"))
    is_death = is_victim & is_type(KILL)
    return (
        with_roles(events, "match_id", "event_type", "event_time", "damage")
        .filter(F.col("match_id").isNotNull())
        .groupBy("match_id", "account_id")
        .agg(
            F.count_if(is_attacker & is_type(KILL)).alias("kill_count"),
            F.count_if(is_death).alias("death_count"),
            F.count_if(is_picker).alias("pickup_count"),
            total(F.when(is_attacker, F.col("damage"))).alias("damage_dealt"),
            total(F.when(is_victim, F.col("damage"))).alias("damage_taken"),
            F.min(F.when(is_death, parse_micros("event_time"))).alias("death_micros"),
        )
    )


def scoreboards(events: DataFrame) -> DataFrame:
    """Return each account's totals per match, with a `placement` ranked by survival time.

    Placements are computed over distinct death times to avoid sorting a very large match, or its
    many survivors, in a single task.
    """
    player_totals = materialize(player_match_totals(events))
    placement_keys = ["match_id", "death_micros"]
    # Negating the time sorts later deaths first. Survivors have a null time and sort ahead of all deaths.
    sort_key = -F.col("death_micros")
    survival_order = BlockedOrder(["match_id"], floor_to(sort_key, HOUR), [sort_key])
    placements = with_preceding_sum(
        player_totals.groupBy(*placement_keys).count(),
        "ahead",
        F.col("count"),
        survival_order,
    )
    return null_safe_join(player_totals, placements, placement_keys).select(
        *player_totals.drop("death_micros").columns,
        micros_to_timestamp_ntz("death_micros").alias("death_time"),
        (F.col("ahead") + 1).cast("int").alias("placement"),
    )


def concurrent_matches(events: DataFrame) -> DataFrame:
    """Count running, started and peak concurrent matches for each hour with a running match.

    A match runs from its earliest valid start time up to its earliest valid end time. A sweep line
    over starts and ends needs only two rows per match, regardless of its duration.
    """
    event_micros = parse_micros("event_time")
    intervals = (
        events.filter(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(
            F.min(F.when(is_type(MATCH_START), event_micros)).alias("start"),
            F.min(F.when(is_type(MATCH_END), event_micros)).alias("end"),
        )
        .filter(F.col("start") < F.col("end"))
    )
    changes = materialize(
        intervals.select(
            F.posexplode(F.array("start", "end")).alias("is_end", "micros")
        )
        .groupBy("micros")
        .agg(
            F.sum(1 - F.col("is_end")).alias("started"), F.sum("is_end").alias("ended")
        )
    )
    net_change = F.col("started") - F.col("ended")
    concurrency = with_preceding_sum(
        changes,
        "before",
        net_change,
        BlockedOrder([], floor_to("micros", MINUTE), ["micros"]),
    )
    hour = floor_to("micros", HOUR)
    still_running = F.col("before") - zero_if_null(
        F.when(F.col("micros") == hour, F.col("ended"))
    )
    hourly_counts = concurrency.groupBy(hour.alias("hour")).agg(
        F.min_by(still_running, "micros").alias("opening"),
        F.sum("started").alias("started"),
        F.max(F.col("before") + net_change).alias("highest"),
        F.max_by(F.col("before") + net_change, "micros").alias("closing"),
    )
    return _fill_missing_hours(hourly_counts).filter(F.col("running_matches") > 0)


def _fill_missing_hours(hourly_counts: DataFrame) -> DataFrame:
    """Forward-fill each hour's closing match count into the following hours with no starts or ends."""
    hour = F.col("hour")
    closing_count = F.col("closing")
    gap_end_hour = F.lead(hour).over(Window.orderBy(hour)) - HOUR
    day_end_hour = F.least(F.col("day") + (DAY - HOUR), F.col("last_hour"))
    filled_hours = (
        hourly_counts.withColumn(
            "last_hour", F.when(closing_count > 0, gap_end_hour).otherwise(hour)
        )
        .withColumn("day", F.explode(F.sequence(hour, "last_hour", F.lit(DAY))))
        .withColumn(
            "each_hour", F.explode(F.sequence("day", day_end_hour, F.lit(HOUR)))
        )
    )

    def fill_if_missing(value: Column, fill_value: Column | int) -> Column:
        return F.when(F.col("each_hour") == hour, value).otherwise(fill_value)

    return filled_hours.select(
        micros_to_timestamp_ntz("each_hour").alias("hour_start"),
        fill_if_missing(F.col("opening") + F.col("started"), closing_count).alias(
            "running_matches"
        ),
        fill_if_missing(F.col("started"), 0).alias("started_matches"),
        fill_if_missing(F.greatest("opening", "highest"), closing_count).alias(
            "peak_matches"
        ),
    )
