"""Detect hourly volume anomalies and estimate how many records a watermark would drop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.numbers import zero_if_null, safe_divide
from arenalake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    parse_micros,
    explode_time_buckets,
)
from arenalake.operators.joins import null_safe_join
from arenalake.operators.running import BlockedOrder, with_preceding_max
from arenalake.scratch import materialize

BASELINE_DAYS = 7
ANOMALY_FACTOR = 2
WATERMARK_MINUTES = (1, 10, 60, 6 * 60, 12 * 60, 24 * 60, 3 * 24 * 60, 7 * 24 * 60)


def hourly_volume(bronze: DataFrame) -> DataFrame:
    """Return `record_count`, `usual_count` and `status` for every hour from the first record to the last.

    The baseline, `usual_count`, is the lower median for the same hour over the previous seven days with
    records in that hour, or null if there are none. Skipping empty hours keeps outages out of the baseline.
    The status is the first that applies: silent (no records), unknown (no baseline), low (under half the
    baseline), high (over twice the baseline) or normal. Each window partition has one row per day.
    """
    hourly_counts = materialize(
        bronze.groupBy(
            floor_to(F.unix_micros("kafka_timestamp"), HOUR).alias("hour")
        ).count()
    )
    hours = explode_time_buckets(
        F.greatest("day", "first"), F.least(F.col("day") + DAY - 1, "last"), HOUR
    )
    calendar = (
        hourly_counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .withColumn("day", explode_time_buckets("first", "last", DAY))
        .select(hours.alias("hour"))
    )
    same_hour_window = Window.partitionBy(F.pmod("hour", F.lit(DAY))).orderBy("hour")
    recent_counts = F.sort_array(
        F.collect_list("count").over(same_hour_window.rowsBetween(1 - BASELINE_DAYS, 0))
    )
    medians = hourly_counts.withColumn(
        "median", F.get(recent_counts, F.shiftright(F.size(recent_counts) - 1, 1))
    )
    prior_days_window = same_hour_window.rowsBetween(Window.unboundedPreceding, -1)
    observed = F.col("record_count")
    baseline = F.col("usual_count")
    status = (
        F.when(observed == 0, "silent")
        .when(baseline.isNull(), "unknown")
        .when(observed * ANOMALY_FACTOR < baseline, "low")
        .when(observed > baseline * ANOMALY_FACTOR, "high")
        .otherwise("normal")
    )
    return (
        calendar.join(medians, "hour", "left")
        .select(
            F.timestamp_micros("hour").alias("hour_start"),
            zero_if_null("count").alias("record_count"),
            F.last("median", ignorenulls=True)
            .over(prior_days_window)
            .alias("usual_count"),
        )
        .withColumn("status", status)
    )


def estimate_watermark_drops(
    bronze: DataFrame, delays: Sequence[int] = WATERMARK_MINUTES
) -> DataFrame:
    """Estimate how many deliveries a stream would drop for each watermark delay, given in minutes.

    Assumes one micro-batch per minute. `dropped_count` counts records more than the delay behind the
    maximum event time of earlier batches. `late_count` counts records whose lag from event time to broker
    arrival exceeds the delay. If the former is much higher, a clock running ahead is advancing the watermark.
    """
    delivery_micros = F.unix_micros("kafka_timestamp")
    deliveries = bronze.select(
        floor_to(delivery_micros, MINUTE).alias("batch"),
        delivery_micros.alias("delivered"),
        parse_micros("event_time").alias("happened"),
    )
    batches = materialize(
        deliveries.groupBy("batch").agg(F.max("happened").alias("latest"))
    )
    batch_order = BlockedOrder([], floor_to("batch", DAY), ["batch"])
    max_event_times = with_preceding_max(
        batches, "event_clock", F.col("latest"), batch_order
    )

    def count_late(reference_column: str, minutes: int) -> Column:
        return F.count_if(
            F.col(reference_column) - F.col("happened") > minutes * MINUTE
        )

    delay_metrics = [
        F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.count("happened").alias("row_count"),
            count_late("delivered", minutes).alias("late_count"),
            count_late("event_clock", minutes).alias("dropped_count"),
        )
        for minutes in delays
    ]
    return (
        null_safe_join(deliveries, max_event_times, ["batch"])
        .agg(F.array(*delay_metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("dropped_share", safe_divide("dropped_count", "row_count"))
    )
