"""Streaming data quality monitoring for malformed and late records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.functions.nulls import all_present
from arenalake.functions.times import HOUR, MINUTE, floor_to, utc_date
from arenalake.layers.envelopes import decode_records, delivery_lag
from arenalake.schemas import REQUIRED_FIELDS
from arenalake.sources.table import KeyedTable, Progress
from arenalake.streaming.runner import StreamJob

HOURLY_METRICS_SCHEMA = (
    "hour_start timestamp, record_count bigint, broken_count bigint, late_count bigint, "
    "is_alert boolean, hour_date date"
)
LATENESS_THRESHOLD = 10 * MINUTE
MAX_BROKEN_PERCENT = 2
MAX_LATE_PERCENT = 10


class LiveQualityAlerts(StreamJob):
    """Maintains hourly quality metrics by broker time, with one alert per hour that exceeds a threshold.

    An alert is deleted if later records bring its hour back within the thresholds. This job sends no
    notifications; downstream alerting should read the `alerts` table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.hours = KeyedTable(
            spark, f"{folder}/hours", HOURLY_METRICS_SCHEMA, ["hour_start"], "hour_date"
        )
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            HOURLY_METRICS_SCHEMA,
            ["hour_start"],
            "hour_date",
        )
        super().__init__(folder, self.hours, self.alerts)

    def changes(self, records: DataFrame) -> DataFrame:
        hour = F.timestamp_micros(floor_to(F.unix_micros("kafka_timestamp"), HOUR))
        malformed_rate_exceeded = (
            F.col("broken_count") * 100 > F.col("record_count") * MAX_BROKEN_PERCENT
        )
        late_rate_exceeded = (
            F.col("late_count") * 100 > F.col("record_count") * MAX_LATE_PERCENT
        )
        return (
            decode_records(records)
            .groupBy(hour.alias("hour_start"))
            .agg(
                F.count("*").alias("record_count"),
                F.count_if(~all_present(*REQUIRED_FIELDS)).alias("broken_count"),
                F.count_if(delivery_lag() > LATENESS_THRESHOLD).alias("late_count"),
            )
            .withColumn("is_alert", malformed_rate_exceeded | late_rate_exceeded)
            .withColumn("hour_date", utc_date(F.unix_micros("hour_start")))
        )

    def apply(self, metrics: DataFrame, progress: Progress) -> None:
        self.hours.upsert(metrics, progress)
        self.alerts.upsert(
            metrics.filter("is_alert"), progress, deleted=metrics.filter("not is_alert")
        )

    def read(self) -> DataFrame:
        """Return the metrics for every hour, including hours without an alert."""
        return self.hours.read().drop("hour_date")
