"""Archive of historical stream rows for joining with late-arriving records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.functions.times import HOUR, floor_to, explode_time_buckets
from arenalake.sources.table import Progress, Table


class HourlyArchive:
    """An append-only table partitioned by the hour of its `micros` timestamp column.

    Without a watermark, the full history must be retained. Parquet stores it far more cheaply than a
    state store, and each micro-batch lists and reads only the hourly partitions it needs.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.table = Table(
            spark, path, f"{schema}, micros bigint, hour_start bigint", "hour_start"
        )

    def add(self, df: DataFrame, progress: Progress) -> None:
        with_hour = df.withColumn("hour_start", floor_to("micros", HOUR))
        self.table.append(with_hour.hint("rebalance", "hour_start"), progress)

    def during(self, intervals: DataFrame, start: Column, end: Column) -> DataFrame:
        """Return a superset of the archived rows between `start` and `end` of any row in `intervals`."""
        hours = intervals.select(
            explode_time_buckets(start, end, HOUR).alias("hour_start")
        )
        min_start, max_end = intervals.agg(F.min(start), F.max(end)).first()
        return (
            self.table.read_partitions_of(hours)
            .filter(F.col("micros").between(min_start, max_end))
            .drop("hour_start")
        )
