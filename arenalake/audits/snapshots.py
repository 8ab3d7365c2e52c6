"""Audit profile snapshots for data quality issues and rows excluded from the profile history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.functions.nulls import all_present
from arenalake.functions.numbers import total
from arenalake.layers.profiles import SNAPSHOT_KEY, tier_level


def snapshot_quality_counts(snapshots: DataFrame) -> DataFrame:
    """Count the retained, duplicate and null-key rows for each snapshot date.

    Among retained snapshots, `conflict_count` counts those with a conflicting duplicate and
    `odd_tier_count` counts those with a missing or unknown tier.
    """
    profile = F.struct("tier", "nickname")
    has_valid_key = all_present(*SNAPSHOT_KEY)
    return (
        snapshots.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.max(profile).alias("kept"),
            F.min(profile).alias("least"),
        )
        .groupBy("snapshot_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_if(has_valid_key).alias("kept_count"),
            total(F.when(has_valid_key, F.col("rows") - 1)).alias("surplus_count"),
            total(F.when(~has_valid_key, F.col("rows"))).alias("unusable_count"),
            F.count_if(has_valid_key & (F.col("kept") != F.col("least"))).alias(
                "conflict_count"
            ),
            F.count_if(has_valid_key & tier_level("kept.tier").isNull()).alias(
                "odd_tier_count"
            ),
        )
    )
