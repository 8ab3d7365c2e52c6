"""Exact quantiles without shuffling all of a group's values to one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.numbers import zero_if_null
from arenalake.operators.joins import null_safe_join

_BINS_PER_LOG_UNIT = 2048
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: Column, value_bin: Column, ranks: Column
) -> DataFrame:
    """Select order statistics: one row of (keys, `size`, `rank`, `value`) per requested rank.

    `ranks` is an array of 1-based ranks computed from the group's `size`. `value_bin` must be
    non-decreasing in `value`. A histogram identifies the bin that contains each rank, and only the
    rows in those bins are shuffled and sorted. `df` is scanned twice.
    """
    binned = df.select(*keys, value.alias("value"), value_bin.alias("_bin"))
    group_window = Window.partitionBy(*keys)
    count_below_bin = F.sum("count").over(
        group_window.orderBy("_bin").rowsBetween(*_PRECEDING_ROWS)
    )
    target_bins = (
        binned.groupBy(*keys, "_bin")
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(group_window),
                "_below": zero_if_null(count_below_bin),
            }
        )
        .withColumn("rank", F.explode(F.array_distinct(ranks)))
        .filter((F.col("rank") - F.col("_below")).between(1, F.col("count")))
        .drop("count")
    )
    bin_window = (
        Window.partitionBy(*keys, "rank").orderBy("value").rowsBetween(*_PRECEDING_ROWS)
    )
    return (
        null_safe_join(binned, target_bins, [*keys, "_bin"], "inner")
        .groupBy(*keys, "size", "rank", "_below", "value")
        .count()
        .withColumn(
            "_below", F.col("_below") + zero_if_null(F.sum("count").over(bin_window))
        )
        .filter((F.col("rank") - F.col("_below")).between(1, F.col("count")))
        .select(*keys, "size", "rank", "value")
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key that has a non-null value, with one column for each named quantile.

    For n sorted values, quantile p is the linearly interpolated value at 0-based position
    p * (n - 1).
    """
    value = F.col(column)
    log_bin = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    positions = {name: p * (F.col("size") - 1) for name, p in quantiles.items()}
    ranks = [
        round_fn(position) + 1
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    order_stats = values_at_ranks(
        df.filter(value.isNotNull()), keys, value, log_bin, F.array(*ranks)
    )
    quantile_exprs = [
        _interpolate_quantile(position).alias(name)
        for name, position in positions.items()
    ]
    return order_stats.groupBy(*keys, "size").agg(*quantile_exprs).drop("size")


def _interpolate_quantile(position: Column) -> Column:
    low = F.max(F.when(F.col("rank") == F.floor(position) + 1, F.col("value")))
    high = F.max(F.when(F.col("rank") == F.ceil(position) + 1, F.col("value")))
    weight = position - F.floor(position)
    return F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)
