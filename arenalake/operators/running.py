"""Running sums, maxima and row numbers for groups too large for a single task.

A window partitioned by key sorts each group in one task. To avoid this, each group is split into
ordered blocks that are scanned independently. Only one summary row per block goes through a window
over the whole group, which gives each block the aggregate of all preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from arenalake.functions.numbers import zero_if_null
from arenalake.scratch import materialize, materialize_with_metrics, release

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
# Use several blocks per task to balance the load when blocks are hash-partitioned.
_BLOCKS_PER_TASK = 8
_SAMPLES_PER_BLOCK = 20


@dataclass(frozen=True)
class BlockedOrder:
    """Sort order of the rows within each key: by `block` first, then by `within`.

    `block` should be a coarser form of the sort key, such as a timestamp truncated to the hour, so
    that both the block size and the number of blocks per key stay small.
    """

    keys: Sequence[str]
    block: Column
    within: Sequence[Column | str]


def materialize_range_blocks(df: DataFrame, column: str) -> DataFrame:
    """Add a `block` index that increases with a column that has no natural buckets, such as a name.

    Spark samples the column to pick balanced ranges. The result is materialized to keep the boundaries stable.
    """
    return materialize(
        df.repartitionByRange(column).withColumn("block", F.spark_partition_id())
    )


def assign_range_blocks(df: DataFrame, column: str) -> DataFrame:
    """Add a `block` index that increases with a column, without shuffling or materializing wide rows.

    Range boundaries come from a sample of the column, sized by the number of shuffle partitions. They
    are embedded in the plan as literals, so a row gets the same block on every evaluation.
    """
    num_blocks = _BLOCKS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    values_df, metrics = materialize_with_metrics(df.select(column), count=F.count("*"))
    sample_df = values_df.sample(
        min(1.0, num_blocks * _SAMPLES_PER_BLOCK / max(metrics["count"], 1)), seed=0
    )
    bounds_expr = F.filter(
        F.sort_array(F.collect_list(column)),
        lambda _, i: (i + 1) % _SAMPLES_PER_BLOCK == 0,
    )
    bounds_json, num_bounds = sample_df.agg(
        F.to_json(bounds_expr), F.size(bounds_expr)
    ).first()
    release(values_df)
    bounds = F.from_json(
        F.lit(bounds_json), ArrayType(values_df.schema[column].dataType)
    )

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= F.col(column), index + step
        ).otherwise(index)

    # Binary search for the number of boundaries less than or equal to the value.
    steps = [2**power for power in reversed(range(max(num_bounds, 1).bit_length()))]
    return df.withColumn("block", F.aggregate(F.lit(steps), F.lit(0), advance_index))


def with_preceding_sum(
    df: DataFrame, output_col: str, value: Column, order: BlockedOrder
) -> DataFrame:
    """Add the sum of `value` over the preceding rows of each key, or 0 for the first row."""
    return _with_preceding_aggregate(
        df,
        output_col,
        value,
        order,
        F.sum,
        lambda a, b: zero_if_null(a) + zero_if_null(b),
    )


def with_preceding_max(
    df: DataFrame, output_col: str, value: Column, order: BlockedOrder
) -> DataFrame:
    """Add the maximum `value` over the preceding rows of each key, or null if there is none."""
    return _with_preceding_aggregate(df, output_col, value, order, F.max, F.greatest)


def with_row_number(df: DataFrame, output_col: str, order: BlockedOrder) -> DataFrame:
    """Add a 1-based bigint row number within each key."""
    return with_preceding_sum(df, output_col, F.lit(1), order).withColumn(
        output_col, F.col(output_col) + 1
    )


def _with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: BlockedOrder,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # A single struct column makes the join null-safe and lets it share a shuffle with the window.
    blocked_df = df.withColumn(
        "_block", F.struct(*order.keys, order.block.alias("_index"))
    )
    block_window = (
        Window.partitionBy("_block")
        .orderBy(*order.within)
        .rowsBetween(*_PRECEDING_ROWS)
    )
    cross_block_window = (
        Window.partitionBy(*[F.col("_block")[key] for key in order.keys])
        .orderBy("_block._index")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    block_prefix_df = (
        blocked_df.groupBy("_block")
        .agg(aggregate(value).alias("_summary"))
        .select(
            "_block",
            aggregate(F.col("_summary")).over(cross_block_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        blocked_df.withColumn("_inside", aggregate(value).over(block_window))
        .join(block_prefix_df, "_block", "left")
        .select(
            *df.columns, combine(F.col("_carried"), F.col("_inside")).alias(output_col)
        )
    )
