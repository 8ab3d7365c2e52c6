"""Trailing time-window sums that avoid joining each row to every row in its window.

Time is divided into buckets as wide as the window, so a window covers a prefix of the row's own bucket
and a suffix of the previous one. The prefix is a forward running sum and the suffix a backward one.
Nothing is subtracted, so one very large value cannot cause precision loss in later sums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalake.functions.nulls import all_present
from arenalake.functions.times import floor_to
from arenalake.operators.joins import null_safe_join
from arenalake.operators.unions import union_all


def trailing_sums(
    anchors_df: DataFrame,
    values_df: DataFrame,
    keys: Sequence[str],
    group_col: str,
    time_col: str,
    width: int,
) -> DataFrame:
    """Sum the rows of `values_df` from 0 to `width` before each anchor, grouped by `group_col`.

    Rows are matched on non-null `keys`, and anchors must be distinct. All remaining columns of
    `values_df` are summed, and `values_df` is read twice. Cost scales with input and output size, even
    when a key has many rows in one window.
    """
    value_cols = [
        name for name in values_df.columns if name not in (*keys, group_col, time_col)
    ]
    anchors_df, values_df = (
        df.filter(all_present(*keys, time_col)) for df in (anchors_df, values_df)
    )
    ts = F.col(time_col)
    scan_keys = [*keys, "_slot", "_forwards"]
    starts_df = (
        values_df.groupBy(*keys, group_col, floor_to(ts, width))
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
        .select(
            *keys,
            group_col,
            _explode_scan_positions(F.col("_first"), F.col("_last"), width)
        )
        .withColumnRenamed("_position", "_beginning")
    )
    probes_df = anchors_df.select("*", _explode_scan_positions(ts, ts - width, width))
    probes_df = null_safe_join(
        probes_df,
        starts_df,
        scan_keys,
        "inner",
        F.col("_beginning") <= F.col("_position"),
    )
    running_window = Window.partitionBy(*scan_keys, group_col).orderBy("_position")
    return (
        union_all(
            [
                probes_df,
                values_df.select(
                    *keys,
                    group_col,
                    *value_cols,
                    _explode_scan_positions(ts, ts, width)
                ),
            ]
        )
        .withColumns({name: F.sum(name).over(running_window) for name in value_cols})
        .filter(ts.isNotNull())
        .groupBy(*anchors_df.columns, group_col)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
    )


def _explode_scan_positions(
    forward_ts: Column, backward_ts: Column, width: int
) -> Column:
    """Generate two rows: a position in a bucket's forward scan and a position in a backward scan."""

    def build_position(ts: Column, is_forward: bool) -> Column:
        return F.struct(
            floor_to(ts, width).alias("_slot"),
            F.lit(is_forward).alias("_forwards"),
            (ts if is_forward else -ts).alias("_position"),
        )

    return F.inline(
        F.array(build_position(forward_ts, True), build_position(backward_ts, False))
    )
