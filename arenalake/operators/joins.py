"""Joins that stay parallel when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.functions.nulls import all_present
from arenalake.functions.times import floor_to

# A broadcast hash table with this many rows of a few numeric columns takes tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def broadcast_if_small(df: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known upper bound, `max_row_count`, is small."""
    return F.broadcast(df) if max_row_count <= MAX_BROADCAST_KEYS else df


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join `left` to `right` on identically named key columns using null-safe equality.

    If null keys should not match, filter them out of `right` first.

    Adaptive query execution broadcasts a side that turns out to be small and otherwise splits skewed
    partitions, but only if neither of the join's shuffles is shared. A plain equi-join shares them with
    an adjacent aggregation on the same keys, which prevents splitting. A null-safe join hashes its
    keys differently, so it always remains eligible.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose keys occur in `right`, using null-safe equality."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose keys do not occur in `right`, using null-safe equality."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")


def join_preceding(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    width: int,
) -> DataFrame:
    """Range join each `left` row to the `right` rows with the same non-null key 0 to `width` before it.

    Time is bucketed by `width` and the bucket is added to the join key, so each row is compared with
    only two buckets, however long the history of its key is.
    """
    bucket = floor_to(left_time_col, width)
    probes = left.filter(all_present(*keys, left_time_col))
    probes = probes.withColumn("_slot", F.explode(F.array(bucket - width, bucket)))
    bucketed = right.filter(all_present(*keys, right_time_col))
    bucketed = bucketed.withColumn("_slot", floor_to(right_time_col, width))
    is_in_range = (F.col(left_time_col) - F.col(right_time_col)).between(0, width)
    return null_safe_join(
        probes, bucketed, [*keys, "_slot"], "inner", is_in_range
    ).drop("_slot")
