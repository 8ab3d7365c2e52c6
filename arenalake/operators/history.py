"""Slowly changing dimension (SCD) Type 2 history, as-of joins and snapshot diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalake.operators.joins import null_safe_join

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"


def build_scd2_history(
    snapshots: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse snapshots, one per key and time, into versions valid over [valid_from, valid_to).

    A new version starts whenever a tracked column differs from the previous snapshot, even if it reverts
    to an earlier value. Comparisons are null-safe. Both windows share one shuffle and one sort.
    """
    key_window = Window.partitionBy(key).orderBy(time_col)
    tracked_values = F.struct(*tracked_cols)
    return (
        snapshots.withColumn(
            "_changed",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(key_window)),
        )
        .filter("_changed")
        .withColumn("valid_to", F.lead(time_col).over(key_window))
        .select(
            key,
            *tracked_cols,
            F.col(time_col).alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Left join each row to the version of its key that is valid at `time_col`.

    Versions do not overlap, so the join never duplicates rows.
    """
    as_of_time = F.col(time_col)
    valid_to = F.col("valid_to")
    is_valid = (F.col("valid_from") <= as_of_time) & (
        valid_to.isNull() | (as_of_time < valid_to)
    )
    return null_safe_join(df, versions, [key], condition=is_valid).drop(
        "valid_from", "valid_to"
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes from `before` to `after` with a `change_type`. Keys must be unique and non-null."""
    values = F.struct(*[name for name in after.columns if name not in keys])
    old, new = F.col("_old"), F.col("_new")
    change_type = (
        F.when(old.isNull(), INSERTED).when(new.isNull(), DELETED).otherwise(UPDATED)
    )
    return (
        before.select(*keys, values.alias("_old"))
        .join(after.select(*keys, values.alias("_new")), list(keys), "full")
        .filter(~old.eqNullSafe(new))
        .select(*keys, "_new.*", change_type.alias("change_type"))
    )
