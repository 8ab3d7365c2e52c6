"""The player dimension: seasonal snapshots and the SCD Type 2 history built from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.functions.nulls import all_present
from arenalake.operators.history import build_scd2_history
from arenalake.schemas import TIERS

SNAPSHOT_KEY = ("account_id", "snapshot_date")
VERSION_KEY = ("account_id", "valid_from")


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep one snapshot per non-null account and date, choosing the greatest tier, then nickname.

    This also bounds an account's rows by the number of snapshot dates, regardless of redeliveries,
    so per-account window partitions stay small.
    """
    return (
        snapshots.filter(all_present(*SNAPSHOT_KEY))
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max(F.struct("tier", "nickname")).alias("winner"))
        .select(*SNAPSHOT_KEY, "winner.nickname", "winner.tier")
    )


def profile_history(deduped_snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account's nickname and tier."""
    return build_scd2_history(
        deduped_snapshots, "account_id", "snapshot_date", ["nickname", "tier"]
    )


def current_profiles(history: DataFrame) -> DataFrame:
    """Return the `nickname` and `current_tier` from each account's current profile."""
    tier = F.col("tier").alias("current_tier")
    return history.filter("is_current").select("account_id", "nickname", tier)


def tier_level(tier_col: str) -> Column:
    """Return a tier's level, starting at 0 for the lowest, or null for an unknown tier."""
    position = F.array_position(F.lit(list(TIERS)), F.col(tier_col))
    return F.when(position > 0, position - 1).cast("int")
