"""Fault injection for envelope logs, used to test the resilience of downstream jobs at full scale.

Rows are sampled by a hash of the seed and their key, so the same seed always produces the same faults.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.functions import json_text
from arenalake.functions.hashing import is_sampled_at_rate, seeded_hash
from arenalake.functions.numbers import floor_div
from arenalake.layers.silver import is_type
from arenalake.operators.sampling import flag_stratified_sample
from arenalake.schemas import ACCOUNT_FIELDS, MATCH_END, LIFECYCLE_TYPES, RECORD_ID

# Default fault rates: 3% of events with null account ids, one retry per 100 events, 5% of match ends dropped.
NULL_ID_RATE = 0.03
EVENTS_PER_RETRY = 100
LOST_END_RATE = 0.05


class LogKeys(NamedTuple):
    """The row key columns and date column of a log. Defaults match the Bronze schema."""

    identity: tuple[str, ...] = RECORD_ID
    day: str = "ingestion_date"


def is_gameplay_event() -> Column:
    """Return true for any event other than a match start or end, including events with a null type."""
    return ~F.coalesce(is_type(*LIFECYCLE_TYPES), F.lit(False))


def drop_ends(
    log: DataFrame, seed: int, keys: LogKeys = LogKeys(), rate: float = LOST_END_RATE
) -> DataFrame:
    """Drop all end events for a sample of matches. Sampling is by match id and ignores `keys`."""
    is_sampled = F.col("match_id").isNotNull() & is_sampled_at_rate(
        seeded_hash(seed, "lost ends", "match_id"), rate
    )
    return log.filter(~(F.col("event_type").eqNullSafe(MATCH_END) & is_sampled))


def blank_account_ids(
    log: DataFrame, seed: int, keys: LogKeys = LogKeys(), rate: float = NULL_ID_RATE
) -> DataFrame:
    """Set all payload account ids to null in a sample of gameplay events, flagged by `is_picked`."""
    is_sampled = is_gameplay_event() & is_sampled_at_rate(
        seeded_hash(seed, "null ids", *keys.identity), rate
    )
    null_id_payload = json_text.with_null_fields(F.col("payload"), ACCOUNT_FIELDS)
    payload = F.when(is_sampled, null_id_payload).otherwise(F.col("payload"))
    return log.withColumns({"is_picked": is_sampled, "payload": payload})


def add_retries(
    log: DataFrame,
    seed: int,
    keys: LogKeys = LogKeys(),
    events_per_retry: int = EVENTS_PER_RETRY,
) -> DataFrame:
    """Duplicate one in every `events_per_retry` gameplay events per day, flagging copies with `is_retry`."""
    flagged = flag_stratified_sample(
        log.withColumn("_in_play", is_gameplay_event()),
        "_retried",
        strata=[keys.day, "_in_play"],
        identity=keys.identity,
        quota=lambda size: F.when(F.col("_in_play"), floor_div(size, events_per_retry)),
        seed=seed,
    )
    retry_flags = F.explode(F.array_distinct(F.array(F.lit(False), "_retried")))
    return flagged.select(*log.columns, retry_flags.alias("is_retry"))


def shuffle_sort_key(log: DataFrame, seed: int, keys: LogKeys) -> Column:
    """Return a pseudorandom sort key. A retry sorts independently of its original row."""
    return seeded_hash(
        seed, "disorder", *keys.identity, *({"is_retry"} & set(log.columns))
    )


def shuffle_days(log: DataFrame, seed: int, keys: LogKeys = LogKeys()) -> DataFrame:
    """Randomize the row order within each day. Large days are split across multiple tasks."""
    return log.orderBy(keys.day, shuffle_sort_key(log, seed, keys), *keys.identity)


# Faults are applied in this order, so that retries copy events after their account ids are set to null.
FAULTS = {
    "lost-ends": drop_ends,
    "null-ids": blank_account_ids,
    "duplicates": add_retries,
    "disorder": shuffle_days,
}


def inject_faults(
    log: DataFrame, faults: Collection[str], seed: int, keys: LogKeys = LogKeys()
) -> DataFrame:
    """Apply the requested `FAULTS` to the log, keeping the flag columns they add."""
    if unknown := set(faults) - set(FAULTS):
        raise ValueError(f"unknown faults {sorted(unknown)}; there are {list(FAULTS)}")
    for name, apply_fault in FAULTS.items():
        if name in faults:
            log = apply_fault(log, seed, keys)
    return log
