"""Hash functions for deterministic sampling and content digests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PROBABILITY_RESOLUTION = 1_000_000_000
_BIN_BITS = 14


def seeded_hash(seed: int, salt: str, *key_columns: str) -> Column:
    """Return a uniformly distributed 64-bit hash of the seed, salt and key columns.

    Unlike `rand()`, the result is stable across data layouts and task retries. Hashes with
    different salts are independent.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_columns)


def hash_bin(hash_value: Column) -> Column:
    """Map a hash to one of 16,384 equally likely bins, preserving order."""
    return F.shiftright(hash_value, 64 - _BIN_BITS)


def is_sampled_at_rate(hash_value: Column, rate: float) -> Column:
    """Return true for a fraction `rate` of all hash values."""
    if not 0 <= rate <= 1:
        raise ValueError(f"a rate lies between 0 and 1, not at {rate}")
    return (
        F.pmod(hash_value, F.lit(_PROBABILITY_RESOLUTION))
        < rate * _PROBABILITY_RESOLUTION
    )


def digest(*columns: str) -> Column:
    """Return the SHA-256 of several string columns, to compare rows without shuffling their payloads."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))


def stable_uuid(namespace: str, key: Column) -> Column:
    """Derive a UUID-formatted id from the SHA-256 of a natural key, so it is stable across reruns."""
    hashed = F.sha2(F.concat(F.lit(f"{namespace}:"), key.cast("string")), 256)
    return F.regexp_replace(
        hashed, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
