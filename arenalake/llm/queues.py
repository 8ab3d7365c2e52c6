"""Deterministic pseudo-random ordering of documents, without sorting a whole queue in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.operators.running import BlockedOrder, with_preceding_sum


def with_queue_offset(
    df: DataFrame,
    queue_col: str,
    size_col: str,
    key_cols: Sequence[Column | str],
    row_count: int,
    seed: int,
) -> DataFrame:
    """Add `queue_offset`, the sum of `size_col` over the preceding rows in the same queue.

    Rows are ordered by a seeded hash of `key_cols`. Its leading bits partition each queue into roughly
    sqrt(`row_count`) blocks that are summed independently. The block count does not affect the result.
    """
    sort_hash = F.xxhash64(F.lit(seed), *key_cols)
    block = F.shiftright(sort_hash, 64 - max(1, row_count.bit_length() // 2))
    order = BlockedOrder([queue_col], block, [sort_hash, *key_cols])
    return with_preceding_sum(df, "queue_offset", F.col(size_col), order)
