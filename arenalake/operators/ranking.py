"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `top_n` rows per key in the given order, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle (`WindowGroupLimit`), so each task shuffles at
    most `top_n` rows for a hot key. Null keys form their own group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= top_n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")
