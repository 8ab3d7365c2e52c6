"""Deterministic sampling with exact sample sizes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.functions.hashing import hash_bin, seeded_hash
from arenalake.operators.joins import null_safe_join
from arenalake.operators.quantiles import values_at_ranks
from arenalake.scratch import materialize


def flag_stratified_sample(
    df: DataFrame,
    output_col: str,
    strata: Sequence[str],
    identity: Sequence[str],
    quota: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Add a flag that is true for exactly `quota(n)` of the n rows in each stratum.

    Selects the rows with the lowest seeded hashes of `identity`, which must be unique. Only the cutoff
    of each stratum is computed, which avoids sorting whole strata or shuffling the input rows.
    """
    row_hash = seeded_hash(seed, output_col, *identity)
    sort_key = F.struct(row_hash.alias("draw"), *identity)
    cutoffs_df = values_at_ranks(
        df, strata, sort_key, hash_bin(row_hash), F.array(quota(F.col("size")))
    )
    cutoffs_df = materialize(
        cutoffs_df.select(*strata, F.col("value").alias("_last_lot"))
    )
    is_sampled = F.coalesce(sort_key <= F.col("_last_lot"), F.lit(False))
    return (
        null_safe_join(df, cutoffs_df, strata)
        .withColumn(output_col, is_sampled)
        .drop("_last_lot")
    )
