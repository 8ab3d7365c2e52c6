"""A distributed Bloom filter stored as a table, so it never has to fit on one machine.

All bits for a value lie in one 64-bit word (a blocked Bloom filter; Putze, Sanders and Singler,
2007). Building the filter is then a `bit_or` per word, and probing it is a single equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.operators.joins import null_safe_join

# Allocating 16 bits per value and setting 6 gives a false positive rate of about 0.4%.
_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 6


def _word_index(column: str, word_count: Column) -> Column:
    return F.pmod(F.xxhash64(column), word_count).alias("word")


def _bit_mask(column: str) -> Column:
    hashed = F.xxhash64(F.lit("bits"), column)
    one = F.lit(1).cast("bigint")
    mask = F.lit(0).cast("bigint")
    for index in range(_BITS_PER_VALUE):
        position = F.shiftright(hashed, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, position))
    return mask


def build_bloom_filter(df: DataFrame, column: str, capacity: int) -> DataFrame:
    """Build a Bloom filter sized for `capacity` distinct values and return its non-zero words."""
    word_count = F.lit(capacity // _VALUES_PER_WORD + 1).cast("bigint")
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(_word_index(column, word_count))
        .agg(F.bit_or(_bit_mask(column)).alias("bits"))
        .withColumn("word_count", word_count)
    )


def with_membership(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a Bloom filter membership flag, with rare false positives and no false negatives."""
    first_word = bloom_filter.first()
    probes = df.select(
        "*", _word_index(column, F.lit(first_word.word_count if first_word else 1))
    )
    mask = _bit_mask(column)
    might_contain = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return null_safe_join(probes, bloom_filter, ["word"]).select(
        *df.columns, might_contain.alias(output_col)
    )
