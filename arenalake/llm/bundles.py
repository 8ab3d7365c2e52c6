"""Pack a document's columns into a struct so any schema can pass through text transformations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_columns() -> Column:
    """Pack all columns into a `bundle` struct, blanking `text` because it is passed as a separate column."""
    return F.struct("*").withField("text", F.lit("")).alias("bundle")


def unpack_columns(df: DataFrame) -> DataFrame:
    """Expand `bundle` into top-level columns, using the row's current `text`."""
    return df.select(
        F.col("bundle").withField("text", F.col("text")).alias("bundle")
    ).select("bundle.*")
