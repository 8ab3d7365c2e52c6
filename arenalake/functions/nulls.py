"""Null-check predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_present(*columns: Column | str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this can be pushed down to the Parquet scan."""
    return reduce(and_, map(F.isnotnull, columns))
