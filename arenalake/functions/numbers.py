"""Arithmetic helpers for null handling, safe division and integer division."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the values, returning zero instead of null when there are none."""
    return zero_if_null(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0.0 if the denominator is zero or either input is null."""
    return zero_if_null(F.try_divide(numerator, denominator))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide a count by `divisor`, rounding down. Exact over the entire bigint range."""
    return F.call_function("div", value, F.lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide a count by `divisor`, rounding up."""
    return floor_div(value + (divisor - 1), divisor)
