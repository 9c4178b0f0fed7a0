"""Sum aggregates with explicit null and overflow handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def checked_sum(column: str) -> Column:
    """Sum a column and raise on overflow, even with ANSI mode disabled.

    Returns null for empty or all-null input.
    """
    total = F.try_sum(column)
    overflowed = total.isNull() & (F.count(column) > 0)
    overflow_error = F.raise_error(F.lit(f"the sum of {column} overflows 64 bits"))
    return F.when(overflowed, overflow_error).otherwise(total)
