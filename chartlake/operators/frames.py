"""Driver-side helpers for caching, running concurrent actions and collecting small results."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently so that executors stay busy while one commits.

    Returns results in input order. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def max_value(df: DataFrame, column: Column | str) -> Any:
    """Return a column's maximum, or ``None``. Filtering on it as a literal enables file pruning."""
    return df.agg(F.max(column)).first()[0]


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a scan predicate that restricts ``column`` to its min/max range in ``df``."""
    return F.col(column).between(*df.agg(F.min(column), F.max(column)).first())


def distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect sorted distinct non-null values of a low-cardinality column, e.g. date or region."""
    values = (row[0] for row in df.select(column).distinct().collect())
    return sorted(value for value in values if value is not None)
