"""Null-safe join used throughout the library for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *conditions: Column,
) -> DataFrame:
    """Join ``df`` to ``lookup`` using null-safe equality on ``keys`` plus any extra conditions.

    No broadcast hint is set: Spark broadcasts the lookup if it is under the session's threshold
    and shuffles otherwise. Adaptive query execution can then split a skewed key across tasks, but
    only if the join has its own shuffles. A plain join adjacent to a ``groupBy`` on the same key
    reuses that aggregation's shuffle; a null-safe join avoids this by partitioning on derived keys.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in lookup_keys.items()
    ]
    joined = df.join(
        lookup.withColumnsRenamed(lookup_keys), [*key_conditions, *conditions], how
    )
    return joined.drop(*lookup_keys.values())
