"""Top-k selection. Each task applies the limit before the shuffle, so large groups stay cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 1-based rank in the ``place`` column.

    Spark plans this as a partial and a final ``WindowGroupLimit``, for counts up to 1000.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= count)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group in the given sort order."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def top_overall(df: DataFrame, order_by: SortOrder, count: int) -> DataFrame:
    """Return the top ``count`` rows overall, with a 1-based rank in the ``place`` column."""
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
