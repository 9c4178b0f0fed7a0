"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` holds all values of a group in one task's memory. Here, a first pass bounds
each quantile using a sketch with a guaranteed rank error. The second pass only counts the values
below the lower bound and sorts the distinct values within the bounds, about 0.1% of the group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.joins import join_on_keys
from chartlake.storage.scratch import materialize

_INFINITY = float("inf")
# Half-width of the bounding interval, in units of the sketch's rank error. One unit covers that
# error and two cover rounding to integer ranks, for groups larger than the sketch's accuracy.
_MARGIN = 4


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probabilities: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per group that has a non-null value, with a column for each named quantile.

    Quantiles are linearly interpolated at position ``probability * (n - 1)`` of the sorted values.
    ``df`` is scanned twice. ``accuracy`` sets the width of the bounds and never affects the result.
    """
    values = df.select(*keys, value.cast("double").alias("value")).dropna(
        subset="value"
    )
    clamped = F.when(F.col("value") < F.col("low"), -_INFINITY).otherwise(
        F.col("value")
    )
    # Materialise the bounds so Spark knows their size and can broadcast them if groups are few.
    bounds = materialize(_estimate_bounds(values, keys, probabilities, accuracy))
    histogram = (
        join_on_keys(values, bounds, keys)
        .filter(F.col("value") <= F.col("high"))
        .groupBy(*keys, "quantile", "position", clamped.alias("value"))
        .count()
    )
    value_window = Window.partitionBy(*keys, "quantile").orderBy("value")
    ranked = histogram.withColumn("values_through", F.sum("count").over(value_window))
    return ranked.groupBy(*keys).agg(
        *(_interpolate(name).alias(name) for name in probabilities)
    )


def _estimate_bounds(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    margin = _MARGIN / accuracy
    bound_probs = [
        bound_prob
        for probability in probabilities.values()
        for bound_prob in (
            max(probability - margin, 0.0),
            min(probability + margin, 1.0),
        )
    ]
    approx_quantiles = values.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.percentile_approx("value", bound_probs, accuracy).alias("edges"),
    )
    is_large = F.col("size") > accuracy
    bound_values = F.col("edges")
    bounds = [
        F.struct(
            F.lit(name).alias("quantile"),
            ((F.col("size") - 1) * float(probability)).alias("position"),
            F.when(is_large, bound_values[2 * index])
            .otherwise(-_INFINITY)
            .alias("low"),
            F.when(is_large, bound_values[2 * index + 1])
            .otherwise(_INFINITY)
            .alias("high"),
        )
        for index, (name, probability) in enumerate(probabilities.items())
    ]
    return approx_quantiles.select(*keys, F.inline(F.array(*bounds)))


def _interpolate(quantile_name: str) -> Column:
    is_target = F.col("quantile") == quantile_name
    position = F.col("position")

    def value_at(index: Column) -> Column:
        return F.min(
            F.when(is_target & (F.col("values_through") > index), F.col("value"))
        )

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(
        F.when(is_target, position - F.floor(position))
    )
