"""Shared helpers for supervised models: date-based train/test splits and model fitting."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.dates import date_literal, days_before
from chartlake.sources.items import newest_date

HELD_OUT_DAYS = 7


def last_training_date(entries: DataFrame) -> Column:
    """Return the inclusive cutoff date for training data."""
    return date_literal(days_before(newest_date(entries), HELD_OUT_DAYS))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def fit_linear(
    estimator: Estimator,
    train_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
) -> Column:
    """Fit a linear model and return its linear predictor as a column. Null features become 0."""
    values = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features.values()
    ]
    assembled = train_df.select(
        array_to_vector(F.array(*values)).alias("features"),
        label.cast("double").alias("label"),
    )
    model = estimator.fit(assembled)
    terms = (
        value * float(weight)
        for value, weight in zip(values, model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))
