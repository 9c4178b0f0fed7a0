"""Predict which videos will drop off a chart by the next day."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.analytics.per_video import filter_with_video_id
from chartlake.models.training import fit_linear, last_training_date
from chartlake.quality.reruns import CHART_DAY_KEYS
from chartlake.storage.scratch import materialize


def dropout_probabilities(entries: DataFrame) -> DataFrame:
    """Return each held-out listing's next-day dropout probability and its actual outcome.

    A logistic regression is trained on the video's rank, rank changes and time on the chart.
    """
    is_held_out = F.col("ingestion_date") >= last_training_date(entries)
    examples = materialize(_build_examples(entries))
    train_df = examples.filter(~is_held_out)
    drop_rate = train_df.agg(F.avg(F.col("dropped").cast("int"))).first()[0]
    if drop_rate in (None, 0, 1):
        # The classifier needs examples of both classes, so fall back to a constant.
        probability = F.lit(0.5 if drop_rate is None else drop_rate)
    else:
        regression = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
        log_odds = fit_linear(regression, train_df, _build_features(), F.col("dropped"))
        probability = 1 / (1 + F.exp(-log_odds))
    return examples.filter(is_held_out).select(
        *CHART_DAY_KEYS, "video_id", "dropped", probability.alias("drop_probability")
    )


def _build_examples(entries: DataFrame) -> DataFrame:
    """Build a row per listing whose chart has next-day data. Only ``dropped`` uses future data."""
    date = F.col("ingestion_date")
    rank = F.col("place")
    chart_window = Window.partitionBy("chart_id").orderBy(date)
    video_window = Window.partitionBy("chart_id", "video_id").orderBy(date)
    chart_days = (
        entries.groupBy(*CHART_DAY_KEYS)
        .agg(F.max("item_no").alias("length"))
        .select(
            *CHART_DAY_KEYS,
            # A run can be truncated, so use the running maximum length as the chart size.
            F.max("length").over(chart_window).alias("chart_size"),
            F.lead(date).over(chart_window).alias("next_delivery"),
        )
        .filter(F.col("next_delivery") == F.date_add(date, 1))
        .drop("next_delivery")
    )
    listings = (
        filter_with_video_id(entries)
        .groupBy(*CHART_DAY_KEYS, "video_id")
        .agg(F.min("item_no").cast("double").alias("place"))
        .withColumns(
            {
                "dropped": ~F.lead(date)
                .over(video_window)
                .eqNullSafe(F.date_add(date, 1)),
                "previous_place": F.lag(rank).over(video_window),
                "best_place": F.min(rank).over(video_window),
                "days_listed": F.datediff(date, F.min(date).over(video_window)),
            }
        )
    )
    return listings.join(chart_days, list(CHART_DAY_KEYS))


def _build_features() -> dict[str, Column]:
    rank = F.col("place")
    relative_rank = F.try_divide(rank, "chart_size")
    return {
        "depth": relative_rank,
        "depth_squared": relative_rank * relative_rank,
        "last_fall": F.try_divide(rank - F.col("previous_place"), "chart_size"),
        "fall_from_best": F.try_divide(rank - F.col("best_place"), "chart_size"),
        "is_new": F.col("previous_place").isNull(),
        "time_listed": F.log1p("days_listed"),
    }
