"""Forecast view counts per video and per category."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.analytics.per_video import filter_with_video_id
from chartlake.functions.dates import date_literal, hours_between, utc_midnight
from chartlake.models.training import clip, fit_linear, last_training_date
from chartlake.sources.items import newest_date
from chartlake.storage.scratch import materialize

# Daily log growth is clipped to this range, so that view count corrections and viral spikes
# do not distort the fit.
_GROWTH_RANGE = (-0.1, 1.5)


def next_day_views(entries: DataFrame) -> DataFrame:
    """Predict each video's next-day views for the held-out dates where actuals are available.

    A linear model predicts daily growth from the latest growth and the video's age.
    """
    is_held_out = F.col("ingestion_date") >= last_training_date(entries)
    examples = materialize(_build_growth_examples(entries))
    train_df = examples.filter(~is_held_out)
    predicted_growth = F.lit(0.0)
    if not train_df.isEmpty():
        actual_growth = clip(
            F.log(F.col("actual_next_views") / F.col("view_count")), *_GROWTH_RANGE
        )
        regression = LinearRegression(solver="normal", regParam=1e-4)
        predicted_growth = fit_linear(
            regression, train_df, _build_growth_features(), actual_growth
        )
    return examples.filter(is_held_out).select(
        "video_id",
        "ingestion_date",
        "view_count",
        "actual_next_views",
        (F.col("view_count") * F.exp(clip(predicted_growth, *_GROWTH_RANGE))).alias(
            "predicted_next_views"
        ),
    )


def category_trends(
    entries: DataFrame, horizon: int = 7, min_points: int = 7
) -> DataFrame:
    """Forecast daily views per region and category by extrapolating a fitted exponential trend."""
    latest_date = date_literal(newest_date(entries))
    series_keys = ["region_code", "category_name"]
    day_offset = F.datediff("ingestion_date", latest_date)
    log_views = F.log1p("views")
    trends = (
        entries.filter(F.col("category_name").isNotNull())
        .groupBy(*series_keys, "ingestion_date")
        .agg(F.sum("view_count").alias("views"))
        .groupBy(series_keys)
        .agg(
            F.count("views").cast("int").alias("fitted_days"),
            F.regr_slope(log_views, day_offset).alias("slope"),
            F.regr_intercept(log_views, day_offset).alias("intercept"),
        )
        .filter(F.col("fitted_days") >= min_points)
    )
    forecast = F.expm1(F.col("intercept") + F.col("slope") * F.col("ahead"))
    return trends.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).select(
        *series_keys,
        F.date_add(latest_date, "ahead").alias("forecast_date"),
        "fitted_days",
        F.exp("slope").alias("daily_factor"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_views"),
    )


def _build_growth_examples(entries: DataFrame) -> DataFrame:
    """Build a row per video and date that has next-day views. Only the target uses future data."""
    video_window = Window.partitionBy("video_id").orderBy("ingestion_date")
    date = F.col("ingestion_date")
    views = F.col("view_count")
    daily_views = (
        filter_with_video_id(entries)
        .groupBy("video_id", "ingestion_date")
        .agg(
            F.max("view_count").alias("view_count"),
            F.max("run_ts").alias("seen_at"),
            F.min("publish_timestamp").alias("published_at"),
        )
        .filter(views > 0)
    )
    is_listed_next_day = F.lead(date).over(video_window) == F.date_add(date, 1)
    days_since_previous = F.datediff(date, F.lag(date).over(video_window))
    return daily_views.select(
        "video_id",
        date,
        views,
        F.when(is_listed_next_day, F.lead(views).over(video_window)).alias(
            "actual_next_views"
        ),
        (F.log(views / F.lag(views).over(video_window)) / days_since_previous).alias(
            "last_growth"
        ),
        F.datediff(date, F.min(date).over(video_window)).alias("days_trending"),
        (hours_between(F.col("published_at"), F.col("seen_at")) / 24).alias(
            "days_online"
        ),
        (hours_between(utc_midnight(date), F.col("seen_at")) / 24).alias("time_of_day"),
    ).filter(F.col("actual_next_views").isNotNull())


def _build_growth_features() -> dict[str, Column]:
    last_growth = clip(F.col("last_growth"), *_GROWTH_RANGE)
    freshness = 1 / (1 + F.col("days_trending"))
    days_online = F.greatest(
        F.coalesce("days_online", F.col("days_trending") + 1), F.lit(0)
    )
    # A view count snapshot taken later in the day leaves less time until the next snapshot.
    time_of_day = F.col("time_of_day")
    return {
        "last_growth": last_growth,
        "is_first_day": last_growth.isNull(),
        "freshness": freshness,
        "freshness_squared": freshness * freshness,
        "youth": 1 / (1 + days_online),
        "growth_while_fresh": last_growth * freshness,
        "time_of_day": time_of_day,
        "late_while_fresh": time_of_day * freshness,
        "late_while_growing": time_of_day * last_growth,
    }
