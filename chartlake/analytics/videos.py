"""Video reports: daily growth, view surges and publish times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.analytics.per_video import (
    filter_with_video_id,
    latest_per_video,
    run_order,
)
from chartlake.functions.dates import utc_date, utc_hour
from chartlake.operators.quantiles import exact_quantiles
from chartlake.storage.scratch import materialize


def daily_gains(entries: DataFrame) -> DataFrame:
    """Return each video's latest counts per date and the gains since its previous listed date.

    Gains are negative when the source revised a count downwards.
    """
    valid_views_order = F.when(F.col("view_count").isNotNull(), run_order())
    daily_counts = (
        filter_with_video_id(entries)
        .groupBy("video_id", "ingestion_date")
        .agg(
            F.max_by(F.struct("view_count", "like_count"), valid_views_order).alias(
                "last"
            )
        )
        .filter(F.col("last").isNotNull())
        .select("video_id", "ingestion_date", "last.*")
    )

    def previous_value(column: str) -> Column:
        return F.lag(column).over(
            Window.partitionBy("video_id").orderBy("ingestion_date")
        )

    return daily_counts.withColumns(
        {
            "days_since": F.datediff(
                "ingestion_date", previous_value("ingestion_date")
            ),
            "view_gain": F.col("view_count") - previous_value("view_count"),
            "like_gain": F.col("like_count") - previous_value("like_count"),
        }
    ).withColumn("views_per_day", F.col("view_gain") / F.col("days_since"))


def view_surges(
    entries: DataFrame, factor: int = 3, baseline_days: int = 3
) -> DataFrame:
    """Detect dates on which a video's view gain exceeds ``factor`` times its trailing average."""
    video_window = Window.partitionBy("video_id").orderBy("day")
    baseline_window = video_window.rangeBetween(-baseline_days, -1)
    is_consecutive_day = F.lag("day").over(video_window) == F.col("day") - 1
    view_gain = F.when(
        is_consecutive_day, F.col("level") - F.lag("level").over(video_window)
    )
    gains = (
        filter_with_video_id(entries)
        .groupBy("video_id", "ingestion_date")
        .agg(F.max("view_count").alias("level"))
        .withColumn("day", F.unix_date("ingestion_date"))
        .withColumn("view_gain", view_gain)
    )
    # Compare integers: rounding in the mean could misclassify a gain exactly at the threshold.
    decimal_gain = F.col("view_gain").cast("decimal(20, 0)")
    baseline_sum = F.col("gained_before")
    baseline_count = F.col("baseline_days")
    return (
        gains.withColumns(
            {
                "gained_before": F.sum(decimal_gain).over(baseline_window),
                "baseline_days": F.count("view_gain").over(baseline_window).cast("int"),
            }
        )
        .filter(
            (baseline_sum > 0) & (decimal_gain * baseline_count > baseline_sum * factor)
        )
        .withColumn("baseline_gain", baseline_sum.cast("double") / baseline_count)
        .select(
            "video_id", "ingestion_date", "view_gain", "baseline_gain", "baseline_days"
        )
    )


def publish_time_heatmap(entries: DataFrame) -> DataFrame:
    """Compute video count and median views for all 168 UTC publish hours; weekday 1 is Monday."""
    publish_ts = F.col("publish_timestamp")
    hour_of_week = F.weekday(utc_date(publish_ts)) * 24 + utc_hour(publish_ts)
    videos = materialize(
        latest_per_video(entries, "publish_timestamp", "view_count")
        .filter(publish_ts.isNotNull())
        .select(hour_of_week.alias("cell"), "view_count")
    )
    cells = entries.sparkSession.range(7 * 24, numPartitions=1).toDF("cell")
    medians = exact_quantiles(
        videos, ["cell"], F.col("view_count"), {"median_views": 0.5}
    )
    return (
        cells.join(videos.groupBy("cell").count(), "cell", "left")
        .join(medians, "cell", "left")
        .select(
            (F.floor(F.col("cell") / 24) + 1).cast("int").alias("publish_weekday"),
            (F.col("cell") % 24).cast("int").alias("publish_hour"),
            F.coalesce("count", F.lit(0)).alias("videos"),
            "median_views",
        )
    )
