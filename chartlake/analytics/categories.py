"""Category comparison and trend reports.

Category cardinality is bounded by the category lists, so per-date window partitions stay small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.analytics.per_video import (
    first_per_video,
    filter_with_video_id,
    latest_per_video,
    run_order,
)
from chartlake.functions.aggregates import sum_or_zero
from chartlake.functions.dates import hours_between
from chartlake.functions.parsing import duration_seconds
from chartlake.operators.joins import join_on_keys
from chartlake.operators.quantiles import exact_quantiles
from chartlake.operators.ranking import top_per_group
from chartlake.storage.scratch import materialize

# Inclusive upper bound of each duration class, in seconds; anything longer is "long".
DURATION_CLASS_LIMITS = {"live": 0, "short": 60, "medium": 1200}


def daily_share(entries: DataFrame) -> DataFrame:
    """Compute each category's daily view share, rank and day-over-day rank gain."""
    date_window = Window.partitionBy("ingestion_date")
    previous_day_window = _category_date_window().rangeBetween(-1, -1)
    return (
        _aggregate_daily_views(entries)
        .withColumn(
            "view_share",
            F.try_divide("total_views", F.sum("total_views").over(date_window)),
        )
        .withColumn(
            "view_rank", F.rank().over(date_window.orderBy(F.desc("total_views")))
        )
        .withColumn(
            "rank_gain",
            F.max("view_rank").over(previous_day_window) - F.col("view_rank"),
        )
    )


def rolling_views(entries: DataFrame) -> DataFrame:
    """Compute current and prior 7-day views per non-null category, zero-filling missing dates."""
    views_by_date = F.map_from_entries(
        F.collect_list(F.struct("ingestion_date", "total_views"))
    )
    series = (
        _aggregate_daily_views(entries)
        .groupBy("category_name")
        .agg(views_by_date.alias("views"))
    )
    global_window = Window.partitionBy()
    dates = F.map_keys("views")
    calendar = F.sequence(
        F.min(F.array_min(dates)).over(global_window),
        F.max(F.array_max(dates)).over(global_window),
    )
    filled = (
        series.withColumn("calendar", calendar)
        .filter(F.col("category_name").isNotNull())
        .withColumn("ingestion_date", F.explode("calendar"))
        .withColumn("total_views", F.try_element_at("views", "ingestion_date"))
        .fillna({"total_views": 0})
    )

    def sum_views_between(start_offset: int, end_offset: int) -> Column:
        window = _category_date_window().rangeBetween(start_offset, end_offset)
        return F.coalesce(F.sum("total_views").over(window), F.lit(0))

    return filled.select(
        "category_name",
        F.col("ingestion_date").alias("calendar_date"),
        "total_views",
        sum_views_between(-6, 0).alias("views_7d"),
        sum_views_between(-13, -7).alias("previous_7d"),
    ).withColumn("growth_ratio", F.try_divide("views_7d", "previous_7d"))


def top_videos(entries: DataFrame, count: int = 3) -> DataFrame:
    """Return the top ``count`` distinct videos by likes for each category and date."""
    group_keys = ["ingestion_date", "category_name"]
    videos = (
        filter_with_video_id(entries)
        .groupBy(*group_keys, "video_id")
        .agg(F.max("like_count").alias("like_count"))
        .filter(F.col("like_count").isNotNull())
    )
    ranked = top_per_group(
        videos, group_keys, [F.desc("like_count"), "video_id"], count
    )
    return ranked.select(*group_keys, "place", "video_id", "like_count")


def engagement(entries: DataFrame) -> DataFrame:
    """Compute likes and comments per view by category, using each viewed video's latest entry.

    High-view videos dominate the pooled rates; the median reflects the typical video.
    """
    latest = latest_per_video(
        entries, "category_name", "view_count", "like_count", "comment_count"
    )
    videos = materialize(
        latest.filter(F.col("view_count") > 0).drop("video_id", "first_date")
    )

    def pooled_rate(column: str) -> Column:
        views = F.when(F.col(column).isNotNull(), F.col("view_count").cast("double"))
        return F.sum(F.col(column).cast("double")) / F.sum(views)

    totals = videos.groupBy("category_name").agg(
        F.count("*").alias("videos"),
        F.count("like_count").alias("rated_videos"),
        pooled_rate("like_count").alias("pooled_like_rate"),
        pooled_rate("comment_count").alias("pooled_comment_rate"),
    )
    like_rate = F.col("like_count") / F.col("view_count")
    medians = exact_quantiles(
        videos, ["category_name"], like_rate, {"median_like_rate": 0.5}
    )
    return join_on_keys(totals, medians, ["category_name"], "left").select(
        "category_name",
        "videos",
        "rated_videos",
        "pooled_like_rate",
        "median_like_rate",
        "pooled_comment_rate",
    )


def duration_performance(entries: DataFrame) -> DataFrame:
    """Compute distinct videos, total duration and mean views per category and duration class."""
    videos = latest_per_video(entries, "category_name", "duration", "view_count")
    seconds = F.col("seconds")
    length_class = F.when(seconds.isNull(), "unknown")
    for name, max_seconds in DURATION_CLASS_LIMITS.items():
        length_class = length_class.when(seconds <= max_seconds, name)
    return (
        videos.withColumn("seconds", duration_seconds(F.col("duration")))
        .groupBy("category_name", length_class.otherwise("long").alias("length_class"))
        .agg(
            F.count("*").alias("videos"),
            F.sum(seconds).alias("total_seconds"),
            F.avg("view_count").alias("mean_views"),
        )
    )


def time_to_trend(entries: DataFrame) -> DataFrame:
    """Summarise the hours from publication to first chart entry by category.

    Premieres, which chart before their publish time, are counted separately.
    """
    hours = F.col("hours")
    delays = materialize(
        first_per_video(entries, "category_name", "publish_timestamp", "run_ts")
        .withColumn("hours", hours_between(F.col("publish_timestamp"), F.col("run_ts")))
        .filter(hours.isNotNull())
        .select("category_name", hours)
    )
    counts = delays.groupBy("category_name").agg(
        F.count_if(hours < 0).alias("premieres"),
        F.count_if(hours >= 0).alias("videos"),
        F.count_if(hours.between(0, 24)).alias("within_day"),
    )
    percentiles = exact_quantiles(
        delays.filter(hours >= 0),
        ["category_name"],
        hours,
        {"median_hours": 0.5, "p90_hours": 0.9},
    )
    return join_on_keys(counts, percentiles, ["category_name"], "left")


def moves(entries: DataFrame) -> DataFrame:
    """Count the videos that changed category, and their views, per date and category id pair.

    A video's cumulative views move with it, so a change appears on the dashboard as a step in
    both categories' series. Uses each video's latest entry with a non-null category per date.
    """
    latest_entry = F.max_by(F.struct("category_id", "view_count"), run_order())
    video_window = Window.partitionBy("video_id").orderBy("ingestion_date")
    return (
        filter_with_video_id(entries)
        .filter(F.col("category_id").isNotNull())
        .groupBy("video_id", "ingestion_date")
        .agg(latest_entry.alias("last"))
        .select(
            "ingestion_date",
            F.lag("last.category_id").over(video_window).alias("from_category_id"),
            F.col("last.category_id").alias("to_category_id"),
            "last.view_count",
        )
        .filter(F.col("from_category_id") != F.col("to_category_id"))
        .groupBy("ingestion_date", "from_category_id", "to_category_id")
        .agg(
            F.count("*").alias("videos"), sum_or_zero("view_count").alias("moved_views")
        )
    )


def _aggregate_daily_views(entries: DataFrame) -> DataFrame:
    grouped = entries.groupBy("ingestion_date", "category_name")
    return grouped.agg(sum_or_zero("view_count").alias("total_views"))


def _category_date_window():
    return Window.partitionBy("category_name").orderBy(F.unix_date("ingestion_date"))
