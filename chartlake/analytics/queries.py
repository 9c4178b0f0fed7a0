"""Query entry points that run each report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import (
    categories,
    channels,
    charts,
    regions,
    sketches,
    tags,
    videos,
)
from chartlake.sources.inputs import Inputs


def category_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily view share, rank and day-over-day rank gain."""
    return categories.daily_share(Inputs(spark, data_dir).named_entries())


def category_rolling_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's rolling 7-day views with the prior week for every calendar date."""
    return categories.rolling_views(Inputs(spark, data_dir).named_entries())


def top_videos_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three distinct videos by likes for each category and date."""
    return categories.top_videos(Inputs(spark, data_dir).named_entries())


def category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes and comments per view by category, counting each video once."""
    return categories.engagement(Inputs(spark, data_dir).named_entries())


def duration_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare video performance by duration class within each category."""
    return categories.duration_performance(Inputs(spark, data_dir).named_entries())


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the hours from publication to first chart entry by category."""
    return categories.time_to_trend(Inputs(spark, data_dir).named_entries())


def category_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos and views that moved between categories on each date."""
    return categories.moves(Inputs(spark, data_dir).entries())


def channel_unique_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's distinct videos, latest views and views summed across snapshots."""
    return channels.unique_reach(Inputs(spark, data_dir).entries())


def channel_leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top ten channels as of each date."""
    return channels.leaderboard_history(Inputs(spark, data_dir).entries())


def channel_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly channel concentration in each region's charts."""
    return channels.concentration(Inputs(spark, data_dir).entries())


def channel_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly channel retention, with cohorts defined by first trending week."""
    return channels.retention(Inputs(spark, data_dir).entries())


def channel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels linked by renames and shared titles."""
    return channels.identity_groups(Inputs(spark, data_dir).entries())


def approx_nearest_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each channel's approximate nearest neighbour by tag similarity."""
    return channels.nearest_competitors(Inputs(spark, data_dir).entries())


def video_daily_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the views and likes each video gained between snapshots."""
    return videos.daily_gains(Inputs(spark, data_dir).entries())


def video_view_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dates on which a video's view gain far exceeds its trailing average."""
    return videos.view_surges(Inputs(spark, data_dir).entries())


def publish_time_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trending videos by weekday and hour of publication."""
    return videos.publish_time_heatmap(Inputs(spark, data_dir).entries())


def chart_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new entries, re-entries, rank changes and exits since each chart's previous snapshot."""
    return charts.movements(Inputs(spark, data_dir).entries())


def chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each video's streaks of consecutive appearances on a chart."""
    return charts.streaks(Inputs(spark, data_dir).entries())


def chart_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long videos stay on each region's charts, accounting for right-censoring."""
    return charts.survival(Inputs(spark, data_dir).entries())


def consensus_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each date's charts into one overall top fifty."""
    return charts.consensus(Inputs(spark, data_dir).entries())


def video_region_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each video first trended, and how widely and quickly it spread."""
    return regions.spread(Inputs(spark, data_dir).entries())


def region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trending-video overlap and lead time for each pair of regions."""
    return regions.overlap(Inputs(spark, data_dir).entries())


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's video count, channel count, total views and most frequent category."""
    return tags.performance(Inputs(spark, data_dir).named_entries())


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top tags by week-over-week gain in video count."""
    return tags.rising(Inputs(spark, data_dir).entries())


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring tag pairs and compute their lift."""
    return tags.used_together(Inputs(spark, data_dir).entries())


def tag_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's centrality in the co-occurrence graph."""
    return tags.influence(Inputs(spark, data_dir).entries())


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the tag co-occurrence graph."""
    return tags.communities(Inputs(spark, data_dir).entries())


def approx_rolling_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's distinct videos and channels over a rolling 7-day window."""
    return sketches.rolling_distinct(Inputs(spark, data_dir).entries())


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view count quantiles per category and week."""
    return sketches.view_quantiles(Inputs(spark, data_dir).named_entries())


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tags on the charts, with estimated counts."""
    return sketches.frequent_tags(Inputs(spark, data_dir).entries())
