"""Stream all available input from a data directory into a scratch lake and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.plans.incremental import ChannelTotals, CurrentVideos
from chartlake.sources.inputs import Inputs
from chartlake.storage.lake import Lake
from chartlake.storage.running import IncrementalTable
from chartlake.streaming import categories, fetches, health, jobs, tables
from chartlake.streaming.runner import await_streams


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshot files into silver, then aggregate it by date, chart and category."""
    lake = Lake.scratch(spark)
    await_streams(*jobs.start_silver(lake, Inputs(spark, data_dir)))
    return (
        lake.silver.read()
        .groupBy("ingestion_date", "chart_id", "category_name")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("view_count").alias("total_views"),
            F.sum("like_count").alias("total_likes"),
        )
    )


def stream_page_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble runs from a stream of pages, emitting each run once it is known to have ended."""
    lake = Lake.scratch(spark)
    await_streams(*jobs.start_ended_runs(lake, Inputs(spark, data_dir)))
    return fetches.ended_runs(lake).read().drop("batch_id", "segment")


def stream_stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match started runs to their pages and alert on runs not finished within ten minutes."""
    lake = Lake.scratch(spark)
    await_streams(*jobs.start_stalled_runs(lake, Inputs(spark, data_dir)))
    return fetches.stalled_runs(lake).read().drop("due_at", "ingestion_date")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged API responses and failures per ten-minute window."""
    lake = Lake.scratch(spark)
    await_streams(*jobs.start_fetch_health(lake, Inputs(spark, data_dir)))
    return health.FetchHealth(lake).read().drop("ingestion_date")


def stream_daily_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily category totals, deduplicating redelivered entries."""
    lake = Lake.scratch(spark)
    await_streams(*jobs.start_category_totals(lake, Inputs(spark, data_dir)))
    return categories.CategoryTotals(lake).read()


def stream_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all-time totals per channel."""
    totals = _run_table_stream(spark, data_dir, ChannelTotals)
    return totals.drop("first_landed_at", "last_landed_at")


def stream_current_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest row per video. Late snapshots never overwrite newer data."""
    return _run_table_stream(spark, data_dir, CurrentVideos).drop("entry_id")


def stream_most_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the most liked video per region and day."""
    return _run_table_stream(spark, data_dir, tables.RegionLeaders).drop("entry_id")


def stream_trending_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group chart appearances into trending sessions per region and video."""
    return _run_table_stream(spark, data_dir, tables.TrendingSessions).drop("last_week")


def stream_tag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tag's chart appearances in sliding three-day windows."""
    return _run_table_stream(spark, data_dir, tables.TagWindows).drop("day")


def stream_view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when each video was first seen at or above each view count milestone."""
    return _run_table_stream(spark, data_dir, tables.ViewMilestones).drop("entry_id")


def _run_table_stream(
    spark: SparkSession, data_dir: str, kind: type[IncrementalTable]
) -> DataFrame:
    lake = Lake.scratch(spark)
    await_streams(*jobs.start_table(kind, lake, Inputs(spark, data_dir)))
    return kind(lake).read()
