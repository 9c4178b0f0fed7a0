"""Gold jobs: aggregate silver into the three tables that the dashboard reads.

Counters are cumulative, and gold sums them across all snapshots, so a video listed on five dates
is counted five times. See ``chartlake.analytics`` for reports that count each video once.
"""

import datetime as dt
import logging
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.aggregates import checked_sum
from chartlake.functions.dates import as_date
from chartlake.operators.frames import distinct_values, run_concurrently
from chartlake.operators.joins import join_on_keys
from chartlake.operators.ranking import first_per_group
from chartlake.storage.lake import Lake
from chartlake.storage.scratch import materialize

logger = logging.getLogger(__name__)


def daily_category_performance(entries: DataFrame) -> DataFrame:
    """Aggregate views, likes, comments and videos by date and category, keeping null categories."""
    return entries.groupBy("ingestion_date", "category_name").agg(
        checked_sum("view_count").alias("total_views"),
        checked_sum("like_count").alias("total_likes"),
        checked_sum("comment_count").alias("total_comments"),
        F.count("video_id").alias("video_count"),
    )


def channel_performance(entries: DataFrame) -> DataFrame:
    """Aggregate videos, views and likes by channel title across all dates."""
    return entries.groupBy("channel_title").agg(
        F.count("video_id").alias("total_videos"),
        checked_sum("view_count").alias("total_views"),
        checked_sum("like_count").alias("total_likes"),
    )


def most_liked_order() -> list[Column]:
    """Return sort keys that order entries by likes descending, with deterministic tie-breakers."""
    return [
        F.desc_nulls_last("like_count"),
        F.asc_nulls_last("video_id"),
        F.asc("entry_id"),
    ]


def daily_most_liked_video(entries: DataFrame) -> DataFrame:
    """Return the entry with the most likes for each date."""
    return first_per_group(entries, ["ingestion_date"], most_liked_order()).select(
        "ingestion_date",
        "video_id",
        "video_title",
        "channel_title",
        "category_name",
        "view_count",
        "like_count",
    )


def run_gold(
    lake: Lake, processing_date: dt.date | str | None = None
) -> dt.date | None:
    """Refresh gold for one silver date (the latest by default) and return that date.

    If silver is empty, writes nothing and returns ``None``.
    """
    requested_date = None if processing_date is None else as_date(processing_date)
    latest_partition = lake.silver.last_filled_partition()
    if latest_partition is None:
        logger.warning(
            "silver at %s is empty, so no gold table was written", lake.silver.path
        )
        return None
    date = requested_date or as_date(latest_partition)
    refresh_gold(lake, [date])
    return date


def refresh_gold(lake: Lake, dates: Collection[dt.date]) -> None:
    """Overwrite ``dates`` in both daily tables and rebuild the channel table from all of silver."""
    run_concurrently(
        lake.spark,
        *_build_daily_overwrites(lake, lake.silver.read_partitions(dates), dates),
        lambda: lake.channel_performance.replace_all(
            channel_performance(lake.silver.read())
        ),
    )


def rebuild_gold(lake: Lake, entries: DataFrame) -> None:
    """Rebuild all three tables from the full history. Dates not in ``entries`` are cleared."""
    run_concurrently(
        lake.spark,
        lambda: lake.daily_category_performance.replace_all(
            daily_category_performance(entries)
        ),
        lambda: lake.daily_most_liked_video.replace_all(
            daily_most_liked_video(entries)
        ),
        lambda: lake.channel_performance.replace_all(channel_performance(entries)),
    )


def backfill_daily_tables(lake: Lake, entries: DataFrame) -> None:
    """Overwrite both daily tables for every date present in ``entries``."""
    category_table = lake.daily_category_performance
    most_liked_table = lake.daily_most_liked_video
    run_concurrently(
        lake.spark,
        lambda: category_table.replace_covered(daily_category_performance(entries)),
        lambda: most_liked_table.replace_covered(daily_most_liked_video(entries)),
    )


def replace_daily_tables(
    lake: Lake, entries: DataFrame, dates: Collection[dt.date]
) -> None:
    """Overwrite ``dates`` in both daily tables. ``entries`` must be complete for those dates."""
    run_concurrently(lake.spark, *_build_daily_overwrites(lake, entries, dates))


def refresh_stale_dates(
    lake: Lake, entries: DataFrame, is_unprocessed: Column
) -> DataFrame:
    """Recompute the daily tables only for dates with entries not yet reflected in gold.

    Returns every row of the category table with its video and view counts before and after.
    """
    stale_dates = distinct_values(entries.filter(is_unprocessed), "ingestion_date")
    is_stale = F.col("ingestion_date").isin(stale_dates)
    join_keys = ["ingestion_date", "category_name"]

    def read_totals(suffix: str) -> DataFrame:
        return lake.daily_category_performance.read().select(
            *join_keys,
            F.col("video_count").alias(f"videos_{suffix}"),
            F.col("total_views").alias(f"views_{suffix}"),
        )

    totals_before = materialize(read_totals("before"))
    replace_daily_tables(lake, entries.filter(is_stale), stale_dates)
    return join_on_keys(read_totals("after"), totals_before, join_keys, "left").select(
        *join_keys,
        "videos_before",
        "videos_after",
        "views_before",
        "views_after",
        is_stale.alias("refreshed"),
    )


def union_gold_tables(lake: Lake) -> DataFrame:
    """Union the three gold tables, labelling each row with ``gold_table`` and ``subject``."""
    categories = lake.daily_category_performance.read().select(
        F.lit("daily_category_performance").alias("gold_table"),
        F.col("category_name").alias("subject"),
        "ingestion_date",
        "video_count",
        F.col("total_views").alias("views"),
        F.col("total_likes").alias("likes"),
        F.col("total_comments").alias("comments"),
    )
    channels = lake.channel_performance.read().select(
        F.lit("channel_performance").alias("gold_table"),
        F.col("channel_title").alias("subject"),
        F.col("total_videos").alias("video_count"),
        F.col("total_views").alias("views"),
        F.col("total_likes").alias("likes"),
    )
    most_liked = lake.daily_most_liked_video.read().select(
        F.lit("daily_most_liked_video").alias("gold_table"),
        F.col("video_id").alias("subject"),
        "ingestion_date",
        F.col("view_count").alias("views"),
        F.col("like_count").alias("likes"),
    )
    totals = categories.unionByName(channels, allowMissingColumns=True)
    return totals.unionByName(most_liked, allowMissingColumns=True)


def _build_daily_overwrites(
    lake: Lake, entries: DataFrame, dates: Collection[dt.date]
) -> list[Callable[[], None]]:
    category_table = lake.daily_category_performance
    most_liked_table = lake.daily_most_liked_video
    return [
        lambda: category_table.replace_partitions(
            daily_category_performance(entries), dates
        ),
        lambda: most_liked_table.replace_partitions(
            daily_most_liked_video(entries), dates
        ),
    ]
