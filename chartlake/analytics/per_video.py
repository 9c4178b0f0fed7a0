"""Deduplicate chart entries to one row per video.

These helpers use aggregations, so each task shuffles one row per video however often it is listed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import normalize_tags


def filter_with_video_id(entries: DataFrame) -> DataFrame:
    """Return the entries with a non-null video id."""
    return entries.filter(F.col("video_id").isNotNull())


def run_order() -> Column:
    """Return a sort key of run timestamp and entry id, independent of arrival order."""
    return F.struct("run_ts", "entry_id")


def latest_per_video(entries: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each video's latest entry, plus the ``first_date`` it was listed."""
    return (
        filter_with_video_id(entries)
        .groupBy("video_id")
        .agg(
            F.max_by(F.struct(*columns), run_order()).alias("latest"),
            F.min("ingestion_date").alias("first_date"),
        )
        .select("video_id", "first_date", "latest.*")
    )


def first_per_video(entries: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each video's earliest entry."""
    first_entry = F.min_by(F.struct(*columns), run_order()).alias("first")
    return (
        filter_with_video_id(entries)
        .groupBy("video_id")
        .agg(first_entry)
        .select("video_id", "first.*")
    )


def video_tags(entries: DataFrame) -> DataFrame:
    """Explode each video's latest entry into one row per distinct normalised ``tag``."""
    tag = F.explode(normalize_tags(F.col("tags"))).alias("tag")
    return latest_per_video(entries, "tags").select("video_id", tag)
