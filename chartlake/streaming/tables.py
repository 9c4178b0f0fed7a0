"""Incremental tables maintained from streams of chart entries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.analytics.per_video import filter_with_video_id
from chartlake.functions.dates import (
    add_seconds,
    hours_between,
    utc_date,
    utc_midnight,
    week_start,
)
from chartlake.functions.text import normalize_tags
from chartlake.operators.joins import join_on_keys
from chartlake.operators.ranking import first_per_group
from chartlake.plans.gold import most_liked_order
from chartlake.storage.running import PartitionedIncrementalTable, MergeOnReadTable


class RegionLeaders(PartitionedIncrementalTable):
    """The most liked entry per date and region, replaced when a higher-ranked entry arrives."""

    name = "gold/region_leaders"
    columns = """
        ingestion_date date, region_code string, video_id string, video_title string,
        channel_title string, view_count bigint, like_count bigint, entry_id bigint
    """
    partition_by = "ingestion_date"
    small_partitions = True

    def seed(self, entries: DataFrame) -> DataFrame:
        return entries.select(self.table.schema.names)

    def fold(self, df: DataFrame) -> DataFrame:
        return first_per_group(
            df, ["ingestion_date", "region_code"], most_liked_order()
        )


class TagWindows(PartitionedIncrementalTable):
    """Appearances and best rank per tag in sliding 72-hour windows starting each UTC midnight."""

    name = "gold/tag_windows"
    columns = "window_start timestamp, tag string, appearances bigint, best_place int, day date"
    partition_by = "day"

    def seed(self, entries: DataFrame) -> DataFrame:
        return entries.select("run_ts", "item_no", "tags")

    def summarise(self, df: DataFrame) -> DataFrame:
        # Windows span whole days, so pre-aggregate and replicate only daily totals across windows.
        day_start = utc_midnight(utc_date(F.col("run_ts"))).alias("midnight")
        daily_totals = (
            df.select(
                day_start,
                "item_no",
                F.explode(normalize_tags(F.col("tags"))).alias("tag"),
            )
            .groupBy("midnight", "tag")
            .agg(
                F.count("*").alias("appearances"), F.min("item_no").alias("best_place")
            )
        )
        window = F.window("midnight", "72 hours", "24 hours")
        return self.fold(daily_totals.withColumn("window_start", window["start"]))

    def fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "tag").agg(
            F.sum("appearances").alias("appearances"),
            F.min("best_place").alias("best_place"),
            utc_date(F.col("window_start")).alias("day"),
        )


class TrendingSessions(PartitionedIncrementalTable):
    """Trending sessions per region and video, split on gaps longer than 36 hours.

    Each chart appearance starts as a zero-length session, and sessions within the maximum gap are
    merged. The same rule lets a late-arriving appearance merge two existing sessions.
    """

    name = "gold/trending_sessions"
    columns = """
        region_code string, video_id string, first_seen timestamp, last_seen timestamp,
        sightings bigint, best_place int, last_week date
    """
    partition_by = "last_week"
    keys = ("region_code", "video_id")
    longest_pause_hours = 36

    def seed(self, entries: DataFrame) -> DataFrame:
        return filter_with_video_id(entries).select(
            *self.keys,
            F.col("run_ts").alias("first_seen"),
            F.col("run_ts").alias("last_seen"),
            F.lit(1).cast("bigint").alias("sightings"),
            F.col("item_no").alias("best_place"),
        )

    def fold(self, df: DataFrame) -> DataFrame:
        # Sessions starting on the same date are always within the maximum gap. Merging them first
        # limits each window partition to one row per date, however many charts list the video.
        daily_sessions = self._join(
            df.withColumn("group", utc_date(F.col("first_seen")))
        )
        window = Window.partitionBy(*self.keys).orderBy("first_seen")
        previous_end = F.max("last_seen").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_hours = hours_between(previous_end, F.col("first_seen"))
        with_session_id = daily_sessions.withColumn("pause", gap_hours).withColumn(
            "group", F.count_if(F.col("pause") > self.longest_pause_hours).over(window)
        )
        last_week = week_start(utc_date(F.col("last_seen")))
        return self._join(with_session_id).withColumn("last_week", last_week)

    def displaced(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Return existing sessions within the maximum gap of an update, pruning earlier weeks."""
        merge_ranges = updates.select(
            *self.keys,
            add_seconds(F.col("first_seen"), -self.longest_pause_hours * 3600).alias(
                "start"
            ),
            add_seconds(F.col("last_seen"), self.longest_pause_hours * 3600).alias(
                "end"
            ),
        )
        first_week = merge_ranges.agg(week_start(utc_date(F.min("start")))).scalar()
        overlaps = (F.col("last_seen") >= F.col("start")) & (
            F.col("first_seen") <= F.col("end")
        )
        candidates = existing.filter(F.col("last_week") >= first_week)
        return join_on_keys(candidates, merge_ranges, self.keys, "left_semi", overlaps)

    def _join(self, sessions: DataFrame) -> DataFrame:
        merged = sessions.groupBy(*self.keys, "group").agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
            F.min("best_place").alias("best_place"),
        )
        return merged.drop("group")


class ViewMilestones(MergeOnReadTable):
    """The first chart appearance of each video at or above each view count milestone.

    A late-arriving appearance with an earlier timestamp replaces the existing row.
    """

    name = "gold/view_milestones"
    columns = """
        video_id string, milestone bigint, reached_at timestamp, view_count bigint, entry_id bigint
    """
    keys = ("video_id", "milestone")
    milestones = (100_000, 1_000_000, 10_000_000)

    def seed(self, entries: DataFrame) -> DataFrame:
        milestone = F.explode(F.lit(list(self.milestones)).cast("array<bigint>"))
        return (
            filter_with_video_id(entries)
            .select(
                "video_id",
                F.col("run_ts").alias("reached_at"),
                "entry_id",
                "view_count",
            )
            .withColumn("milestone", milestone)
            .filter(F.col("view_count") >= F.col("milestone"))
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self.keys)
            .agg(F.min(F.struct("reached_at", "entry_id", "view_count")).alias("first"))
            .select(*self.keys, "first.*")
        )
