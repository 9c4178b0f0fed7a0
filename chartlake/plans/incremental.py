"""Incremental channel and video tables: running totals, current state and SCD Type 2 history."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.errors import WriteRefusedError
from chartlake.functions.aggregates import checked_sum
from chartlake.functions.dates import date_literal, utc_midnight
from chartlake.operators.sequences import build_scd2_versions
from chartlake.storage.ledger import Ledger
from chartlake.storage.running import MergeOnReadTable, IncrementalTable

_UNBOUNDED_START = "ever"


class ChannelTotals(MergeOnReadTable):
    """All-time video, view and like totals per channel title, equivalent to a full recompute."""

    name = "gold/channel_totals"
    columns = """
        channel_title string, total_videos bigint, total_views bigint, total_likes bigint,
        last_seen timestamp, first_landed_at timestamp, last_landed_at timestamp
    """

    def seed(self, entries: DataFrame) -> DataFrame:
        return entries.select(
            "channel_title",
            F.col("video_id").isNotNull().cast("bigint").alias("total_videos"),
            F.col("view_count").alias("total_views"),
            F.col("like_count").alias("total_likes"),
            F.col("run_ts").alias("last_seen"),
            F.col("landed_at").alias("first_landed_at"),
            F.col("landed_at").alias("last_landed_at"),
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy("channel_title").agg(
            F.sum("total_videos").alias("total_videos"),
            checked_sum("total_views").alias("total_views"),
            checked_sum("total_likes").alias("total_likes"),
            F.max("last_seen").alias("last_seen"),
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
        )

    def changes_since(self, date: dt.date | None) -> DataFrame:
        """Return channel totals marked as inserted, updated or unchanged since a UTC date."""
        cutoff = utc_midnight(date_literal(date))
        merge_action = (
            F.when(F.col("first_landed_at") >= cutoff, "inserted")
            .when(F.col("last_landed_at") >= cutoff, "updated")
            .otherwise("unchanged")
        )
        return self.read().select(
            "channel_title",
            "total_videos",
            "total_views",
            "total_likes",
            merge_action.alias("merge_action"),
        )


class CurrentVideos(MergeOnReadTable):
    """The latest record per video. Late-arriving older runs do not overwrite newer values."""

    name = "gold/current_videos"
    columns = """
        video_id string, video_title string, channel_title string, view_count bigint,
        like_count bigint, first_seen timestamp, last_seen timestamp, entry_id bigint
    """

    _details = ("video_title", "channel_title", "view_count", "like_count", "entry_id")

    def seed(self, entries: DataFrame) -> DataFrame:
        return entries.filter(F.col("video_id").isNotNull()).select(
            "video_id",
            *self._details,
            F.col("run_ts").alias("first_seen"),
            F.col("run_ts").alias("last_seen"),
        )

    def fold(self, df: DataFrame) -> DataFrame:
        latest = F.max_by(
            F.struct(*self._details, "last_seen"), F.struct("last_seen", "entry_id")
        )
        return (
            df.groupBy("video_id")
            .agg(latest.alias("latest"), F.min("first_seen").alias("first_seen"))
            .select("video_id", "first_seen", "latest.*")
        )


def merge_arrivals(
    target: IncrementalTable, entries: DataFrame, start: dt.date | None, end: dt.date
) -> None:
    """Merge the entries that landed in the UTC date range ``[start, end)`` as one batch.

    If ``start`` is ``None``, the batch covers all history before ``end``. The range serves as the
    batch ID, so retries are idempotent. It must have fully elapsed, and is rejected if it overlaps
    another merged batch.
    """
    batch_id = f"landed_{start or _UNBOUNDED_START}_to_{end}"
    target.require_sole_feed("landed")
    for merged_id in Ledger(target.table).batches():
        if merged_id != batch_id and _periods_overlap(merged_id, batch_id):
            raise WriteRefusedError(
                f"{target.table.path}: {batch_id} overlaps the merged {merged_id}"
            )
    landed_at = F.col("landed_at")
    batch_entries = entries.filter(landed_at < utc_midnight(date_literal(end)))
    if start is not None:
        batch_entries = batch_entries.filter(
            landed_at >= utc_midnight(date_literal(start))
        )
    target.merge(batch_id, target.seed(batch_entries))


def title_history(entries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each video's title and category."""
    tracked_columns = ("video_title", "category_id")
    observations = (
        entries.filter(F.col("video_id").isNotNull() & F.col("video_title").isNotNull())
        .groupBy("video_id", "run_ts")
        .agg(F.max_by(F.struct(*tracked_columns), "entry_id").alias("seen"))
        .select("video_id", "run_ts", "seen.*")
    )
    history = build_scd2_versions(observations, "video_id", "run_ts", tracked_columns)
    return history.withColumn("is_current", F.col("valid_to").isNull())


def _periods_overlap(*batch_ids: str) -> bool:
    starts, ends = zip(
        *(batch_id.removeprefix("landed_").split("_to_") for batch_id in batch_ids)
    )
    return all(start == _UNBOUNDED_START or start < min(ends) for start in starts)
