"""Maintain daily category totals incrementally, deduplicating redelivered entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake import schemas
from chartlake.functions.aggregates import checked_sum
from chartlake.storage.lake import Lake
from chartlake.storage.running import PartitionedIncrementalTable
from chartlake.streaming.runner import start_deduplicated_merge_stream

_SUM_COLUMNS = {
    "total_views": "view_count",
    "total_likes": "like_count",
    "total_comments": "comment_count",
}
_SEEN_ENTRIES_SCHEMA = "entry_id bigint, batch_id bigint, ingestion_date date"


class CategoryTotals(PartitionedIncrementalTable):
    """View, like, comment and video totals per date and category, excluding redeliveries."""

    name = "gold/live_category_performance"
    columns = schemas.DAILY_CATEGORY_PERFORMANCE
    partition_by = "ingestion_date"
    small_partitions = True

    def seed(self, entries: DataFrame) -> DataFrame:
        return entries.select(
            "entry_id",
            "ingestion_date",
            "category_name",
            *(F.col(source).alias(target) for target, source in _SUM_COLUMNS.items()),
            F.col("video_id").isNotNull().cast("bigint").alias("video_count"),
        )

    def fold(self, df: DataFrame) -> DataFrame:
        sums = (
            checked_sum(column).alias(column)
            for column in (*_SUM_COLUMNS, "video_count")
        )
        return df.groupBy("ingestion_date", "category_name").agg(*sums)


def start_category_totals_stream(
    lake: Lake, entries: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that adds entries to the daily totals, deduplicating across batches."""
    seen_entries = lake.dated_table("state/counted_entries", _SEEN_ENTRIES_SCHEMA)
    return start_deduplicated_merge_stream(
        CategoryTotals(lake), entries, seen_entries, interval
    )
