"""Flatten nested raw items into entries: typed rows, one per chart position."""

import datetime as dt
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.dates import utc_date
from chartlake.functions.parsing import counter, iso_instant
from chartlake.operators.frames import max_value

_LINEAGE_COLUMNS = (
    "chart_id",
    "region_code",
    "ingestion_date",
    "run_ts",
    "landed_at",
    "item_no",
)
_FIELD_PARSERS = {
    "statistics.viewCount": counter,
    "statistics.likeCount": counter,
    "statistics.commentCount": counter,
    "snippet.publishedAt": iso_instant,
}


def flatten_items(items: DataFrame, *extra_fields: str) -> DataFrame:
    """Flatten each item into an entry. Text is left unchanged, and malformed values become null."""
    return items.select(
        "entry_id",
        *_LINEAGE_COLUMNS,
        F.col("id").alias("video_id"),
        F.col("snippet.title").alias("video_title"),
        F.col("snippet.tags").alias("tags"),
        F.col("snippet.channelId").alias("channel_id"),
        F.col("snippet.channelTitle").alias("channel_title"),
        F.col("snippet.categoryId").alias("category_id"),
        F.col("content_details.duration").alias("duration"),
        iso_instant(F.col("snippet.publishedAt")).alias("publish_timestamp"),
        counter(F.col("statistics.viewCount")).alias("view_count"),
        counter(F.col("statistics.likeCount")).alias("like_count"),
        counter(F.col("statistics.commentCount")).alias("comment_count"),
        *extra_fields,
    )


def to_bronze_items(parsed: DataFrame) -> DataFrame:
    """Project rows with a parsed JSON ``item`` and a ``run_label`` onto the bronze item columns.

    The entry id is a hash of the chart, date, run label and position, so it is stable on reload.
    """
    return parsed.select(
        F.xxhash64("chart_id", "ingestion_date", "run_label", "item_no").alias(
            "entry_id"
        ),
        *_LINEAGE_COLUMNS,
        "run_label",
        "item.id",
        "item.snippet",
        "item.statistics",
        F.col("item.contentDetails").alias("content_details"),
    )


def has_malformed_field() -> Column:
    """Return whether an item has a non-null field that cannot be parsed as its target type."""
    return reduce(operator.or_, map(_is_malformed, _FIELD_PARSERS))


def malformed_fields() -> Column:
    """Return an array with the name and raw value of each malformed field in an item."""

    def build_field_error(path: str) -> Column:
        field_name = F.lit(path.rpartition(".")[2]).alias("field_name")
        return F.when(
            _is_malformed(path), F.struct(field_name, F.col(path).alias("raw_value"))
        )

    return F.array_compact(F.array(*map(build_field_error, _FIELD_PARSERS)))


def is_late() -> Column:
    """Return whether a row landed on a later UTC date than its ingestion date."""
    return utc_date(F.col("landed_at")) > F.col("ingestion_date")


def newest_date(df: DataFrame) -> dt.date | None:
    """Return the latest ingestion date, or ``None`` if the DataFrame is empty."""
    return max_value(df, "ingestion_date")


def _is_malformed(path: str) -> Column:
    return F.col(path).isNotNull() & _FIELD_PARSERS[path](F.col(path)).isNull()
