"""Transformations of the gold tables, one per dashboard control or panel.

A category selection is a list of names. The default, ``None``, selects every named category and so
excludes uncategorised videos. An empty list disables the filter and includes them.
"""

import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.aggregates import sum_or_zero
from chartlake.functions.dates import date_literal
from chartlake.operators.ranking import top_overall
from chartlake.plans.gold import channel_performance

Selection = Collection[str] | None
Date = dt.date | str | None

# Lookback for the default date range, which includes both endpoints.
DEFAULT_DAYS_BACK = 7
LEADERBOARD_SIZE = 10
WATCH_LINK_BASE = "https://video.example/watch?v="

KPI_SOURCE_COLUMNS = {
    "total_views": "total_views",
    "total_likes": "total_likes",
    "trending_videos": "video_count",
}


def date_bounds(
    daily_metrics: DataFrame, days_back: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Return the selectable date bounds and default range, or no rows if the input is empty."""
    distinct_dates = daily_metrics.select("ingestion_date").distinct()
    dates = distinct_dates.agg(F.collect_list("ingestion_date").alias("dates")).filter(
        F.size("dates") > 0
    )
    default_start = F.date_sub(F.array_max("dates"), days_back)
    window_dates = F.filter("dates", lambda date: date >= default_start)
    return dates.select(
        F.array_min("dates").alias("min_date"),
        F.array_max("dates").alias("max_date"),
        default_start.alias("default_start"),
        F.greatest(default_start, F.array_min("dates")).alias("window_start"),
        F.size(window_dates).cast("bigint").alias("window_dates"),
    )


def category_options(daily_metrics: DataFrame) -> DataFrame:
    """Return the category filter options, sorted and numbered.

    The size of the collected array is bounded by the category lists.
    """
    category_names = daily_metrics.select("category_name").distinct()
    return (
        category_names.agg(F.sort_array(F.collect_list("category_name")).alias("names"))
        .select(F.posexplode("names").alias("index", "category_name"))
        .select("category_name", (F.col("index") + 1).alias("option_no"))
    )


def snapshot_kpis(
    daily_metrics: DataFrame, date: Date, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute the KPIs for a date in a single scan, with one row per named selection."""

    def build_kpi_struct(name: str, categories: Selection) -> Column:
        sums = [
            sum_or_zero(F.when(_is_selected(categories), F.col(source_col))).alias(kpi)
            for kpi, source_col in KPI_SOURCE_COLUMNS.items()
        ]
        return F.struct(F.lit(name).alias("selection"), *sums)

    kpi_structs = F.array(
        *(build_kpi_struct(name, categories) for name, categories in selections.items())
    )
    return (
        filter_by_date(daily_metrics, date)
        .agg(kpi_structs.alias("rows"))
        .select(F.inline("rows"))
        .withColumn("views_label", F.format_number("total_views", 0))
        .withColumn("likes_label", F.format_number("total_likes", 0))
    )


def views_by_category(
    daily_metrics: DataFrame, date: Date, categories: Selection = None
) -> DataFrame:
    """Return the views per selected category on a date, for the bar chart."""
    filtered_metrics = filter_by_date(daily_metrics, date).filter(
        _is_selected(categories)
    )
    return filtered_metrics.select("category_name", "total_views")


def most_liked_card(
    most_liked: DataFrame, date: Date, link_base: str = WATCH_LINK_BASE
) -> DataFrame:
    """Return the most liked video on a date, with display labels and a watch link."""
    return filter_by_date(most_liked, date).select(
        F.date_format("ingestion_date", "MMMM dd, yyyy").alias("date_label"),
        "video_id",
        "video_title",
        "channel_title",
        F.format_number("like_count", 0).alias("likes_label"),
        F.concat(F.lit(link_base), "video_id").alias("watch_link"),
    )


def category_timeseries(
    daily_metrics: DataFrame, start: Date, end: Date, categories: Selection = None
) -> DataFrame:
    """Pivot views for the line chart into one row per date and one column per category, sorted.

    Each series needs a name, so the default and empty selections both return all named categories.
    """
    pivot_values = sorted(set(categories)) if categories else None
    pivoted = (
        _filter_timeseries(daily_metrics, start, end, categories)
        .groupBy("ingestion_date")
        .pivot("category_name", pivot_values)
        .sum("total_views")
    )
    # Category names can contain dots or differ only in case, so use positional names for fillna.
    renamed = pivoted.toDF(*(f"_{index}" for index in range(len(pivoted.columns))))
    return renamed.fillna(0).orderBy("_0").toDF(*pivoted.columns)


def category_lines(
    daily_metrics: DataFrame, start: Date, end: Date, categories: Selection = None
) -> DataFrame:
    """Return line chart data in long format, zero-filling categories missing on a plotted date."""
    timeseries = _filter_timeseries(daily_metrics, start, end, categories)
    category_names = timeseries.agg(F.collect_set("category_name")).scalar()
    views_map = F.map_from_entries(
        F.collect_list(F.struct("category_name", "total_views"))
    )
    total_views = F.coalesce(F.try_element_at("views", "category_name"), F.lit(0))
    return (
        timeseries.groupBy("ingestion_date")
        .agg(views_map.alias("views"))
        .withColumn("names", category_names)
        .withColumn("category_name", F.explode("names"))
        .select("ingestion_date", "category_name", total_views.alias("total_views"))
    )


def channel_leaderboard(
    channels: DataFrame, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top channels by total views, breaking ties by title in ascending order."""
    sort_order = [F.desc_nulls_last("total_views"), F.asc_nulls_last("channel_title")]
    return top_overall(channels, sort_order, limit).select(
        "place", "channel_title", "total_videos", "total_views", "total_likes"
    )


def leaderboard_in_range(
    entries: DataFrame, start: Date, end: Date, categories: Selection = None
) -> DataFrame:
    """Return the channel leaderboard for a date range and category selection.

    The all-time gold table cannot support these filters, so this is the only panel that takes
    silver entries. It reads only the dates in the range.
    """
    filtered_entries = entries.filter(
        _is_in_range(start, end) & _is_selected(categories)
    )
    return channel_leaderboard(channel_performance(filtered_entries))


def filter_by_date(df: DataFrame, date: Date) -> DataFrame:
    """Filter to one ingestion date. On a stored table, all other partitions are pruned."""
    return df.filter(F.col("ingestion_date") == date_literal(date))


def _filter_timeseries(
    daily_metrics: DataFrame, start: Date, end: Date, categories: Selection
) -> DataFrame:
    return daily_metrics.filter(
        _is_in_range(start, end) & _is_selected(categories or None)
    )


def _is_in_range(start: Date, end: Date) -> Column:
    return F.col("ingestion_date").between(date_literal(start), date_literal(end))


def _is_selected(categories: Selection) -> Column:
    if categories is None:
        return F.col("category_name").isNotNull()
    return F.col("category_name").isin(list(categories)) if categories else F.lit(True)
