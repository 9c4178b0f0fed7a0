"""Report job: compute reports from the silver table and publish each one as a gold table."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from chartlake.analytics import (
    categories,
    channels,
    charts,
    regions,
    sketches,
    tags,
    videos,
)
from chartlake.dashboard.changes import explain_view_changes
from chartlake.dashboard.filter_totals import filter_totals
from chartlake.errors import NoSnapshotsError
from chartlake.functions.dates import as_date
from chartlake.models import dropout, forecasts, likes, segments, spread
from chartlake.quality import entries, fetches, reruns
from chartlake.storage.lake import Lake
from chartlake.storage.table import Table

# All reports that depend only on silver entries, keyed by query name.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dashboard_filter_totals": filter_totals,
    "views_change_breakdown": explain_view_changes,
    "ingest_schedule_gaps": fetches.schedule_gaps,
    "short_snapshots": fetches.short_snapshots,
    "landing_delay_profile": fetches.landing_delays,
    "silver_quality_profile": entries.quality_profile,
    "category_name_conflicts": entries.name_conflicts,
    "silver_latest_run": reruns.final_charts,
    "rerun_inflation": reruns.inflation,
    "category_daily_share": categories.daily_share,
    "category_rolling_views": categories.rolling_views,
    "category_engagement": categories.engagement,
    "category_moves": categories.moves,
    "top_videos_per_category": categories.top_videos,
    "duration_performance": categories.duration_performance,
    "time_to_trend": categories.time_to_trend,
    "channel_unique_reach": channels.unique_reach,
    "channel_leaderboard_history": channels.leaderboard_history,
    "channel_concentration": channels.concentration,
    "channel_retention": channels.retention,
    "channel_identity_groups": channels.identity_groups,
    "approx_nearest_channel": channels.nearest_competitors,
    "video_daily_gains": videos.daily_gains,
    "video_view_surges": videos.view_surges,
    "publish_time_heatmap": videos.publish_time_heatmap,
    "chart_movements": charts.movements,
    "chart_streaks": charts.streaks,
    "chart_survival": charts.survival,
    "consensus_chart": charts.consensus,
    "video_region_spread": regions.spread,
    "region_overlap": regions.overlap,
    "tag_performance": tags.performance,
    "rising_tags": tags.rising,
    "tag_cooccurrence": tags.used_together,
    "tag_influence": tags.influence,
    "tag_communities": tags.communities,
    "approx_rolling_distinct": sketches.rolling_distinct,
    "approx_view_quantiles": sketches.view_quantiles,
    "approx_frequent_tags": sketches.frequent_tags,
    "next_day_views_forecast": forecasts.next_day_views,
    "category_views_forecast": forecasts.category_trends,
    "chart_dropout_prediction": dropout.dropout_probabilities,
    "hidden_likes_estimate": likes.estimate_likes,
    "channel_segments": segments.segment_channels,
    "next_region_prediction": spread.next_regions,
}


def publish_report(
    lake: Lake,
    name: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> Table:
    """Compute a report over all of silver, overwrite ``gold/reports/NAME`` and return the table.

    Given an inclusive date range, only those partitions are scanned. The output then goes to a
    separate table, ``NAME_from_START_to_END``, because totals and first-seen dates are relative to
    the range. An empty range raises an error, so a mistyped date cannot empty a published table.
    """
    min_date = as_date(start or dt.date.min)
    max_date = as_date(end or dt.date.max)
    dates = [
        date
        for date in map(as_date, lake.silver.partitions())
        if min_date <= date <= max_date
    ]
    history = lake.silver.read_partitions(dates)
    if history.isEmpty():
        raise NoSnapshotsError(
            f"{lake.silver.path} has no entries in the range of the report"
        )
    report = REPORTS[name](history)
    range_suffix = (f"_from_{min_date}" if start else "") + (
        f"_to_{max_date}" if end else ""
    )
    table = lake.table(
        f"gold/reports/{name}{range_suffix}", report.schema.simpleString()
    )
    table.replace_all(report)
    return table
