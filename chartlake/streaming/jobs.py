"""Connect each stream to its sources in a data directory and its sink tables in a lake."""

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from chartlake.plans.incremental import ChannelTotals, CurrentVideos
from chartlake.sources.categories import with_category_name
from chartlake.sources.inputs import Inputs
from chartlake.sources.items import flatten_items
from chartlake.sources.landing_store import LandingStore
from chartlake.storage.lake import Lake
from chartlake.storage.running import IncrementalTable
from chartlake.streaming import categories, fetches, health, silver, tables
from chartlake.streaming.runner import start_merge_stream

Streams = list[StreamingQuery]


def start_silver(
    lake: Lake, inputs: Inputs | LandingStore, interval: str | None = None
) -> Streams:
    """Start the stream that loads incoming snapshot files into silver."""
    return [
        silver.start_silver_stream(
            lake, inputs.arriving_files(), inputs.categories(), interval
        )
    ]


def start_ended_runs(
    lake: Lake, inputs: Inputs, interval: str | None = None
) -> Streams:
    """Start the stream that emits ended runs as their pages arrive."""
    return [fetches.start_ended_runs_stream(lake, inputs.arriving_pages(), interval)]


def start_stalled_runs(
    lake: Lake, inputs: Inputs, interval: str | None = None
) -> Streams:
    """Start the stream that monitors incoming runs and pages for stalled fetches."""
    runs = inputs.stream("ingest_runs")
    pages = inputs.arriving_pages()
    return [fetches.start_stalled_runs_stream(lake, runs, pages, interval=interval)]


def start_fetch_health(
    lake: Lake, inputs: Inputs, interval: str | None = None
) -> Streams:
    """Start the stream that counts API responses and failures."""
    return [
        health.start_fetch_health_stream(
            lake, inputs.arriving_pages(), interval=interval
        )
    ]


def start_category_totals(
    lake: Lake, inputs: Inputs, interval: str | None = None
) -> Streams:
    """Start the stream that aggregates incoming items into daily category totals."""
    entries = with_category_name(
        flatten_items(inputs.stream("bronze_items")), inputs.categories()
    )
    return [categories.start_category_totals_stream(lake, entries, interval)]


def start_table(
    kind: type[IncrementalTable],
    lake: Lake,
    inputs: Inputs,
    interval: str | None = None,
) -> Streams:
    """Start a stream that merges incoming items into an incremental table."""
    return [
        start_merge_stream(
            kind(lake), flatten_items(inputs.stream("bronze_items")), interval
        )
    ]


STREAMS = {
    "silver": start_silver,
    "ended-runs": start_ended_runs,
    "stalled-runs": start_stalled_runs,
    "fetch-health": start_fetch_health,
    "category-totals": start_category_totals,
    "channel-totals": partial(start_table, ChannelTotals),
    "current-videos": partial(start_table, CurrentVideos),
    "region-leaders": partial(start_table, tables.RegionLeaders),
    "tag-windows": partial(start_table, tables.TagWindows),
    "trending-sessions": partial(start_table, tables.TrendingSessions),
    "view-milestones": partial(start_table, tables.ViewMilestones),
}
