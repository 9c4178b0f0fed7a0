"""Dashboard queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.dashboard import panels
from chartlake.dashboard.changes import explain_view_changes
from chartlake.dashboard.filter_totals import filter_totals
from chartlake.dashboard.view import Dashboard
from chartlake.functions.dates import days_before
from chartlake.operators.ranking import first_per_group
from chartlake.plans import gold
from chartlake.sources.inputs import Inputs
from chartlake.sources.items import newest_date
from chartlake.storage.lake import Lake

KPI_SELECTIONS = {"default": None, "empty": (), "chosen": ("Songs", "Games", "D.I.Y.")}
# Output column name for each plotted category, sorted by category name.
CHARTED_CATEGORIES = {
    "D.I.Y.": "diy",
    "Games": "games",
    "Shows & Stage": "shows_stage",
    "Sketches": "sketches",
    "Songs": "songs",
}


def dashboard_default_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three gold tables for all dates and compute every panel from them."""
    lake = Lake.scratch(spark)
    gold.rebuild_gold(lake, Inputs(spark, data_dir).named_entries())
    return Dashboard(lake).view()


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable date range and its default window."""
    return panels.date_bounds(Inputs(spark, data_dir).table("bronze_items"))


def category_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category filter options, sorted by name."""
    return panels.category_options(Inputs(spark, data_dir).named_entries())


def snapshot_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest date's KPIs for the default, empty and explicit category selections."""
    inputs = Inputs(spark, data_dir)
    latest_date = newest_date(inputs.table("bronze_items"))
    return panels.snapshot_kpis(_daily(inputs), latest_date, KPI_SELECTIONS)


def views_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views per category on the day before the latest date."""
    inputs = Inputs(spark, data_dir)
    snapshot_date = days_before(newest_date(inputs.table("bronze_items")), 1)
    return panels.views_by_category(_daily(inputs), snapshot_date)


def most_liked_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card data for the most liked video on the latest date."""
    entries = Inputs(spark, data_dir).entries()
    most_liked = first_per_group(entries, ["ingestion_date"], gold.most_liked_order())
    return panels.most_liked_card(most_liked, newest_date(entries))


def category_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views for five categories over the default window, one column per category."""
    inputs = Inputs(spark, data_dir)
    end = newest_date(inputs.table("bronze_items"))
    start = days_before(end, panels.DEFAULT_DAYS_BACK)
    pivoted = panels.category_timeseries(
        _daily(inputs), start, end, CHARTED_CATEGORIES.keys()
    )
    return pivoted.toDF(
        "ingestion_date", *(CHARTED_CATEGORIES[name] for name in pivoted.columns[1:])
    )


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten channels by all-time views."""
    return panels.channel_leaderboard(
        gold.channel_performance(Inputs(spark, data_dir).entries())
    )


def channel_leaderboard_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten channels by views for the default window and category selection."""
    inputs = Inputs(spark, data_dir)
    end = newest_date(inputs.table("bronze_items"))
    start = days_before(end, panels.DEFAULT_DAYS_BACK)
    return panels.leaderboard_in_range(inputs.named_entries(), start, end)


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals for every combination of region and category filters."""
    return filter_totals(Inputs(spark, data_dir).named_entries())


def views_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each date's change in total views to growth, new videos, exits or listings."""
    return explain_view_changes(Inputs(spark, data_dir).entries())


def _daily(inputs: Inputs) -> DataFrame:
    return gold.daily_category_performance(inputs.named_entries())
