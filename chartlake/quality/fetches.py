"""Ingestion checks for fetch completeness, daily schedule gaps and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.aggregates import sum_or_zero
from chartlake.functions.dates import date_array, utc_date
from chartlake.operators.frames import distinct_values
from chartlake.quality.reruns import CHART_DAY_KEYS
from chartlake.sources.pages import (
    COMPLETE,
    MISSING_PAGE,
    build_page_blocks,
    compute_run_progress,
    summarise_pages,
)

_PAGE_COUNTS = ("pages_kept", "items_kept", "pages_ignored")


def get_run_status(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each run's page and item counts and stop reason, even if page 0 is missing."""
    return _with_progress(runs, pages).select("run_id", *_PAGE_COUNTS, "stop_reason")


def compute_fetch_reliability(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute the count and share of runs by stop reason for each date and region.

    ``partial_runs`` counts runs that stopped early after fetching some items. These are the most
    harmful, because their output still lands and looks like a short chart.
    """
    ingestion_date = utc_date(F.col("run_ts")).alias("ingestion_date")
    is_partial = (F.col("stop_reason") != COMPLETE) & (F.col("items_kept") > 0)
    total_runs = F.sum("runs").over(Window.partitionBy("ingestion_date", "region_code"))
    return (
        _with_progress(runs, pages)
        .groupBy(ingestion_date, "region_code", "stop_reason")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_partial).alias("partial_runs"),
            F.sum("items_kept").alias("items_kept"),
        )
        .withColumn("run_share", F.col("runs") / total_runs)
    )


def schedule_gaps(entries: DataFrame) -> DataFrame:
    """Find the date ranges in which a chart has no entries, within the dataset's overall range.

    ``outage_days`` counts the days in a gap on which no chart was delivered, which distinguishes a
    pipeline-wide outage from a single-chart failure.
    """
    all_dates = date_array(distinct_values(entries, "ingestion_date"))
    # Add a date just outside each end of the overall range to detect leading and trailing gaps.
    bounds = F.array(
        F.date_sub(F.array_min(all_dates), 1), F.date_add(F.array_max(all_dates), 1)
    )
    gaps = (
        entries.groupBy("chart_id")
        .agg(
            F.sort_array(F.concat(F.collect_set("ingestion_date"), bounds)).alias(
                "dates"
            )
        )
        .select("chart_id", "dates", F.posexplode("dates").alias("index", "date"))
        .select(
            "chart_id",
            F.date_add("date", 1).alias("gap_start"),
            F.date_sub(F.get("dates", F.col("index") + 1), 1).alias("gap_end"),
        )
        .filter(F.col("gap_start") <= F.col("gap_end"))
    )
    missed_days = F.datediff("gap_end", "gap_start") + 1
    other_chart_dates = F.filter(
        all_dates, lambda date: date.between(F.col("gap_start"), F.col("gap_end"))
    )
    return gaps.withColumns(
        {
            "missed_days": missed_days,
            "outage_days": missed_days - F.size(other_chart_dates),
        }
    )


def short_snapshots(entries: DataFrame, days_back: int = 7) -> DataFrame:
    """Find charts and dates whose latest run is shorter than the longest in the lookback window.

    A landed file does not record whether its fetch was truncated, so such a day looks like a real
    drop on the dashboard. ``longest_that_day`` shows whether an earlier run on the same date can be
    used instead.
    """
    chart_window = Window.partitionBy("chart_id").orderBy(F.unix_date("ingestion_date"))
    rolling_max_length = F.max("longest_that_day").over(
        chart_window.rangeBetween(-days_back, 0)
    )
    return (
        entries.groupBy(*CHART_DAY_KEYS, "run_ts")
        .agg(F.max("item_no").alias("places"))
        .groupBy(*CHART_DAY_KEYS)
        .agg(
            F.max("run_ts").alias("run_ts"),
            F.max_by("places", "run_ts").alias("places"),
            F.max("places").alias("longest_that_day"),
        )
        .withColumn("usual_places", rolling_max_length)
        .filter(F.col("places") < F.col("usual_places"))
    )


def landing_delays(entries: DataFrame) -> DataFrame:
    """Aggregate rows and views by date and landing delay in days, with the cumulative row share.

    The delay at which the share reaches 1 is how far back the daily jobs must reprocess.
    """
    delay_days = F.datediff(utc_date(F.col("landed_at")), "ingestion_date")
    date_window = Window.partitionBy("ingestion_date")
    cumulative_rows = F.sum("row_count").over(date_window.orderBy("delay_days"))
    return (
        entries.groupBy("ingestion_date", delay_days.alias("delay_days"))
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("view_count").alias("total_views"),
        )
        .withColumn(
            "landed_share", cumulative_rows / F.sum("row_count").over(date_window)
        )
    )


def _with_progress(runs: DataFrame, pages: DataFrame) -> DataFrame:
    progress = compute_run_progress(build_page_blocks(summarise_pages(pages)))
    empty_run_defaults = {**dict.fromkeys(_PAGE_COUNTS, 0), "stop_reason": MISSING_PAGE}
    return runs.join(progress, "run_id", "left").fillna(empty_run_defaults)
