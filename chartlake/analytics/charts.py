"""Chart reports: rank movements, streaks, survival analysis and consensus ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.analytics.per_video import filter_with_video_id
from chartlake.operators.joins import join_on_keys
from chartlake.operators.ranking import top_per_group
from chartlake.quality.reruns import (
    CHART_DAY_KEYS,
    RUN_KEYS,
    filter_to_latest_runs,
    get_latest_runs,
)


def movements(entries: DataFrame) -> DataFrame:
    """Compare each chart's latest run of a date with that of its previous delivered date.

    Each listing emits its own movement, plus an ``out`` row if the video is absent on the chart's
    next date. This lets a single window replace a self-join of all listings.
    """
    listings = join_on_keys(
        _get_best_ranks(entries, RUN_KEYS), _get_delivered_dates(entries), RUN_KEYS
    )
    chart_video_window = Window.partitionBy("chart_id", "video_id").orderBy("day_no")
    day_no = F.col("day_no")
    rank = F.col("place")
    previous_rank = F.col("previous_place")
    previous_day_no = F.lag(day_no).over(chart_video_window)
    compared = listings.withColumns(
        {
            "is_new": previous_day_no.isNull(),
            "previous_place": F.when(
                previous_day_no == day_no - 1, F.lag(rank).over(chart_video_window)
            ),
            "stays": F.lead(day_no).over(chart_video_window).eqNullSafe(day_no + 1),
        }
    )
    movement = (
        F.when(F.col("is_new"), "new")
        .when(previous_rank.isNull(), "back")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    listing_row = _movement_struct(
        F.when(day_no > 1, F.col("ingestion_date")), rank, previous_rank, movement
    )
    exit_row = _movement_struct(
        F.when(~F.col("stays"), F.col("next_date")), F.lit(None), rank, F.lit("out")
    )
    rows = compared.select("chart_id", F.inline(F.array(listing_row, exit_row)))
    return rows.filter(F.col("ingestion_date").isNotNull())


def streaks(entries: DataFrame) -> DataFrame:
    """Find each video's streaks on a chart. Missed deliveries neither extend nor break a streak."""
    listings = join_on_keys(
        _get_best_ranks(entries, CHART_DAY_KEYS),
        _get_delivered_dates(entries),
        CHART_DAY_KEYS,
    )
    chart_video_window = Window.partitionBy("chart_id", "video_id").orderBy("day_no")
    # Gaps and islands: the cumulative number of missed days is constant within a streak.
    return (
        listings.withColumn(
            "missed", F.col("day_no") - F.row_number().over(chart_video_window)
        )
        .groupBy("chart_id", "video_id", "missed")
        .agg(
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
            F.count("*").cast("int").alias("listed_days"),
            F.min("place").alias("best_place"),
            F.bool_or(F.col("next_date").isNull()).alias("is_open"),
        )
        .drop("missed")
    )


def survival(entries: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days on a chart for each region.

    A video still listed on its chart's last date is right-censored: its duration is a lower bound.
    """
    chart_end_dates = entries.groupBy("chart_id").agg(
        F.max("ingestion_date").alias("chart_end")
    )
    listing_periods = (
        filter_with_video_id(entries)
        .groupBy("region_code", "chart_id", "video_id")
        .agg(
            F.min("ingestion_date").alias("first"),
            F.max("ingestion_date").alias("last"),
        )
    )
    has_ended = F.col("last") < F.col("chart_end")
    duration_counts = (
        join_on_keys(listing_periods, chart_end_dates, ["chart_id"])
        .groupBy("region_code", (F.datediff("last", "first") + 1).alias("stay_days"))
        .agg(
            F.count_if(has_ended).alias("ended"),
            F.count_if(~has_ended).alias("censored"),
        )
    )
    region_window = Window.partitionBy("region_code")
    at_risk = F.sum(F.col("ended") + F.col("censored")).over(
        region_window.orderBy(F.desc("stay_days"))
    )
    survival_prob = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        region_window.orderBy("stay_days")
    )
    return duration_counts.select(
        "region_code", "stay_days", at_risk.alias("at_risk"), "ended", "censored"
    ).withColumn("survival", survival_prob)


def consensus(entries: DataFrame, size: int = 50) -> DataFrame:
    """Build one overall chart per date, ranking videos by most charts, then lowest rank sum."""
    videos = (
        filter_to_latest_runs(_get_best_ranks(entries, RUN_KEYS), entries)
        .groupBy("ingestion_date", "video_id")
        .agg(
            F.count("*").alias("charts"),
            F.sum("place").alias("place_sum"),
            F.min("place").alias("best_place"),
        )
    )
    sort_order = [F.desc("charts"), "place_sum", "video_id"]
    return top_per_group(videos, ["ingestion_date"], sort_order, size).select(
        "ingestion_date",
        F.col("place").alias("overall_place"),
        "video_id",
        "charts",
        "place_sum",
        "best_place",
    )


def _get_best_ranks(entries: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each video's best ``place`` per run or per chart and date, as set by ``group_keys``.

    Call this before joining: duplicate rows compress so well that Spark cannot detect their skew.
    """
    return (
        filter_with_video_id(entries)
        .groupBy(*group_keys, "video_id")
        .agg(F.min("item_no").alias("place"))
    )


def _get_delivered_dates(entries: DataFrame) -> DataFrame:
    """Return each chart's delivered dates with a sequence number, latest run and next date."""
    chart_window = Window.partitionBy("chart_id").orderBy("ingestion_date")
    return get_latest_runs(entries).withColumns(
        {
            "day_no": F.row_number().over(chart_window),
            "next_date": F.lead("ingestion_date").over(chart_window),
        }
    )


def _movement_struct(
    date: Column, rank: Column, previous_rank: Column, movement: Column
) -> Column:
    return F.struct(
        date.alias("ingestion_date"),
        "video_id",
        rank.cast("int").alias("place"),
        previous_rank.alias("previous_place"),
        movement.alias("movement"),
    )
