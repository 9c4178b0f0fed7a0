"""Deduplicate redeliveries and same-day reruns, or measure how much they inflate gold totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import join_on_keys
from chartlake.operators.ranking import first_per_group

CHART_DAY_KEYS = ("chart_id", "ingestion_date")
RUN_KEYS = (*CHART_DAY_KEYS, "run_ts")


def get_latest_runs(entries: DataFrame) -> DataFrame:
    """Return the start time (``run_ts``) of the latest run for each chart and date."""
    return entries.groupBy(*CHART_DAY_KEYS).agg(F.max("run_ts").alias("run_ts"))


def filter_to_latest_runs(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep rows from the latest run for each chart and date, even if an earlier run was longer.

    The latest run is determined from ``entries``, because it may have no rows in ``df``.
    """
    return df.join(get_latest_runs(entries), list(RUN_KEYS), "left_semi")


def deduplicate_snapshots(items: DataFrame) -> DataFrame:
    """Keep the first item per video from the highest run label for each chart and date."""
    max_labels = items.groupBy(*CHART_DAY_KEYS).agg(
        F.max("run_label").alias("run_label")
    )
    latest = join_on_keys(
        items.dropna(subset="id"), max_labels, max_labels.columns, "left_semi"
    )
    return first_per_group(latest, [*CHART_DAY_KEYS, "id"], ["item_no"])


def final_charts(entries: DataFrame) -> DataFrame:
    """Return each video's best-ranked entry in the latest run for each chart and date."""
    details = F.struct("item_no", "view_count", "like_count")
    listings = (
        entries.filter(F.col("video_id").isNotNull())
        .groupBy(*RUN_KEYS, "video_id")
        .agg(F.min_by(details, F.struct("item_no", "entry_id")).alias("best"))
    )
    return filter_to_latest_runs(listings, entries).select(
        *CHART_DAY_KEYS, "video_id", "run_ts", "best.*"
    )


def inflation(entries: DataFrame) -> DataFrame:
    """Break down each date's rows and views into redelivered, superseded, listed twice and kept.

    Rows are rolled up from entry to listing, run, chart and date. Each level carries the totals
    remaining after each deduplication stage, and a cause is the difference between two stages.
    """
    # Group by entry id when the video id is null, so those entries are not treated as duplicates.
    fallback_key = F.when(F.col("video_id").isNull(), F.col("entry_id"))
    entry_counts = entries.groupBy(*RUN_KEYS, "video_id", "item_no", "entry_id").agg(
        F.count("*").alias("copies"),
        F.coalesce(F.max("view_count"), F.lit(0)).alias("views"),
    )
    listing_totals = entry_counts.groupBy(*RUN_KEYS, "video_id", fallback_key).agg(
        F.sum("copies").alias("delivered_rows"),
        F.sum(F.col("copies") * F.col("views")).alias("delivered_views"),
        F.count("*").alias("distinct_rows"),
        F.sum("views").alias("distinct_views"),
        F.lit(1).alias("kept_rows"),
        F.min_by("views", F.struct("item_no", "entry_id")).alias("kept_views"),
    )
    run_totals = listing_totals.groupBy(*RUN_KEYS).agg(
        *_sum_columns("delivered", "distinct", "kept")
    )
    chart_totals = run_totals.groupBy(*CHART_DAY_KEYS).agg(
        *_sum_columns("delivered", "distinct"),
        F.max_by("distinct_rows", "run_ts").alias("latest_rows"),
        F.max_by("distinct_views", "run_ts").alias("latest_views"),
        F.max_by("kept_rows", "run_ts").alias("kept_rows"),
        F.max_by("kept_views", "run_ts").alias("kept_views"),
    )
    causes = F.array(
        _removal_cause_struct("redelivered", "delivered", "distinct"),
        _removal_cause_struct("superseded", "distinct", "latest"),
        _removal_cause_struct("listed_twice", "latest", "kept"),
        _removal_cause_struct("kept", "kept", None),
    )
    return (
        chart_totals.groupBy("ingestion_date")
        .agg(*_sum_columns("delivered", "distinct", "latest", "kept"))
        .select("ingestion_date", "delivered_views", F.inline(causes))
        .filter(F.col("row_count") > 0)
        .withColumn("view_share", F.try_divide("total_views", "delivered_views"))
        .drop("delivered_views")
    )


def _sum_columns(*stages: str) -> list[Column]:
    column_names = [
        f"{stage}_{metric}" for stage in stages for metric in ("rows", "views")
    ]
    return [F.sum(name).alias(name) for name in column_names]


def _removal_cause_struct(cause: str, stage: str, next_stage: str | None) -> Column:
    def stage_delta(metric: str) -> Column:
        return F.col(f"{stage}_{metric}") - (
            F.col(f"{next_stage}_{metric}") if next_stage else 0
        )

    return F.struct(
        F.lit(cause).alias("cause"),
        stage_delta("rows").alias("row_count"),
        stage_delta("views").alias("total_views"),
    )
