"""Run each batch job against a data directory in a scratch lake and return its stored output."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.aggregates import sum_or_zero
from chartlake.functions.dates import utc_date, week_start
from chartlake.operators.frames import distinct_values
from chartlake.operators.joins import join_on_keys
from chartlake.plans import daily, gold, incremental, landing, maintenance, silver
from chartlake.sources.inputs import Inputs
from chartlake.sources.items import to_bronze_items, is_late, newest_date
from chartlake.sources.snapshots import (
    list_snapshot_dates,
    snapshot_label,
    with_snapshot_date,
)
from chartlake.storage.lake import Lake

_DAY = dt.timedelta(days=1)


def land_bronze_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each fetched run as a bronze snapshot and return the ingested items."""
    bronze_root = Lake.scratch(spark).bronze_root
    dates = landing.land_snapshots(*Inputs(spark, data_dir).fetches(), bronze_root)
    return landing.read_snapshots(spark, bronze_root, dates).select(
        "chart_id",
        F.col("ingestion_date").cast("string").alias("folder"),
        "run_label",
        "item_no",
        F.col("item.id").alias("video_id"),
        F.col("item.snippet.title").alias("video_title"),
        "is_complete",
    )


def category_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the regional category files into the lookup table used to enrich silver."""
    return Inputs(spark, data_dir).categories()


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot files for the latest date into silver."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    silver.run_silver(lake, inputs.files(), inputs.categories())
    return lake.silver.read().select(
        "chart_id", "region_code", *_silver_output_columns()
    )


def bronze_to_silver_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time files, then reprocess the second-latest date including late-arriving files.

    The date is reprocessed twice to simulate a scheduler retry. Returns silver's row count and
    total views per date and category.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    files = inputs.files()
    categories = inputs.categories()
    dates = list_snapshot_dates(files)
    if dates:
        silver.load_files(
            lake, with_snapshot_date(files).filter(~is_late()), categories, dates
        )
        for _ in range(2):
            silver.run_silver(lake, files, categories, processing_date=dates[-2:][0])
    return (
        lake.silver.read()
        .groupBy("ingestion_date", "category_name")
        .agg(F.count("*").alias("row_count"), F.sum("view_count").alias("total_views"))
    )


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full silver history from the bronze items."""
    return (
        _build_backfilled_lake(Inputs(spark, data_dir))
        .silver.read()
        .select("entry_id", *_silver_output_columns())
    )


def silver_strict_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver in strict mode and return the malformed values of each quarantined item."""
    lake = Lake.scratch(spark)
    silver.backfill_silver_strictly(lake, Inputs(spark, data_dir).table("bronze_items"))
    return (
        lake.quarantined_items.read()
        .select(
            "entry_id",
            F.inline("malformed"),
            "ingestion_date",
            F.col("id").alias("video_id"),
        )
        .distinct()
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job on the silver table and return the union of all three gold tables."""
    lake = _build_backfilled_lake(Inputs(spark, data_dir))
    gold.run_gold(lake)
    return gold.union_gold_tables(lake)


def gold_daily_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the views, likes, comments and videos per category for every date."""
    table = Lake.scratch(spark).daily_category_performance
    table.replace_covered(
        gold.daily_category_performance(Inputs(spark, data_dir).named_entries())
    )
    return table.read()


def gold_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the all-time video, view and like totals per channel title."""
    table = Lake.scratch(spark).channel_performance
    table.replace_all(gold.channel_performance(Inputs(spark, data_dir).entries()))
    return table.read()


def gold_daily_most_liked_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the most liked video for every date."""
    table = Lake.scratch(spark).daily_most_liked_video
    table.replace_covered(
        gold.daily_most_liked_video(Inputs(spark, data_dir).named_entries())
    )
    return table.read()


def gold_late_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from on-time rows, then refresh the dates affected by late-arriving rows."""
    entries = Inputs(spark, data_dir).named_entries()
    lake = Lake.scratch(spark)
    gold.backfill_daily_tables(lake, entries.filter(~is_late()))
    return gold.refresh_stale_dates(lake, entries, is_late())


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the fetched pages through bronze, silver and gold, and return the category table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    daily.run_daily(lake, *inputs.fetches(), inputs.categories())
    return lake.daily_category_performance.read()


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process pending dates after a backfill, simulating an interruption between silver and gold.

    The restarted job receives only the lake's root path. Returns the channel table.
    """
    inputs = Inputs(spark, data_dir)
    files = inputs.files()
    categories = inputs.categories()
    interrupted_lake = _build_backfilled_lake(inputs)
    daily.catch_up_silver(interrupted_lake, files, categories)
    restarted_lake = Lake(spark, interrupted_lake.root)
    daily.catch_up(restarted_lake, files, categories)
    if not restarted_lake.channel_performance.exists():
        gold.run_gold(restarted_lake)
    return restarted_lake.channel_performance.read()


def category_relabel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel all history with each category ID's most common name and return the gold totals."""
    inputs = Inputs(spark, data_dir)
    lake = _build_backfilled_lake(inputs)
    gold.backfill_daily_tables(lake, lake.silver.read())
    changes = maintenance.relabel_categories(
        lake, maintenance.most_common_category_names(inputs.categories())
    )
    join_keys = ["ingestion_date", "category_name"]
    most_liked = lake.daily_most_liked_video.read().select(
        *join_keys, F.lit(True).alias("leads")
    )
    totals = join_on_keys(
        lake.daily_category_performance.read(), changes, join_keys, "left"
    )
    return join_on_keys(totals, most_liked, join_keys, "left").select(
        *join_keys,
        "video_count",
        "total_views",
        F.coalesce("relabelled_rows", F.lit(0)).alias("relabelled_rows"),
        F.col("leads").isNotNull().alias("has_most_liked"),
    )


def channel_performance_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load channel totals as of three days before the latest date, then merge daily batches.

    The last batch is submitted twice to simulate a scheduler retry.
    """
    entries = Inputs(spark, data_dir).entries()
    totals = incremental.ChannelTotals(Lake.scratch(spark))
    latest_date = newest_date(entries)
    if latest_date is None:
        return totals.changes_since(None)
    cutoff = latest_date - 3 * _DAY
    incremental.merge_arrivals(totals, entries, None, cutoff)
    days = [
        day
        for day in distinct_values(entries, utc_date(F.col("landed_at")))
        if day >= cutoff
    ]
    for day in days + days[-1:]:
        incremental.merge_arrivals(totals, entries, day, day + _DAY)
    return totals.changes_since(cutoff)


def video_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert weekly batches into the table that holds the latest record per video."""
    entries = Inputs(spark, data_dir).entries()
    videos = incremental.CurrentVideos(Lake.scratch(spark))
    for batch_start in distinct_values(
        entries, week_start(utc_date(F.col("landed_at")))
    ):
        incremental.merge_arrivals(videos, entries, batch_start, batch_start + 7 * _DAY)
    return videos.read().drop("entry_id")


def video_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each video's title and category."""
    table = Lake.scratch(spark).video_title_history
    table.replace_all(incremental.title_history(Inputs(spark, data_dir).entries()))
    return table.read()


def _build_backfilled_lake(inputs: Inputs) -> Lake:
    lake = Lake.scratch(inputs.spark)
    silver.backfill_silver(lake, inputs.table("bronze_items"), inputs.categories())
    return lake


def _silver_output_columns() -> list[Column | str]:
    return [
        "category_id",
        "video_id",
        "video_title",
        "publish_timestamp",
        "channel_title",
        F.array_join("tags", "|").alias("tag_list"),
        "view_count",
        "like_count",
        "comment_count",
        "category_name",
        "ingestion_date",
    ]
