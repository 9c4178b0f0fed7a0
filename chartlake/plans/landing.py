"""Ingestion job: write fetched runs and externally landed files to a single bronze table.

Bronze is stored as JSON Lines, partitioned by UTC date. Each record holds one raw item plus the
chart and run label that identify its snapshot. One file per run would create millions of small
files, whereas JSON Lines records pack into large files that Spark can split. An imported file with
no readable items is stored as one record with its full ``content``. Files that are not snapshots
are stored in ``_misplaced``.
"""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.dates import as_date, run_label, utc_date
from chartlake.operators.frames import distinct_values
from chartlake.operators.joins import join_on_keys
from chartlake.sources.documents import extract_json_elements
from chartlake.sources.pages import (
    get_contributing_blocks,
    explode_kept_pages,
    build_page_blocks,
    extract_page_items,
    summarise_pages,
)
from chartlake.sources.snapshots import (
    explode_items,
    parse_files,
    snapshot_label,
    with_run_start,
    with_snapshot_date,
)
from chartlake.storage.merge import finish_rewrite, rewrite_partitions
from chartlake.storage.scratch import materialize
from chartlake.storage.table import Table

SNAPSHOT_KEY = ("ingestion_date", "chart_id", "run_label")


def land_snapshots(
    runs: DataFrame, pages: DataFrame, bronze_root: str
) -> list[dt.date]:
    """Upsert every run that has items into bronze and return the dates written.

    A run that stopped early is written with its partial items and ``is_complete`` set to false. An
    existing snapshot with the same key is fully replaced; other snapshots are unchanged.
    """
    summaries = summarise_pages(pages)
    summaries = materialize(
        summaries.groupBy(summaries.columns).agg(F.count("*").alias("copies"))
    )
    blocks = build_page_blocks(summaries)
    selected_pages = explode_kept_pages(
        blocks, _with_snapshot_name(get_contributing_blocks(blocks), runs)
    )
    page_keys = ["run_id", "page_no"]
    copy_counts = summaries.groupBy(page_keys).agg(F.sum("copies").alias("copies"))
    pages_to_load = materialize(selected_pages.join(copy_counts, page_keys))
    records = extract_page_items(pages, pages_to_load).withColumnRenamed(
        "logged_at", "landed_at"
    )
    return _upsert_snapshots(
        bronze_table(runs.sparkSession, bronze_root), pages_to_load, records
    )


def import_files(files: DataFrame, bronze_root: str) -> list[dt.date]:
    """Take the objects of a landing store into bronze, and return the dates that were written.

    Each replaces its chart's namesake, so an import can be repeated.
    """
    spark = files.sparkSession
    dated_files = with_snapshot_date(files).withColumn("run_label", snapshot_label())
    misplaced_table = misplaced_files_table(spark, bronze_root)
    file_keys = ["chart_id", "file_path"]
    misplaced_files = dated_files.filter(F.col("ingestion_date").isNull()).select(
        misplaced_table.schema.names
    )
    unchanged_files = join_on_keys(
        misplaced_table.read(), misplaced_files, file_keys, "left_anti"
    )
    misplaced_table.replace_all(unchanged_files.unionByName(misplaced_files))

    snapshots = dated_files.filter(F.col("ingestion_date").isNotNull())
    has_items = F.col("status") == "ok"
    raw_items = extract_json_elements(
        F.concat(F.lit('{"items":'), "content", F.lit("}")), "items"
    )
    parsed = parse_files(snapshots, "struct<id: string>").withColumns(
        {
            "items": F.when(has_items, raw_items).otherwise(
                F.array(F.lit(None).cast("string"))
            ),
            "content": F.when(~has_items, F.col("content")),
        }
    )
    return _upsert_snapshots(
        bronze_table(spark, bronze_root), snapshots, explode_items(parsed)
    )


def landed_dates(spark: SparkSession, bronze_root: str) -> list[dt.date]:
    """Return the bronze partition dates in ascending order."""
    return [as_date(value) for value in bronze_table(spark, bronze_root).partitions()]


def read_snapshots(
    spark: SparkSession, bronze_root: str, dates: Collection[dt.date]
) -> DataFrame:
    """Read bronze items for ``dates``, parsing ``item`` and adding the run start as ``run_ts``."""
    records = bronze_table(spark, bronze_root).read_partitions(dates)
    items = records.filter(F.col("content").isNull()).drop("content")
    return with_run_start(items).withColumn(
        "item", F.from_json("item", schemas.ITEM_JSON)
    )


def read_empty_or_unreadable_files(
    spark: SparkSession, bronze_root: str, dates: Collection[dt.date]
) -> DataFrame:
    """Return one row per empty or unreadable imported snapshot file for the given dates."""
    records = bronze_table(spark, bronze_root).read_partitions(dates)
    files = with_file_identity(records.filter(F.col("content").isNotNull()))
    return files.select(
        "file_id", "chart_id", "region_code", "file_path", "landed_at", "content"
    )


def with_file_identity(snapshots: DataFrame) -> DataFrame:
    """Add the ``file_path`` and ``file_id`` that identify each snapshot in a file store."""
    date = F.col("ingestion_date").cast("string")
    path = F.format_string("%s/trending_videos_%s.json", date, "run_label")
    file_id = F.xxhash64(F.col("chart_id").cast("string"), path)
    return snapshots.withColumns({"file_path": path, "file_id": file_id})


def bronze_table(spark: SparkSession, bronze_root: str) -> Table:
    """Return the bronze table, which holds the records of all snapshots."""
    return Table(
        spark, bronze_root, schemas.BRONZE, "ingestion_date", embedded_json="item"
    )


def misplaced_files_table(spark: SparkSession, bronze_root: str) -> Table:
    """Return the table of imported files that do not have a valid snapshot path."""
    return Table(
        spark, f"{bronze_root}/_misplaced", schemas.INPUT_TABLES["bronze_files"]
    )


def _upsert_snapshots(
    bronze: Table, snapshots: DataFrame, records: DataFrame
) -> list[dt.date]:
    """Append new snapshots, rewriting only the partitions that already contain a matching key.

    Partial output from an interrupted append also matches by key, so rerunning the job repairs it.
    """
    snapshots = snapshots.select(*SNAPSHOT_KEY).distinct()
    dates = distinct_values(snapshots, "ingestion_date")
    records = (
        bronze.empty()
        .unionByName(records, allowMissingColumns=True)
        .select(bronze.schema.names)
    )
    finish_rewrite(bronze)
    matched = join_on_keys(
        bronze.read_partitions(dates), snapshots, SNAPSHOT_KEY, "left_semi"
    )
    dates_to_rewrite = distinct_values(matched, "ingestion_date")
    needs_rewrite = F.col("ingestion_date").isin(dates_to_rewrite)

    def replace_snapshots(existing: DataFrame) -> DataFrame:
        unchanged = join_on_keys(existing, snapshots, SNAPSHOT_KEY, "left_anti")
        return unchanged.unionByName(records.filter(needs_rewrite))

    rewrite_partitions(bronze, dates_to_rewrite, replace_snapshots)
    if len(dates) > len(dates_to_rewrite):
        bronze.append(records.filter(~needs_rewrite), len(dates))
    return dates


def _with_snapshot_name(blocks: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the snapshot key to each block, keeping only the most recently started run per key."""
    snapshots = runs.select(
        "run_id",
        "chart_id",
        "region_code",
        utc_date(F.col("run_ts")).alias("ingestion_date"),
        run_label(F.col("run_ts")).alias("run_label"),
    )
    recency_rank = F.rank().over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.desc("run_id"))
    )
    ranked = blocks.join(snapshots, "run_id").withColumn("recency", recency_rank)
    return ranked.filter(F.col("recency") == 1).drop("recency")
