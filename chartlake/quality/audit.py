"""Reconcile the stored gold tables against their source entries.

The gold job refreshes one date at a time, so a skipped run, a reloaded silver partition or a
late-arriving snapshot can leave gold incorrect without any job failing. This audit detects that.
"""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.plans import gold
from chartlake.storage.lake import Lake
from chartlake.storage.table import Table


def audit_gold(lake: Lake, entries: DataFrame) -> DataFrame:
    """Count current, stale, missing and surplus rows per gold table and date.

    A stale row differs from the values recomputed from ``entries``; a surplus row should not exist
    at all. The channel table aggregates across all dates, so its ``ingestion_date`` is null.
    """
    audits = [
        _audit_table(
            lake.daily_category_performance,
            gold.daily_category_performance(entries),
            ["ingestion_date", "category_name"],
        ),
        _audit_table(
            lake.daily_most_liked_video,
            gold.daily_most_liked_video(entries),
            ["ingestion_date"],
        ),
        _audit_table(
            lake.channel_performance,
            gold.channel_performance(entries),
            ["channel_title"],
        ),
    ]
    return reduce(DataFrame.union, audits)


def find_gold_mismatches(lake: Lake) -> DataFrame:
    """Return the audit rows where gold does not match the lake's silver table."""
    mismatch_count = F.col("stale_rows") + F.col("missing_rows") + F.col("surplus_rows")
    return audit_gold(lake, lake.silver.read()).filter(mismatch_count > 0)


def repair_gold(lake: Lake, mismatches: DataFrame) -> list[dt.date]:
    """Refresh gold for the dates in ``mismatches`` and return those dates.

    Writes nothing if ``mismatches`` is empty. Any mismatch also rebuilds the channel table.
    """
    mismatch_dates = [
        row[0] for row in mismatches.select("ingestion_date").distinct().collect()
    ]
    dates = sorted(filter(None, mismatch_dates))
    if mismatch_dates:
        gold.refresh_gold(lake, dates)
    return dates


def _audit_table(table: Table, expected: DataFrame, keys: list[str]) -> DataFrame:
    row = F.struct(*table.schema.names)
    actual = table.read().select(*keys, row.alias("stored"))
    expected_row = row.alias("due")
    comparison = (
        actual.unionByName(
            expected.select(*keys, expected_row), allowMissingColumns=True
        )
        .groupBy(keys)
        .agg(
            F.max("stored").alias("stored"),
            F.max("due").alias("due"),
            (F.count("stored") - F.count("due")).alias("excess"),
        )
    )
    date = F.col(table.partition_by) if table.partition_by else F.lit(None).cast("date")
    is_current = F.col("stored") == F.col("due")
    return comparison.groupBy(
        F.lit(table.name).alias("gold_table"), date.alias("ingestion_date")
    ).agg(
        F.count_if(is_current).alias("current_rows"),
        F.count_if(~is_current).alias("stale_rows"),
        F.count_if(F.col("excess") < 0).alias("missing_rows"),
        F.sum(F.greatest("excess", F.lit(0))).alias("surplus_rows"),
    )
