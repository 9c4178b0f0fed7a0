"""Maintenance jobs that modify stored history without a reload: relabel, delete and compact.

Relabelling and deletion refresh gold before rewriting silver. Pending work is derived from silver,
so a job interrupted at any point can be recovered by rerunning it.
"""

import datetime as dt
import itertools
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.dates import as_date, date_array
from chartlake.operators.frames import distinct_values
from chartlake.operators.joins import join_on_keys
from chartlake.plans import gold
from chartlake.plans.daily import still_caught_up
from chartlake.plans.silver import exclude_takedowns
from chartlake.storage.lake import Lake
from chartlake.storage.merge import finish_rewrite, rewrite_partitions
from chartlake.storage.scratch import materialize

TARGET_FILE_BYTES = 128 * 2**20


def most_common_category_names(categories: DataFrame) -> DataFrame:
    """Return each category ID's most common name across regions, breaking ties by name order."""
    name_counts = categories.dropna().groupBy("category_id", "category_name").count()
    most_common_name = F.min(F.struct(-F.col("count"), "category_name"))[
        "category_name"
    ]
    return name_counts.groupBy("category_id").agg(
        most_common_name.alias("category_name")
    )


def relabel_categories(lake: Lake, lookup: DataFrame) -> DataFrame:
    """Update silver's category names from a new lookup and restate the daily gold tables.

    ``lookup`` has ``category_id``, ``category_name`` and, if region-specific, ``region_code``.
    IDs missing from the lookup get a null name. Only partitions in which a name changes are
    rewritten. Returns the ``relabelled_rows`` count per date and new name.
    """
    join_keys = [
        name for name in ("region_code", "category_id") if name in lookup.columns
    ]
    new_names = materialize(
        lookup.dropna(subset=join_keys).select(*join_keys, "category_name")
    )

    def relabel(entries: DataFrame) -> DataFrame:
        return join_on_keys(entries.drop("category_name"), new_names, join_keys, "left")

    finish_rewrite(lake.silver)
    old_name = F.col("category_name").alias("old_name")
    row_counts = relabel(
        lake.silver.read().groupBy("ingestion_date", *join_keys, old_name).count()
    )
    changes = materialize(
        row_counts.filter(~F.col("old_name").eqNullSafe(F.col("category_name")))
        .groupBy("ingestion_date", "category_name")
        .agg(F.sum("count").alias("relabelled_rows"))
    )
    _rewrite_silver_and_gold(lake, distinct_values(changes, "ingestion_date"), relabel)
    return changes


def take_down(lake: Lake, video_ids: DataFrame) -> list[dt.date]:
    """Delete videos from silver and the three gold tables, given a single-column DataFrame of IDs.

    The takedown request is persisted first, so all later silver loads exclude these videos.
    Returns the dates that contained them; no other partitions are rewritten.
    """
    requested_ids = video_ids.toDF("video_id").dropna().distinct()
    new_takedowns = materialize(exclude_takedowns(lake, requested_ids))
    if not new_takedowns.isEmpty():
        lake.takedowns.append(new_takedowns)
    finish_rewrite(lake.silver)
    entries = lake.silver.read()
    entries_to_delete = join_on_keys(
        entries, lake.takedowns.read(), ["video_id"], "left_semi"
    )
    dates = distinct_values(entries_to_delete, "ingestion_date")
    if dates:
        lake.channel_performance.replace_all(
            gold.channel_performance(exclude_takedowns(lake, entries))
        )
    _rewrite_silver_and_gold(lake, dates, lambda df: exclude_takedowns(lake, df))
    return dates


def compact_silver(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> list[dt.date]:
    """Compact small files in every partition except the latest and return the dates rewritten.

    A partition is skipped if its average file size is at least about half of ``target_bytes``.
    """
    finish_rewrite(lake.silver)
    sizes = {
        as_date(value): lake.silver.size(value)
        for value in lake.silver.partitions()[:-1]
    }
    target_file_counts = {
        date: -(-size_bytes // target_bytes)
        for date, (file_count, size_bytes) in sizes.items()
        if file_count > 1 + 2 * size_bytes // target_bytes
    }
    *offsets, total_files = itertools.accumulate(target_file_counts.values(), initial=0)

    def repartition_by_output_file(entries: DataFrame) -> DataFrame:
        date_index = F.array_position(
            date_array(target_file_counts), F.col("ingestion_date")
        ).cast("int")
        offset, num_files = (
            F.element_at(F.lit(list(values)), date_index)
            for values in (offsets, target_file_counts.values())
        )
        return entries.repartitionById(
            total_files, offset + F.pmod(F.hash("entry_id"), num_files)
        )

    target_table = replace(lake.silver, layout=repartition_by_output_file)
    with still_caught_up(lake, target_file_counts):
        rewrite_partitions(target_table, target_file_counts, lambda entries: entries)
    return list(target_file_counts)


def _rewrite_silver_and_gold(
    lake: Lake, dates: list[dt.date], change: Callable[[DataFrame], DataFrame]
) -> None:
    if dates:
        gold.replace_daily_tables(
            lake, change(lake.silver.read_partitions(dates)), dates
        )
        with still_caught_up(lake, dates):
            rewrite_partitions(lake.silver, dates, change)
