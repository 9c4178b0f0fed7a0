"""Silver jobs: flatten and cast raw items, join category names and write date partitions."""

import datetime as dt
import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.errors import NoSnapshotsError, WriteRefusedError
from chartlake.functions.dates import as_date
from chartlake.operators.frames import cached, run_concurrently
from chartlake.operators.joins import join_on_keys
from chartlake.plans.landing import (
    read_empty_or_unreadable_files,
    landed_dates,
    read_snapshots,
)
from chartlake.quality.files import require_readable
from chartlake.quality.reruns import deduplicate_snapshots
from chartlake.sources.categories import with_category_name
from chartlake.sources.items import (
    to_bronze_items,
    flatten_items,
    has_malformed_field,
    malformed_fields,
)
from chartlake.sources.snapshots import (
    extract_file_items,
    filter_files_by_dates,
    parse_files,
    list_snapshot_dates,
    get_unreadable_files,
)
from chartlake.storage.lake import Lake
from chartlake.storage.merge import finish_rewrite
from chartlake.storage.stream_progress import StreamProgress

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverLoadResult:
    """Result of a silver load: the dates overwritten and the number of files quarantined."""

    dates: list[dt.date]
    unreadable_files: int


def build_silver_rows(items: DataFrame, categories: DataFrame | None) -> DataFrame:
    """Transform items to the silver schema. Without a lookup, ``category_name`` is null."""
    entries = flatten_items(items)
    if categories is None:
        enriched = entries.withColumn("category_name", F.lit(None).cast("string"))
    else:
        enriched = with_category_name(entries, categories)
    return enriched.withColumn("processed_timestamp", F.current_timestamp())


def exclude_takedowns(lake: Lake, entries: DataFrame) -> DataFrame:
    """Filter out entries for videos in the takedowns table."""
    if not lake.takedowns.exists():
        return entries
    return join_on_keys(entries, lake.takedowns.read(), ["video_id"], "left_anti")


def parse_for_loading(files: DataFrame) -> DataFrame:
    """Parse files, keeping the raw ``content`` only for those that will be quarantined."""
    content = F.when(F.col("items").isNull(), F.col("content"))
    return parse_files(files).withColumn("content", content)


def run_silver(
    lake: Lake,
    files: DataFrame,
    categories: DataFrame,
    processing_date: dt.date | str | None = None,
    *,
    strict: bool = False,
    latest_run_only: bool = False,
) -> SilverLoadResult:
    """Overwrite one silver partition from its snapshot files, defaulting to the latest date.

    Raises an error if the date has no snapshot files, so a mistyped date cannot empty a partition.
    """
    dates = [
        _resolve_processing_date(processing_date, lambda: list_snapshot_dates(files))
    ]
    return load_files(
        lake, files, categories, dates, strict=strict, latest_run_only=latest_run_only
    )


def load_files(
    lake: Lake,
    files: DataFrame,
    categories: DataFrame,
    dates: Collection[dt.date],
    *,
    strict: bool = False,
    latest_run_only: bool = False,
) -> SilverLoadResult:
    """Overwrite the given silver partitions from their snapshot files, parsing each file once.

    Unreadable files are quarantined; with ``strict``, they fail the load before any write. All runs
    are loaded unless ``latest_run_only`` is set, which keeps the latest run per chart and date and
    deduplicates it by video. If a stream writes to silver, stop it before reloading.
    """
    with cached(parse_for_loading(filter_files_by_dates(files, dates))) as parsed:
        items = extract_file_items(parsed)
        entries = build_silver_rows(
            deduplicate_snapshots(items) if latest_run_only else items, categories
        )
        return _overwrite_dates(
            lake, entries, get_unreadable_files(parsed), dates, strict
        )


def run_silver_on_landed(
    lake: Lake,
    categories: DataFrame,
    processing_date: dt.date | str | None = None,
    **options: bool,
) -> dt.date:
    """Overwrite one silver partition from bronze (the latest by default) and return its date."""
    date = _resolve_processing_date(
        processing_date, lambda: landed_dates(lake.spark, lake.bronze_root)
    )
    load_landed(lake, categories, [date], **options)
    return date


def load_landed(
    lake: Lake,
    categories: DataFrame,
    dates: Collection[dt.date],
    *,
    strict: bool = False,
    latest_run_only: bool = False,
) -> SilverLoadResult:
    """Overwrite the given silver partitions from bronze. See ``load_files`` for the options."""
    items = to_bronze_items(read_snapshots(lake.spark, lake.bronze_root, dates))
    entries = build_silver_rows(
        deduplicate_snapshots(items) if latest_run_only else items, categories
    )
    files_without_items = read_empty_or_unreadable_files(
        lake.spark, lake.bronze_root, dates
    )
    with cached(get_unreadable_files(parse_files(files_without_items))) as unreadable:
        return _overwrite_dates(lake, entries, unreadable, dates, strict)


def backfill_silver(lake: Lake, items: DataFrame, categories: DataFrame | None) -> None:
    """Rebuild the entire silver table from bronze items. Dates not in ``items`` are cleared."""
    if StreamProgress(lake.silver).has_stream():
        raise WriteRefusedError(
            f"{lake.silver.path} is fed by a stream, whose rows would be lost"
        )
    finish_rewrite(lake.silver)
    lake.silver.replace_all(
        exclude_takedowns(lake, build_silver_rows(items, categories))
    )


def backfill_silver_strictly(
    lake: Lake, items: DataFrame, categories: DataFrame | None = None
) -> None:
    """Rebuild silver from valid items and quarantine those with a malformed field.

    ``backfill_silver`` instead converts malformed values to null, making them indistinguishable
    from hidden counters.
    """
    valid_items = items.filter(~has_malformed_field())
    rejected_items = items.filter(has_malformed_field()).withColumn(
        "malformed", malformed_fields()
    )
    run_concurrently(
        lake.spark,
        lambda: backfill_silver(lake, valid_items, categories),
        lambda: lake.quarantined_items.replace_all(rejected_items),
    )


def _overwrite_dates(
    lake: Lake,
    entries: DataFrame,
    unreadable: DataFrame,
    dates: Collection[dt.date],
    strict: bool,
) -> SilverLoadResult:
    quarantine = lake.quarantined_files
    unreadable_count = unreadable.count()
    if strict:
        require_readable(unreadable)
    with StreamProgress(lake.silver).reloading(dates):
        run_concurrently(
            lake.spark,
            lambda: lake.silver.replace_partitions(
                exclude_takedowns(lake, entries), dates
            ),
            lambda: quarantine.replace_partitions(unreadable, dates),
        )
    if unreadable_count:
        logger.warning(
            "set %d unreadable files aside in %s", unreadable_count, quarantine.path
        )
    return SilverLoadResult(sorted(dates), unreadable_count)


def _resolve_processing_date(
    processing_date: dt.date | str | None, list_dates: Callable[[], list[dt.date]]
) -> dt.date:
    """Return the requested or latest date. A malformed date fails before dates are listed."""
    requested_date = None if processing_date is None else as_date(processing_date)
    available_dates = list_dates()
    if requested_date and requested_date not in available_dates:
        raise NoSnapshotsError(
            f"the landing store has no snapshot file for {requested_date}"
        )
    if not available_dates:
        raise NoSnapshotsError(
            "the landing store has no date folder with a snapshot file"
        )
    return requested_date or available_dates[-1]
