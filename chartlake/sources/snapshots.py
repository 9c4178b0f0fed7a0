"""Find the snapshots among the objects of the landing store, and read their items.

A snapshot is a file ``YYYY-MM-DD/trending_videos_*.json`` holding a JSON array of items.
"""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.dates import run_start, utc_midnight
from chartlake.functions.parsing import iso_date
from chartlake.operators.frames import distinct_values
from chartlake.sources.documents import with_parsed_json
from chartlake.sources.items import to_bronze_items

UNREADABLE_STATUSES = ("blank", "corrupt", "wrong_shape")

_SNAPSHOT_PATH_PATTERN = r"\A([^/]*)/trending_videos_([^/]*)\.json\z"
_JSON_WHITESPACE_PATTERN = r"\A[ \t\r\n]*\z"


def with_snapshot_date(files: DataFrame) -> DataFrame:
    """Add ``ingestion_date``, parsed from the folder name; null for non-snapshot files."""
    folder = F.regexp_extract("file_path", _SNAPSHOT_PATH_PATTERN, 1)
    return files.withColumn("ingestion_date", iso_date(folder))


def list_snapshot_dates(files: DataFrame) -> list[dt.date]:
    """Return the distinct snapshot dates in ascending order, reading only file paths."""
    return distinct_values(with_snapshot_date(files), "ingestion_date")


def filter_files_by_dates(files: DataFrame, dates: Collection[dt.date]) -> DataFrame:
    """Return the snapshot files for ``dates``, which must not be empty."""
    # A range filter on the path enables data skipping; a filter on the parsed date does not.
    in_range = F.col("file_path").between(
        str(min(dates)), str(max(dates) + dt.timedelta(days=1))
    )
    dated_files = with_snapshot_date(files.filter(in_range))
    return dated_files.filter(F.col("ingestion_date").isin(list(dates)))


def parse_files(files: DataFrame, item_schema: str = schemas.ITEM_JSON) -> DataFrame:
    """Add ``ingestion_date``, ``status`` and the parsed ``items`` to each file.

    The status is the first match among ``stray`` (not a snapshot path), ``blank``,
    ``corrupt`` (invalid JSON), ``wrong_shape`` (not an array of objects), ``empty`` and ``ok``.
    ``items`` is null unless the status is ``empty`` or ``ok``.
    """
    is_snapshot = F.col("ingestion_date").isNotNull()
    parsed = with_parsed_json(
        with_snapshot_date(files),
        F.when(is_snapshot, F.col("content")),
        f"array<{item_schema}>",
    )
    has_only_objects = F.forall("document", lambda item: item.isNotNull())
    status = (
        F.when(~is_snapshot, "stray")
        .when(F.size("items") > 0, "ok")
        .when(F.size("items") == 0, "empty")
        .when(F.col("is_json"), "wrong_shape")
        .when(F.col("content").rlike(_JSON_WHITESPACE_PATTERN), "blank")
        .otherwise("corrupt")
    )
    return (
        parsed.withColumn("items", F.when(has_only_objects, F.col("document")))
        .withColumn("status", status)
        .drop("document", "is_json")
    )


def extract_file_items(parsed_files: DataFrame) -> DataFrame:
    """Explode the readable files into one row per item, using the bronze item schema."""
    runs = with_run_start(parsed_files.withColumn("run_label", snapshot_label()))
    return to_bronze_items(explode_items(runs))


def snapshot_label() -> Column:
    """Extract the run label, which identifies a run within its date, from the file name."""
    return F.regexp_extract("file_path", _SNAPSHOT_PATH_PATTERN, 2)


def with_run_start(snapshots: DataFrame) -> DataFrame:
    """Add ``run_ts`` from the run label, defaulting to UTC midnight if it is not a valid time."""
    date = F.col("ingestion_date")
    label = F.col("run_label")
    return snapshots.withColumn(
        "run_ts", F.coalesce(run_start(date, label), utc_midnight(date))
    )


def explode_items(df: DataFrame) -> DataFrame:
    """Explode the ``items`` array into one row per ``item``, with a 1-based ``item_no``."""
    # For a bare column, Spark would infer a size filter that parses the JSON a second time.
    items = F.coalesce("items", F.array())
    exploded = df.select("*", F.posexplode(items).alias("item_no", "item")).drop(
        "items"
    )
    return exploded.withColumn("item_no", F.col("item_no") + 1)


def get_unreadable_files(parsed_files: DataFrame) -> DataFrame:
    """Return the unreadable snapshot files with their content and failure ``reason``."""
    # Use explode instead of a filter, which Spark would push down, parsing the JSON twice.
    reason = F.when(F.col("status").isin(*UNREADABLE_STATUSES), F.array("status"))
    return parsed_files.withColumn("reason", F.explode(reason)).drop("status", "items")
