"""Read the input tables from a data directory, where each is stored as ``NAME.parquet``."""

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from chartlake.functions.dates import date_literal, utc_midnight
from chartlake.operators.frames import build_range_filter
from chartlake.schemas import INPUT_TABLES
from chartlake.sources.categories import build_category_lookup, with_category_name
from chartlake.sources.items import flatten_items
from chartlake.sources.snapshots import filter_files_by_dates, list_snapshot_dates
from chartlake.storage.files import FileSystem

BATCH_BYTES = 256 * 2**30


def stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader for files of any age, with micro-batches of about ``batch_bytes``."""
    reader = spark.readStream.schema(schema)
    # By default, Spark skips files that are more than a week older than the newest file.
    return reader.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


@dataclass(frozen=True)
class Inputs:
    """Lazy readers with declared schemas. A table may be one file or a folder of files.

    A stream works off a backlog in batches of about ``batch_bytes``. ``bytes_per_parser`` is the
    least amount of stored JSON that is worth a task of its own.
    """

    spark: SparkSession
    data_dir: str
    batch_bytes: int = BATCH_BYTES
    bytes_per_parser: int = 2**20

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self._path(name))

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream."""
        reader = stream_reader(self.spark, INPUT_TABLES[name], self.batch_bytes)
        path = self._path(name)
        if FileSystem(self.spark, path).is_folder(path):
            return reader.parquet(path)
        # File streams require a directory or a glob, so match a single file with a glob.
        return reader.parquet(self._path(f"{{{name}}}"))

    def fetches(self, since: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
        """Return the runs, optionally since a UTC date, and the pages that may belong to them."""
        runs = self.table("ingest_runs")
        pages = self._shared_out(
            self.table("api_pages"), "api_pages", "run_id", "page_no"
        )
        if since is None:
            return runs, pages
        recent_runs = runs.filter(F.col("run_ts") >= utc_midnight(date_literal(since)))
        # Run ids increase over time, so a range filter lets the scan skip older response bodies.
        return recent_runs, pages.filter(build_range_filter(recent_runs, "run_id"))

    def files(self, dates: Collection[dt.date] = ()) -> DataFrame:
        """Read the landed files for batch parsing, optionally only the snapshots for ``dates``."""
        files = self._shared_out(self.table("bronze_files"), "bronze_files", "file_id")
        return (
            filter_files_by_dates(files, dates).select(files.columns)
            if dates
            else files
        )

    def arriving_files(self) -> DataFrame:
        """Stream the landed files for parsing."""
        return self._shared_out(self.stream("bronze_files"), "bronze_files", "file_id")

    def arriving_pages(self) -> DataFrame:
        """Stream the logged API pages for parsing."""
        return self._shared_out(
            self.stream("api_pages"), "api_pages", "run_id", "page_no"
        )

    def newest_date(self) -> dt.date | None:
        """Return the latest date that has a snapshot file, reading only file paths."""
        return max(list_snapshot_dates(self.table("bronze_files")), default=None)

    def categories(self) -> DataFrame:
        """Return the category name lookup, keyed by region and category id."""
        return build_category_lookup(self.table("category_files"))

    def entries(self) -> DataFrame:
        """Return bronze items as flat, typed entries with descriptions, including duplicates."""
        return flatten_items(self.table("bronze_items"), "snippet.description")

    def named_entries(self) -> DataFrame:
        """Return the entries enriched with category names, as in the silver table."""
        return with_category_name(self.entries(), self.categories())

    def _shared_out(self, df: DataFrame, name: str, *keys: str) -> DataFrame:
        """Repartition to increase parallelism if the table is stored as a few large files.

        JSON compresses so well that gigabytes fit into one row group, which only one task can read.
        """
        path = self._path(name)
        num_files, stored_bytes = FileSystem(self.spark, path).size(path)
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = min(parallelism, stored_bytes // self.bytes_per_parser)
        return (
            df.repartition(num_partitions, *keys) if num_partitions > num_files else df
        )

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
