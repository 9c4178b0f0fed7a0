"""Read JSON files directly from an object store, using the input table schemas.

Files are read whole and parsed later, so a corrupt file can be quarantined with its content. A file
is opened only if its content is needed and it passes the path filters, such as the silver job's
date filter. As usual in Spark, names that start with a dot or an underscore are ignored.
"""

import datetime as dt
from collections.abc import Collection
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from chartlake.errors import InvalidDateError, NoCategoriesError, NoSnapshotsError
from chartlake.functions.dates import as_date
from chartlake.sources.categories import build_category_lookup
from chartlake.sources.inputs import stream_reader
from chartlake.sources.snapshots import list_snapshot_dates
from chartlake.storage.files import FileSystem

_CATEGORY_FILE_SUFFIX = "_category_id.json"
_REGION_CHART_PATH_PATTERN = r"\A([^/]+)/(\d{1,18})/(.+)\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class LandingStore:
    """Snapshots as ``REGION/CHART_ID/YYYY-MM-DD/FILE``, with ``REGION_category_id.json`` on top.

    Given a ``region_code``, the store holds a single chart, whose date folders lie on top too.
    """

    spark: SparkSession
    root: str
    region_code: str | None = None
    chart_id: int = 1

    def files(self, dates: Collection[dt.date] = ()) -> DataFrame:
        """Read the stored files. If ``dates`` is given, only those date directories are listed.

        Files outside any chart directory have a null ``chart_id`` and a path with a leading slash.
        Zero-byte files have a null ``landed_at``.
        """
        if dates:
            pattern = ",".join(map(str, dates))
            date_range = " to ".join(map(str, sorted({min(dates), max(dates)})))
            objects = self._objects(
                self.spark.read, f"{self._charts}/{{{pattern}}}", date_range
            )
        else:
            objects = self._objects(self.spark.read, self.root)
        # Spark lists zero-byte files but returns no rows for them.
        file_uris = pa.table({"uri": pa.array(objects.inputFiles(), pa.string())})
        empty = self.spark.createDataFrame(file_uris).select(
            self._relative(F.col("uri"))
        )
        empty = empty.join(objects, "path", "left_anti").withColumn(
            "content", F.lit("")
        )
        return self._as_file_rows(objects.unionByName(empty, allowMissingColumns=True))

    def newest_date(self) -> dt.date | None:
        """Return the latest date with a snapshot file, without listing files for earlier dates."""
        date_dirs = FileSystem(self.spark, self.root).matching_names(
            f"{self._charts}/????-??-??"
        )
        for name in sorted(date_dirs, reverse=True):
            with suppress(InvalidDateError):
                if list_snapshot_dates(self.files([as_date(name)])):
                    return as_date(name)
        return None

    def arriving_files(self) -> DataFrame:
        """Stream the files. Each is read once, so it must be complete when it becomes visible.

        Streams never see zero-byte files; validation reports those.
        """
        return self._as_file_rows(
            self._objects(stream_reader(self.spark, _BINARY_FILE_SCHEMA), self.root)
        )

    def categories(self) -> DataFrame:
        """Return the category name lookup, keyed by region and category id."""
        names = FileSystem(self.spark, self.root).names(self.root)
        if not any(name.endswith(_CATEGORY_FILE_SUFFIX) for name in names):
            raise NoCategoriesError(
                f"{self.root} holds no REGION{_CATEGORY_FILE_SUFFIX}"
            )
        raw_files = self.spark.read.text(
            f"{self.root}/*{_CATEGORY_FILE_SUFFIX}", wholetext=True
        )
        file_name = F.col("_metadata.file_name")
        category_files = raw_files.select(
            F.substring_index(file_name, _CATEGORY_FILE_SUFFIX, 1).alias("region_code"),
            file_name.alias("file_name"),
            F.col("value").alias("content"),
        )
        return build_category_lookup(category_files)

    def _objects(
        self,
        reader: DataFrameReader | DataStreamReader,
        path: str,
        date_range: str = "any date",
    ) -> DataFrame:
        try:
            objects = reader.load(path, format="binaryFile", recursiveFileLookup=True)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            message = f"no snapshot file for {date_range} in {self.root}: the folder does not exist"
            raise NoSnapshotsError(message) from error
        return objects.select(
            self._relative(F.col("_metadata.file_path")),
            F.col("modificationTime").alias("landed_at"),
            F.col("content").cast("string"),
        )

    @property
    def _charts(self) -> str:
        return self.root if self.region_code else f"{self.root}/*/*"

    def _relative(self, uri: Column) -> Column:
        """Return the path relative to the root. Spark's local URIs use one or three slashes."""
        root = (
            FileSystem(self.spark, self.root).qualified(self.root).replace(":///", ":/")
        )
        normalised_uri = F.replace(uri, F.lit(":///"), F.lit(":/"))
        return F.substr(normalised_uri, F.lit(len(root.rstrip("/")) + 2)).alias("path")

    def _as_file_rows(self, objects: DataFrame) -> DataFrame:
        path = F.col("path")
        if self.region_code:
            region_code = F.lit(self.region_code)
            chart_id = F.lit(self.chart_id)
            file_path = path
        else:
            region_code, chart_id, file_path = (
                F.nullif(
                    F.regexp_extract(path, _REGION_CHART_PATH_PATTERN, group), F.lit("")
                )
                for group in (1, 2, 3)
            )
            file_path = F.coalesce(file_path, F.concat(F.lit("/"), path))
        is_category_file = path.endswith(_CATEGORY_FILE_SUFFIX) & ~path.contains("/")
        return objects.filter(~is_category_file).select(
            F.xxhash64(chart_id.cast("string"), file_path).alias("file_id"),
            chart_id.cast("bigint").alias("chart_id"),
            region_code.alias("region_code"),
            file_path.alias("file_path"),
            "landed_at",
            "content",
        )
