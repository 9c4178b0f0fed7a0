"""A folder of files with a declared schema, and writes that are safe to repeat."""

import secrets
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chartlake.errors import WriteRefusedError
from chartlake.storage.files import FileSystem

_SMALL_PARTITION_WRITERS = 16
# Maximum partitions a task can write without needing a shuffle to avoid small files.
_PARTITIONS_PER_TASK = 8
# Unpartitioned tables use this single partition so their overwrites also commit by rename.
_SINGLE_PARTITION = ("version", "current")


@dataclass(frozen=True)
class TablePart:
    """A Parquet subdirectory of a table, invisible to readers until its writer commits it."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the most recently written rows."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the directory with ``df``."""
        df.select(self.schema.names).write.mode("overwrite").parquet(self.path)


@dataclass(frozen=True)
class Table:
    """A plain Parquet table, optionally partitioned by one column.

    Plain files do not enforce a schema, so every write is validated first. Existing data stays
    readable while new data is staged, and each completed partition is committed by a rename. A job
    that fails before the commit leaves the table unchanged. Concurrent writers are not supported.

    ``small_partitions`` declares that partition size does not grow with input volume, e.g. one row
    per category. ``layout`` customises how rows are distributed across write tasks. If
    ``embedded_json`` is set, files are written as JSON Lines with that column embedded verbatim.
    """

    spark: SparkSession
    path: str
    columns: str
    partition_by: str | None = None
    small_partitions: bool = False
    layout: Callable[[DataFrame], DataFrame] | None = None
    embedded_json: str | None = None

    @property
    def name(self) -> str:
        """The last component of the table path."""
        return self.path.rsplit("/", 1)[-1]

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, including the partition column."""
        return StructType.fromDDL(self.columns)

    @cached_property
    def files(self) -> FileSystem:
        """The file system that stores the table."""
        return FileSystem(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table's data directory exists."""
        return self.files.exists(self._data_folder)

    def part(self, name: str) -> TablePart:
        """Return a ``TablePart`` for the named subdirectory, with the table's schema."""
        return TablePart(self.spark, f"{self.path}/{name}", self.schema)

    def partitions(self) -> list[str]:
        """List the sorted partition values from directory names, without reading any files."""
        prefix = f"{self._partition_column}="
        names = self.files.names(self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def last_filled_partition(self) -> str | None:
        """Return the value of the last non-empty partition, without scanning earlier ones."""
        for partition in reversed(self.partitions()):
            if not self.read_partitions([partition]).isEmpty():
                return partition
        return None

    def size(self, partition: object) -> tuple[int, int]:
        """Return a partition's data file count and total size in bytes."""
        sizes = self.files.data_file_sizes(self._folder(partition))
        return len(sizes), sum(sizes)

    def stamp(self, partition: object) -> str:
        """Return a partition's version token: one of its file names, which are never reused."""
        return (self.files.any_data_file(self._folder(partition)) or "").rpartition(
            "/"
        )[2]

    def is_unchanged(self, partition: object, version: str) -> bool:
        """Check that a partition has not been overwritten since ``stamp`` returned ``version``."""
        if not version:
            return not self.stamp(partition)
        return self.files.exists(f"{self._folder(partition)}/{version}")

    def with_text_column(self, name: str) -> "Table":
        """Return a view of the table that reads one column as a string, for lenient parsing."""
        fields = [
            StructField(name, StringType()) if f.name == name else f
            for f in self.schema
        ]
        return replace(self, columns=StructType(fields).simpleString())

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        nulls = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(nulls).limit(0)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist."""
        if not self.exists():
            return self.empty()
        return self._reader().load(self._data_folder).select(self.schema.names)

    def read_partitions(self, partitions: Collection) -> DataFrame:
        """Read the given partitions without listing files in other partitions."""
        folders = [self._folder(partition) for partition in self._stored(partitions)]
        if not folders:
            return self.empty()
        return (
            self._reader()
            .option("basePath", self.path)
            .load(folders)
            .select(self.schema.names)
        )

    def append(self, df: DataFrame, partition_count: int | None = None) -> None:
        """Append rows, skipping the shuffle if they span only a few partitions."""
        self.check_fit(df)
        writer = self._writer(self._clustered(df, partition_count)).mode("append")
        # With the default attempt ID, the commit would also publish a killed job's leftover files.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).save(self.path)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table, truncating partitions that have no rows in ``df``."""
        self.check_fit(df)
        self._overwrite_partitions(self._clustered(df), self.partitions())
        if not self.partition_by and not self.exists():
            self._clear(self._data_folder)

    def replace_covered(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.check_fit(df)
        self._overwrite_partitions(self._clustered(df), [])

    def replace_partitions(self, df: DataFrame, partitions: Collection) -> None:
        """Overwrite the given partitions, truncating any that have no rows in ``df``.

        The write is rejected if a row belongs to another partition, which it would overwrite.
        """
        self.check_fit(df)
        invalid_row = (
            df.filter(~self._within(partitions)).select(self.partition_by).first()
        )
        if invalid_row is not None:
            raise WriteRefusedError(
                f"{self.path}: a row with {self.partition_by} {invalid_row[0]} lies outside "
                f"the partitions being replaced, {sorted(map(str, partitions))}"
            )
        self._overwrite_partitions(self._clustered(df, len(partitions)), partitions)

    def check_fit(self, df: DataFrame) -> None:
        """Validate column names and types against the declared and stored schemas."""
        actual = _column_types(df.schema)
        self._require_same(actual, _column_types(self.schema), "declared")
        if self._stored_schema is not None:
            data_columns = {
                column for column in actual if column[0] != self.partition_by
            }
            self._require_same(
                data_columns, _column_types(self._stored_schema), "stored"
            )

    def _require_same(self, actual: set, expected: set, schema_label: str) -> None:
        if actual != expected:
            raise WriteRefusedError(
                f"{self.path}: the rows have {sorted(actual - expected)} "
                f"where the {schema_label} schema has {sorted(expected - actual)}"
            )

    @cached_property
    def _stored_schema(self) -> StructType | None:
        """The schema of the existing files. Safe to cache, as validated writes never change it."""
        if self.embedded_json:
            return None
        folders = map(self._folder, self.partitions())
        data_file = next(filter(None, map(self.files.any_data_file, folders)), None)
        return self.spark.read.parquet(data_file).schema if data_file else None

    def _overwrite_partitions(self, df: DataFrame, partitions: Collection) -> None:
        versions = {
            partition: self.stamp(partition) for partition in self._stored(partitions)
        }
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)
        # Dynamic overwrite skips partitions with no new rows, so clear their stale files.
        for partition, version in versions.items():
            if version and self.is_unchanged(partition, version):
                self._clear(self._folder(partition))

    def _clear(self, folder: str) -> None:
        empty_df = self.empty().drop(self._partition_column)
        empty_df.write.format(self._format).mode("overwrite").save(folder)

    def _clustered(
        self, df: DataFrame, partition_count: int | None = None
    ) -> DataFrame:
        """Coalesce small partitions and split large ones to produce evenly sized files."""
        if self.layout:
            return self.layout(df)
        has_few_partitions = (
            partition_count is not None and partition_count <= _PARTITIONS_PER_TASK
        )
        if self.partition_by is None or has_few_partitions:
            return df
        if self.small_partitions:
            # File creation dominates the write time, so spread it across several tasks.
            return df.repartition(_SMALL_PARTITION_WRITERS, self.partition_by)
        return df.hint("rebalance", self.partition_by)

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format(self._format).schema(self.schema)
        return reader.option("mode", "FAILFAST")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        column, value = _SINGLE_PARTITION
        partition_column = self.partition_by or F.lit(value).alias(column)
        data_columns = [name for name in self.schema.names if name != self.partition_by]
        if self.embedded_json:
            lines = df.select(
                _to_json_line(data_columns, self.embedded_json), partition_column
            )
            return lines.write.format("text").partitionBy(self._partition_column)
        writer = df.select(*data_columns, partition_column).write.format("parquet")
        return writer.partitionBy(self._partition_column)

    @property
    def _format(self) -> str:
        return "json" if self.embedded_json else "parquet"

    @property
    def _partition_column(self) -> str:
        return self.partition_by or _SINGLE_PARTITION[0]

    @property
    def _data_folder(self) -> str:
        return self.path if self.partition_by else self._folder(_SINGLE_PARTITION[1])

    def _within(self, partitions: Collection) -> Column:
        column = F.col(self.partition_by)
        return column.isNotNull() & column.isin(
            [str(partition) for partition in partitions]
        )

    def _stored(self, values: Collection) -> list[str]:
        return (
            sorted(set(map(str, values)).intersection(self.partitions()))
            if values
            else []
        )

    def _folder(self, partition: object) -> str:
        return f"{self.path}/{self._partition_column}={partition}"


def _to_json_line(columns: list[str], json_column: str) -> Column:
    encoded = F.to_json(F.struct(*(name for name in columns if name != json_column)))
    field = F.concat(F.lit(f',"{json_column}":'), json_column)
    return F.concat_ws(
        "", F.left(encoded, F.length(encoded) - 1), field, F.lit("}")
    ).alias("line")


def _column_types(schema: StructType) -> set[tuple[str, str]]:
    return {(field.name, field.dataType.simpleString()) for field in schema}
