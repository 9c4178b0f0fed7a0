"""Corpus table loading and document-level helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.storage.files import FileSystem

# Assumes a few numeric columns per row, which gives a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
_MIN_TASK_BYTES = 2**20
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``NAME.parquet`` in ``data_dir``.

    A table with fewer row groups than available cores is repartitioned by its first column.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    num_files, size_bytes = FileSystem(spark, path).size(path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    num_row_groups = max(num_files, size_bytes // _ROW_GROUP_BYTES)
    return (
        df.repartition(num_partitions, df[0]) if num_row_groups < num_partitions else df
    )


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards (at least one) needed for about ``shard_bytes`` of text each."""
    total_bytes = select_texts(docs).agg(F.sum(F.octet_length("text") + 1)).first()[0]
    return max(1, -(-(total_bytes or 0) // shard_bytes))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` allows, to avoid a shuffle."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def anti_join(docs: DataFrame, lookup_df: DataFrame, *keys: Column) -> DataFrame:
    """Return documents whose ``keys`` match no row of ``lookup_df``, using null-safe equality."""
    return _null_safe_join(docs, lookup_df, keys, "left_anti")


def semi_join(docs: DataFrame, lookup_df: DataFrame, *keys: Column) -> DataFrame:
    """Return documents whose ``keys`` match a row of ``lookup_df``, using null-safe equality."""
    return _null_safe_join(docs, lookup_df, keys, "left_semi")


def _null_safe_join(
    docs: DataFrame, lookup_df: DataFrame, keys: tuple, how: str
) -> DataFrame:
    # Make the lookup column names longer than any document column name to avoid collisions.
    prefix = "_" * max(map(len, docs.columns))
    aliases = [prefix + name for name in lookup_df.columns]
    conditions = [
        key.eqNullSafe(F.col(name)) for key, name in zip(keys, aliases, strict=True)
    ]
    return docs.join(
        broadcast_if_small(lookup_df.toDF(*aliases), lookup_df.count()), conditions, how
    )
