"""Working space in the folder that all executors share, named by ``spark.checkpoint.dir``."""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chartlake.errors import SharedStorageError
from chartlake.storage.files import FileSystem

# Stored in the session config so it is visible to all of a job's threads and streams.
_JOB_FOLDER_CONF_KEY = "chartlake.jobFolder"


@contextmanager
def job_scratch_space(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the block and delete it on exit.

    DataFrames are lazy and may depend on scratch files, so write results before the block exits.
    """
    parent = _scratch_root(spark)
    previous_folder = spark.conf.get(_JOB_FOLDER_CONF_KEY, "")
    with FileSystem(spark, parent).temporary_folder(parent) as folder:
        spark.conf.set(_JOB_FOLDER_CONF_KEY, folder)
        try:
            yield
        finally:
            spark.conf.set(_JOB_FOLDER_CONF_KEY, previous_folder)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also provides
    accurate size statistics and supports column pruning, which improves downstream join planning.
    """
    return _stored(df, new_scratch_path(df.sparkSession, "step"))


def make_loop_materializer(
    spark: SparkSession, keep: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` function for loops that retains only the last ``keep`` results."""
    paths = itertools.cycle([new_scratch_path(spark, "step") for _ in range(keep)])
    return lambda df: _stored(df, next(paths))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, mode="overwrite", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _scratch_root(spark: SparkSession) -> str:
    return (
        spark.conf.get(_JOB_FOLDER_CONF_KEY, "")
        or f"{_shared_folder(spark).rstrip('/')}/chartlake"
    )


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise SharedStorageError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartlake-"))
    return sc.getCheckpointDir()
