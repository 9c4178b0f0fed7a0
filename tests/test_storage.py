"""Tests for write validation and exactly-once batch merges under injected failures."""

import itertools
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartlake.errors import SharedStorageError, WriteRefusedError
from chartlake.storage.files import FileSystem
from chartlake.storage.ledger import Ledger
from chartlake.storage.merge import merge_batch
from chartlake.storage.scratch import job_scratch_space, materialize, new_scratch_path
from chartlake.storage.table import Table
from tests.building import day
from tests.comparing import list_data_files, collect_rows
from tests.stopping import Stopped, stopped_before

SCHEMA = "ingestion_date date, name string, views bigint"
STORED_ROWS = [(day(1), "a", 1), (day(2), "b", 2)]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture
def table(lake, frame) -> Table:
    table = lake.dated_table("views", SCHEMA)
    table.replace_all(frame(*STORED_ROWS))
    return table


def add_up(stored, changes):
    combined_df = stored.unionByName(changes)
    return combined_df.groupBy("ingestion_date", "name").agg(
        F.sum("views").alias("views")
    )


def test_unwritten_table_reads_as_empty_with_declared_schema(lake, frame):
    empty_df = lake.dated_table("views", SCHEMA).read()
    assert (empty_df.collect(), empty_df.dtypes) == ([], frame().dtypes)


def test_replace_partitions_is_idempotent_and_preserves_other_files(table, frame):
    original_files = list_data_files(table, day(1))
    for _ in range(2):
        table.replace_partitions(frame((day(2), "c", 3)), [day(2)])
    assert collect_rows(table.read()) == [(day(1), "a", 1), (day(2), "c", 3)]
    assert list_data_files(table, day(1)) == original_files


def test_replace_partitions_with_empty_input_clears_partition(table, frame):
    table.replace_partitions(frame(), [day(2)])
    assert collect_rows(table.read()) == STORED_ROWS[:1]
    assert table.last_filled_partition() == str(day(1))


def test_replace_all_clears_partitions_missing_from_input(table, frame):
    table.replace_all(frame((day(2), "c", 3), (day(3), "d", 4)))
    assert collect_rows(table.read()) == [(day(2), "c", 3), (day(3), "d", 4)]


def test_replace_covered_preserves_partitions_missing_from_input(table, frame):
    table.replace_covered(frame((day(2), "c", 3)))
    assert collect_rows(table.read()) == [(day(1), "a", 1), (day(2), "c", 3)]


@pytest.mark.parametrize("foreign_date", [day(1), day(3), None])
def test_rejects_rows_outside_target_partitions(table, frame, foreign_date):
    with pytest.raises(WriteRefusedError, match="lies outside"):
        table.replace_partitions(
            frame((day(2), "c", 3), (foreign_date, "d", 4)), [day(2)]
        )
    assert collect_rows(table.read()) == STORED_ROWS


@pytest.mark.parametrize(
    "columns",
    [
        ("ingestion_date", "name", "double(views) views"),
        ("ingestion_date", "name"),
        ("*", "1 extra"),
    ],
)
def test_rejects_input_not_matching_declared_schema(table, frame, columns):
    with pytest.raises(WriteRefusedError, match="declared schema"):
        table.replace_partitions(frame((day(2), "c", 3)).selectExpr(*columns), [day(2)])
    assert collect_rows(table.read()) == STORED_ROWS


def test_rejects_overwrite_when_declared_and_stored_schemas_differ(lake, frame):
    original_table = lake.table("whole", SCHEMA)
    original_table.replace_all(frame(*STORED_ROWS))
    altered_table = replace(original_table, columns=SCHEMA.replace("bigint", "double"))
    with pytest.raises(WriteRefusedError, match="stored schema"):
        altered_table.replace_all(altered_table.empty())
    assert collect_rows(original_table.read()) == STORED_ROWS


@pytest.mark.parametrize("partition_by", [None, "ingestion_date"])
def test_failed_write_preserves_existing_rows(lake, frame, partition_by):
    table = lake.table("views", SCHEMA, partition_by)
    table.replace_all(frame(*STORED_ROWS))
    error_expr = F.raise_error(F.lit("out of luck"))
    failing_col = F.when(F.col("views") == 2, error_expr).otherwise(F.col("views"))
    with pytest.raises(PySparkException, match="out of luck"):
        table.replace_all(frame(*STORED_ROWS).withColumn("views", failing_col))
    assert collect_rows(table.read()) == STORED_ROWS


def test_existing_rows_stay_readable_during_full_overwrite(
    spark, lake, frame, tmp_path
):
    table = lake.table("whole", SCHEMA)
    table.replace_all(frame(*STORED_ROWS))
    started_marker = tmp_path / "writing"
    resume_marker = tmp_path / "go_on"

    def wait_for(marker: Path) -> None:
        deadline = time.monotonic() + 60
        while not marker.exists() and time.monotonic() < deadline:
            time.sleep(0.05)

    def pause_write(batches):
        started_marker.touch()
        wait_for(resume_marker)
        yield from batches

    slow_table = replace(
        table, layout=lambda df: df.coalesce(1).mapInArrow(pause_write, SCHEMA)
    )
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(slow_table.replace_all, frame((day(3), "c", 3)))
        wait_for(started_marker)
        rows_during_write = collect_rows(table.read())
        resume_marker.touch()
        write_future.result()
    assert (rows_during_write, collect_rows(table.read())) == (
        STORED_ROWS,
        [(day(3), "c", 3)],
    )


def test_append_does_not_commit_task_output_from_killed_job(table, frame):
    task_dir = Path(table.path, "_temporary/0/task_202503010500_0001_m_000000")
    shutil.copytree(
        Path(table.path, f"ingestion_date={day(1)}"),
        task_dir / f"ingestion_date={day(9)}",
    )
    table.append(frame((day(3), "c", 3)))
    assert collect_rows(table.read()) == [*STORED_ROWS, (day(3), "c", 3)]


def test_unpartitioned_table_accepts_empty_overwrite(lake, frame):
    table = lake.table("whole", SCHEMA)
    for rows in ([], STORED_ROWS, []):
        table.replace_all(frame(*rows))
        assert table.exists() and collect_rows(table.read()) == rows


def test_ledger_stays_compact_and_recovers_from_truncated_file(table):
    ledger = Ledger(table)
    for batch_id in range(200):
        ledger.record(f"stream_{batch_id}", latest=batch_id)
    older, newer = (Path(table.path, "_ledger", name) for name in "10")
    assert (
        sorted(older.parent.glob("[!.]*")) == [newer, older]
        and newer.stat().st_size < 100
    )
    newer.with_name(".0.crc").unlink()
    newer.write_text(newer.read_text()[:-5])
    reopened = Ledger(table)
    assert [reopened.has(f"stream_{batch_id}") for batch_id in (0, 198, 199)] == [
        True,
        True,
        False,
    ]
    assert reopened.get("latest") == 198


def test_merge_applies_batch_to_existing_rows_once(table, frame):
    original_files = list_data_files(table, day(1))
    for _ in range(2):
        merge_batch(table, "monday", frame((day(2), "b", 5)), add_up)
    assert collect_rows(table.read()) == [(day(1), "a", 1), (day(2), "b", 7)]
    assert list_data_files(table, day(1)) == original_files


def test_merge_recovers_from_failure_before_any_metadata_write(lake, frame):
    batches = {
        "one": frame(*STORED_ROWS),
        "two": frame((day(2), "b", 5), (day(3), "c", 1)),
    }

    def merge_all(table: Table) -> None:
        for batch_name, changes in batches.items():
            merge_batch(table, batch_name, changes, add_up)

    for call_number in itertools.count(1):
        table = lake.dated_table(f"stopped_{call_number}", SCHEMA)
        with stopped_before(FileSystem, "write_note", call_number) as failure:
            merge_all(table)
        merge_all(table)
        assert collect_rows(table.read()) == [
            (day(1), "a", 1),
            (day(2), "b", 7),
            (day(3), "c", 1),
        ]
        if not failure.happened:
            break
    assert call_number > 3


def test_merge_restores_partition_lost_during_commit(table, frame, monkeypatch):
    replace_partitions = Table.replace_partitions

    def clear_partitions_and_fail(self, rows, values):
        replace_partitions(self, rows.limit(0), values)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "replace_partitions", clear_partitions_and_fail)
        merge_batch(table, "monday", frame((day(2), "b", 5)), add_up)
    merge_batch(table, "tuesday", frame((day(2), "b", 10)), add_up)
    assert collect_rows(table.read()) == [(day(1), "a", 1), (day(2), "b", 17)]


def test_truncated_metadata_file_is_treated_as_missing(spark, tmp_path):
    path = str(tmp_path / "notes" / "whole")
    fs = FileSystem(spark, path)
    fs.write_note(path, "żółw")
    Path(f"{path}_cut").write_text("half")
    assert (fs.read_note(path), fs.read_note(f"{path}_cut")) == ("żółw", None)


def test_failed_job_deletes_only_its_own_scratch_files(spark, frame):
    outer_df = materialize(frame(*STORED_ROWS))
    with pytest.raises(Stopped), job_scratch_space(spark):
        job_files = materialize(frame(*STORED_ROWS)).inputFiles()
        raise Stopped
    assert job_files and not any(map(FileSystem(spark, job_files[0]).exists, job_files))
    assert collect_rows(outer_df) == collect_rows(materialize(outer_df)) == STORED_ROWS


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir():
    session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    first = new_scratch_path(session, "step")
    second = new_scratch_path(session, "step")
    assert first.startswith("hdfs://cluster/shared/chartlake/step-") and first != second


def test_only_local_session_falls_back_to_temp_dir():
    assert new_scratch_path(make_fake_session("local[2]", {}), "step")
    with pytest.raises(SharedStorageError):
        new_scratch_path(make_fake_session("yarn", {}), "step")
