"""Relabelling, takedowns and compaction rewrite only the affected data and are idempotent."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartlake.plans import daily, gold, maintenance, silver
from chartlake.quality.audit import find_gold_mismatches
from chartlake.storage.table import Table
from tests.building import category_file, day, item, bronze_file, snapshot_path
from tests.comparing import list_data_files, collect_rows
from tests.stopping import Stopped, stopped_before

FILES = [
    bronze_file(
        1, snapshot_path(1), [item("a", likes="99"), item("b", categoryId="2")]
    ),
    bronze_file(2, snapshot_path(2), [item("b", categoryId="2")]),
    bronze_file(3, snapshot_path(3), [item("a", channelTitle="Solo")]),
]


@pytest.fixture
def inputs(inputs_of, lake):
    """Build the test inputs and load them into the lake."""
    categories = category_file("PL", ("1", "Songs"), ("2", "Games"))
    inputs = inputs_of(bronze_files=FILES, category_files=[categories])
    daily.catch_up(lake, inputs.files(), inputs.categories())
    return inputs


def list_all_files(lake) -> set[Path]:
    return set(Path(lake.root).rglob("part-*"))


def list_partition_files(lake, date) -> list[set[str]]:
    tables = lake.silver, lake.daily_category_performance, lake.daily_most_liked_video
    return [list_data_files(table, date) for table in tables]


def test_most_common_category_names_breaks_ties_lexicographically(inputs_of):
    files = [
        category_file("PL", ("1", "Songs"), ("2", "games"), ("3", None)),
        category_file("DE", ("1", "Songs"), ("2", "Toys")),
        category_file("FR", ("1", "Airs")),
    ]
    names_df = maintenance.most_common_category_names(
        inputs_of(category_files=files).categories()
    )
    assert collect_rows(names_df) == [("1", "Songs"), ("2", "Toys")]


def test_relabelling_rewrites_only_changed_partitions_and_is_idempotent(
    spark, inputs, lake
):
    names = [("1", "Games"), ("2", "Games")]
    lookup_df = spark.createDataFrame(names, ["category_id", "category_name"])
    unaffected_files = list_partition_files(lake, day(2))
    with stopped_before(maintenance, "rewrite_partitions"):
        maintenance.relabel_categories(lake, lookup_df)
    changes_df = maintenance.relabel_categories(lake, lookup_df)
    assert collect_rows(changes_df) == [(day(1), "Games", 1), (day(3), "Games", 1)]
    totals = collect_rows(
        lake.daily_category_performance.read(), "category_name", "video_count"
    )
    assert totals == [("Games", 1), ("Games", 1), ("Games", 2)]
    assert (
        list_partition_files(lake, day(2)) == unaffected_files
        and find_gold_mismatches(lake).isEmpty()
    )
    files_before = list_all_files(lake)
    assert maintenance.relabel_categories(lake, lookup_df).isEmpty()
    assert daily.catch_up(lake, inputs.files(), inputs.categories()).silver_dates == []
    assert {path for path in files_before if "silver" in path.parts} <= list_all_files(
        lake
    )


def test_takedown_deletes_video_and_excludes_it_from_reloads(spark, inputs, lake):
    takedown_df = spark.createDataFrame([("a",), ("a",), ("B",), (None,)], "id string")
    unaffected_files = list_partition_files(lake, day(2))
    assert maintenance.take_down(lake, takedown_df) == [day(1), day(3)]
    assert collect_rows(lake.daily_most_liked_video.read(), "video_id") == [
        ("b",),
        ("b",),
    ]
    assert collect_rows(lake.channel_performance.read()) == [("Studio", 2, 200, 20)]
    assert (
        list_partition_files(lake, day(2)) == unaffected_files
        and find_gold_mismatches(lake).isEmpty()
    )
    files_before = list_all_files(lake)
    assert (
        maintenance.take_down(lake, takedown_df) == []
        and list_all_files(lake) == files_before
    )
    silver.run_silver(lake, inputs.files(), inputs.categories(), day(1))
    assert collect_rows(lake.silver.read(), "video_id") == [("b",), ("b",)]


def test_compacts_older_partitions_and_recovers_from_failed_commit(
    inputs, lake, monkeypatch
):
    for _ in range(2):
        lake.silver.append(lake.silver.read_partitions([day(1), day(3)]))
    rows_before = collect_rows(lake.silver.read())
    unaffected_files = [list_data_files(lake.silver, date) for date in (day(2), day(3))]
    replace_partitions = Table.replace_partitions

    def truncate_and_fail(self, df, values):
        replace_partitions(self, df.limit(0), values)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "replace_partitions", truncate_and_fail)
        maintenance.compact_silver(lake)
    maintenance.compact_silver(lake)
    assert (
        collect_rows(lake.silver.read()) == rows_before
        and lake.silver.size(day(1))[0] == 1
    )
    assert [
        list_data_files(lake.silver, date) for date in (day(2), day(3))
    ] == unaffected_files
    assert maintenance.compact_silver(lake) == []


def test_compaction_uses_target_file_size(inputs, lake):
    entry_df = lake.silver.read_partitions([day(2)]).drop("entry_id")
    copies_df = entry_df.withColumn(
        "entry_id", F.explode(F.sequence(F.lit(2**40), F.lit(2**40 + 999)))
    )
    replace(lake.silver, layout=lambda df: df.repartition(20)).append(copies_df)
    partition_bytes = lake.silver.size(day(2))[1]
    assert maintenance.compact_silver(lake, partition_bytes // 3 + 1) == [day(2)]
    assert (lake.silver.size(day(2))[0], lake.silver.read().count()) == (3, 1_004)


def test_failed_gold_write_leaves_all_gold_tables_unchanged(inputs, lake):
    table_names = (
        "daily_category_performance",
        "channel_performance",
        "daily_most_liked_video",
    )
    rows_before = collect_rows(gold.union_gold_tables(lake))
    lake.silver.append(lake.silver.read_partitions([day(3)]))

    def fail_mid_write(df):
        return df.union(
            df.filter(F.raise_error(F.lit("out of luck")).isNull())
        ).coalesce(1)

    for name in table_names:
        setattr(lake, name, replace(getattr(lake, name), layout=fail_mid_write))
    with pytest.raises(PySparkException, match="out of luck"):
        gold.run_gold(lake)
    assert collect_rows(gold.union_gold_tables(lake)) == rows_before
