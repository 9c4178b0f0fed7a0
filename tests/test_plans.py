"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.analytics import queries as analytics
from chartlake.dashboard import panels
from chartlake.dashboard import queries as dashboard
from chartlake.dashboard.view import read_gold
from chartlake.operators.joins import join_on_keys
from chartlake.plans import gold
from chartlake.plans.silver import build_silver_rows
from chartlake.quality import queries as quality
from chartlake.sources.inputs import Inputs
from chartlake.sources.items import has_malformed_field
from chartlake.sources.pages import extract_page_items
from chartlake.streaming.tables import TrendingSessions
from tests.building import day, write_tables


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a DataFrame's physical plan without truncating metadata."""

    def explain(df: DataFrame) -> str:
        with settings({"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def inputs(spark, sample_dir) -> Inputs:
    return Inputs(spark, sample_dir)


def test_channel_performance_prunes_nested_columns_and_shuffles_once(inputs, plan_of):
    plan = plan_of(gold.channel_performance(inputs.entries()))
    assert re.findall(r"(\w+):string", plan.split("ReadSchema")[1]) == [
        "id",
        "channelTitle",
        "viewCount",
        "likeCount",
    ]
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_strict_load_codegen_stays_below_jit_method_size_limit(
    inputs, capsys, settings
):
    valid_df = inputs.table("bronze_items").filter(~has_malformed_field())
    with settings({"spark.sql.adaptive.enabled": "false"}):
        build_silver_rows(valid_df, inputs.categories()).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM interprets methods larger than 8,000 bytes instead of JIT-compiling them.
    assert max(map(int, method_sizes)) < 8_000


def test_category_names_are_broadcast_only_below_threshold(inputs, plan_of, settings):
    assert "BroadcastHashJoin" in plan_of(inputs.named_entries())
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in plan_of(inputs.named_entries())


def test_most_liked_video_applies_window_group_limit_before_shuffle(inputs, plan_of):
    plan = plan_of(gold.daily_most_liked_video(inputs.named_entries()))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_leaderboard_avoids_global_sort(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        dashboard.channel_leaderboard(spark, sample_dir)
    )


def test_snapshot_date_filter_is_pushed_down_to_items_scan(spark, sample_dir, plan_of):
    plan = plan_of(dashboard.views_by_category(spark, sample_dir))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(ingestion_date", plan)


def test_panel_prunes_gold_to_one_partition(inputs, lake, plan_of):
    table = lake.daily_category_performance
    table.replace_all(gold.daily_category_performance(inputs.named_entries().limit(10)))
    plan = plan_of(panels.views_by_category(read_gold(table), day(1)))
    assert re.search(r"PartitionFilters: \[.*2025-03-01.*\], PushedFilters", plan)


def test_silver_date_filter_is_pushed_down_to_files_scan(inputs, plan_of):
    assert "GreaterThanOrEqual(file_path,2025-03-01)" in plan_of(inputs.files([day(1)]))


def test_file_contents_are_repartitioned_only_for_few_large_files(
    spark, tmp_path, plan_of
):
    cores = spark.sparkContext.defaultParallelism
    data_dir = write_tables(tmp_path)
    assert "Exchange" not in plan_of(Inputs(spark, data_dir).files())
    low_threshold_inputs = Inputs(spark, data_dir, bytes_per_parser=1)
    assert ("Exchange" in plan_of(low_threshold_inputs.files())) == (cores > 1)
    assert "GreaterThanOrEqual(file_path,2025-03-01)" in plan_of(
        low_threshold_inputs.files([day(1)])
    )
    for _ in range(cores):
        write_tables(tmp_path)
    assert "Exchange" not in plan_of(low_threshold_inputs.files())


@pytest.mark.parametrize(
    "query",
    [
        analytics.chart_movements,
        analytics.chart_streaks,
        analytics.chart_survival,
        analytics.consensus_chart,
        dashboard.views_change_breakdown,
        quality.rerun_inflation,
        quality.silver_latest_run,
    ],
)
def test_entries_are_aggregated_before_any_shuffle(
    spark, sample_dir, plan_of, settings, query
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages = plan_of(query(spark, sample_dir)).split("Exchange")
    scan_stages = [
        stage.split("FileScan")[0] for stage in stages if "FileScan" in stage
    ]
    assert scan_stages and all("Aggregate(" in stage for stage in scan_stages)


def test_session_merge_prunes_partitions_to_recent_weeks(inputs, lake, plan_of):
    sessions = TrendingSessions(lake)
    seed_df = sessions.seed(inputs.entries().limit(10))
    sessions.merge("first", seed_df)
    plan = plan_of(sessions.displaced(sessions.read(), sessions.summarise(seed_df)))
    assert re.search(r"PartitionFilters: \[[^]]*last_week#\d+ >= Subquery", plan)


def test_page_bodies_are_read_once_and_never_shuffled(spark, sample_dir, plan_of):
    plan = plan_of(quality.fetch_run_status(spark, sample_dir))
    assert plan.count("body:string") == 1
    assert "body#" not in plan[: plan.rindex("Exchange hashpartitioning(run_id")]


def test_only_requested_pages_with_duplicates_are_sorted(spark, inputs, plan_of):
    requested_df = spark.range(9).selectExpr(
        "id run_id", "0 page_no", "0 offset", "id % 3 copies"
    )
    plan = plan_of(extract_page_items(inputs.table("api_pages"), requested_df))
    sort_input_plan = plan.rpartition("Sort [")[2]
    assert re.search(r"Join.*body:string.*Filter.*NOT", sort_input_plan, re.DOTALL)


@pytest.mark.parametrize(
    "query",
    [
        analytics.category_rolling_views,
        analytics.chart_movements,
        analytics.region_overlap,
        dashboard.dashboard_filter_totals,
        quality.ingest_schedule_gaps,
    ],
)
def test_grid_and_calendar_queries_avoid_cross_joins_and_udfs(
    spark, sample_dir, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(query(spark, sample_dir))
    )


def test_skew_join_is_optimised_even_when_grouped_by_join_key(spark, plan_of, settings):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(60_000, numPartitions=8).select(skewed_key.alias("key"), "id")
    totals_df = df.groupBy("key").agg(F.sum("id").alias("total"))
    result_df = (
        join_on_keys(df, totals_df, ["key"])
        .groupBy("key")
        .agg(F.max("total"), F.min("id"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(skew_join_conf):
        assert len(result_df.collect()) == 40_001
    assert "skew=true" in plan_of(result_df)
