"""Tests for the CLI commands, invoked as a scheduler would run them."""

import datetime as dt
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartlake.catalog import all_queries
from chartlake.cli import main
from chartlake.plans.incremental import ChannelTotals
from chartlake.storage.scratch import new_scratch_path
from tests.building import (
    at,
    category_file,
    day,
    item,
    bronze_item,
    page,
    run,
    snapshot_path,
)
from tests.comparing import list_data_files, collect_rows


@pytest.fixture
def store(tmp_path) -> str:
    """Create a JSON file store for one chart, with the category file next to the date folders."""
    categories = category_file("PL", ("1", "Songs"))
    contents = {
        categories["file_name"]: categories["content"],
        snapshot_path(1): json.dumps(
            [item("a", title="żółć")], indent=2, ensure_ascii=False
        ),
        snapshot_path(2): json.dumps([item("a"), item("b", likes="99")], indent=2),
    }
    for path, content in contents.items():
        (tmp_path / "store" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "store" / path).write_text(content, "utf-8")
    return str(tmp_path / "store")


def test_pipeline_runs_from_json_files_to_dashboard(spark, store, lake, tmp_path):
    source_args = ["--store", store, "--region", "PL"]
    output_path = str(tmp_path / "panels")
    assert main(["validate", *source_args, "--lake", lake.root, "--strict"]) == 0
    assert main(["silver", *source_args, "--lake", lake.root]) == 0
    assert main(["gold", "--lake", lake.root]) == 0
    assert collect_rows(lake.daily_most_liked_video.read(), "video_title") == [
        ("Title b",)
    ]
    assert main(["catch-up", *source_args, "--lake", lake.root]) == 0
    assert collect_rows(lake.daily_most_liked_video.read(), "video_title") == [
        ("Title b",),
        ("żółć",),
    ]
    filter_args = ["--categories", "Songs"]
    assert (
        main(["dashboard", "--lake", lake.root, *filter_args, "--output", output_path])
        == 0
    )
    assert collect_rows(
        spark.read.parquet(output_path).filter("panel in ('line', 'leaderboard')")
    ) == [
        ("leaderboard", None, "Studio", 300),
        ("line", day(1), "Songs", 100),
        ("line", day(2), "Songs", 200),
    ]


def test_dashboard_exports_each_panel_with_its_own_schema(spark, store, lake, tmp_path):
    categories = category_file("PL", ("1", "Songs"), ("2", "songs"))
    Path(store, categories["file_name"]).write_text(categories["content"])
    Path(store, snapshot_path(2, "170000")).write_text(
        json.dumps([item("c", categoryId="2")])
    )
    assert (
        main(["catch-up", "--store", store, "--region", "PL", "--lake", lake.root]) == 0
    )

    def export_panel(name: str, *options: str) -> list[tuple]:
        output_path = str(tmp_path / name)
        command = [
            "dashboard",
            "--lake",
            lake.root,
            "--panel",
            name,
            "--output",
            output_path,
        ]
        assert main([*command, *options]) == 0
        return sorted(
            tuple(row.values()) for row in pq.read_table(output_path).to_pylist()
        )

    assert export_panel("dates") == [(day(1), day(2), dt.date(2025, 2, 23), day(1), 2)]
    assert export_panel("options") == [("Songs", 1), ("songs", 2)]
    assert export_panel("totals", "--categories", "Songs") == [
        (200, 109, 2, "200", "109")
    ]
    assert export_panel("bars", "--end", "2025-03-01") == [("Songs", 100)]
    assert export_panel("card", "--link-base", "https://tv.example/") == [
        ("March 02, 2025", "b", "Title b", "Studio", "99", "https://tv.example/b")
    ]
    assert export_panel("lines") == [(day(1), 100, 0), (day(2), 200, 100)]
    assert export_panel("leaderboard") == [(1, "Studio", 4, 400, 129)]
    assert export_panel("range-leaderboard", "--start", "2025-03-02") == [
        (1, "Studio", 3, 300, 119)
    ]


def test_stream_loads_silver_and_audit_repairs_gold(spark, store, lake):
    stream_cmd = [
        "stream",
        "silver",
        "--store",
        store,
        "--region",
        "PL",
        "--lake",
        lake.root,
    ]
    repair_cmd = ["audit", "--lake", lake.root, "--repair"]
    assert (main(stream_cmd), main(repair_cmd)) == (0, 0)
    files_before = list_data_files(lake.daily_category_performance, day(2))
    Path(store, snapshot_path(1, "170000")).write_text(json.dumps([item("late")]))
    Path(store, snapshot_path(2, "170000")).write_text(" ")
    assert (main(stream_cmd), main(repair_cmd)) == (0, 0)
    assert collect_rows(lake.daily_category_performance.read(), "video_count") == [
        (2,),
        (2,),
    ]
    assert collect_rows(lake.channel_performance.read(), "total_videos") == [(4,)]
    assert collect_rows(lake.quarantined_files.read(), "reason") == [("blank",)]
    assert list_data_files(lake.daily_category_performance, day(2)) == files_before


def test_report_publishes_output_and_cleans_up_scratch_files(spark, store, lake):
    assert (
        main(["catch-up", "--store", store, "--region", "PL", "--lake", lake.root]) == 0
    )
    scratch_root = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent
    paths_before = set(scratch_root.iterdir())
    command = ["report", "time_to_trend", "consensus_chart", "--lake", lake.root]
    assert main(command) == 0
    assert main([*command, "--start", "2025-03-02"]) == 0
    assert main([*command, "--start", "2025-03-03"]) == 1
    assert spark.read.parquet(f"{lake.root}/gold/reports/consensus_chart").count() == 3
    chart_df = spark.read.parquet(
        f"{lake.root}/gold/reports/consensus_chart_from_2025-03-02"
    )
    assert collect_rows(chart_df, "ingestion_date", "video_id") == [
        (day(2), "a"),
        (day(2), "b"),
    ]
    assert set(scratch_root.iterdir()) == paths_before


def test_bronze_import_followed_by_maintenance_commands(spark, store, lake):
    common_args = ["--store", store, "--region", "PL", "--lake", lake.root]
    for command in (
        ["import"],
        ["validate", "--bronze", "--strict"],
        ["catch-up", "--bronze"],
    ):
        assert main([*command, *common_args]) == 0
    renamed_categories = category_file("PL", ("1", "Music"))
    Path(store, renamed_categories["file_name"]).write_text(
        renamed_categories["content"]
    )
    assert main(["relabel", *common_args]) == 0
    assert main(["take-down", "--lake", lake.root, "b"]) == 0
    assert main(["compact", "--lake", lake.root]) == 0
    most_liked_rows = collect_rows(
        lake.daily_most_liked_video.read(), "video_id", "category_name"
    )
    assert most_liked_rows == [("a", "Music")] * 2


def test_catch_up_skips_dates_before_since(spark, store, lake):
    options = [
        "--store",
        store,
        "--region",
        "PL",
        "--lake",
        lake.root,
        "--since",
        "2025-03-02",
    ]
    assert main(["catch-up", *options]) == 0
    assert (
        lake.silver.partitions()
        == lake.daily_most_liked_video.partitions()
        == ["2025-03-02"]
    )


def test_daily_skips_ingest_runs_before_since(inputs_of, lake):
    runs = [run(1, at(2, 0)), run(2, at(1, 23.99)), run(3, at(3))]
    pages = [page(run_id, 0, [item(f"v{run_id}")]) for run_id in (1, 2, 3)]
    common_args = [
        "--data",
        inputs_of(ingest_runs=runs, api_pages=pages).data_dir,
        "--lake",
        lake.root,
    ]
    assert main(["land", *common_args, "--since", "2025-03-09"]) == 0
    assert main(["daily", *common_args, "--since", "2025-03-02"]) == 0
    assert collect_rows(lake.silver.read(), "video_id") == [("v1",), ("v3",)]


def test_merge_rejects_period_that_has_not_ended(spark, lake, caplog):
    common_args = ["--data", "unused", "--lake", lake.root]
    assert main(["merge", "channel-totals", "--end", "2999-01-01", *common_args]) == 1
    assert "can still land" in caplog.text


def test_jobs_run_on_input_tables(inputs_of, lake):
    data_dir = inputs_of(
        bronze_items=[
            bronze_item(1, at(1), item("a")),
            bronze_item(2, at(1), item("b", views="n/a")),
        ],
        ingest_runs=[run(1, at(2))],
        api_pages=[page(1, 0, [item("c")])],
    ).data_dir
    common_args = ["--data", data_dir, "--lake", lake.root]
    for command in (
        ["backfill", "--strict"],
        ["land"],
        ["daily"],
        ["stream", "region-leaders"],
    ):
        assert main([*command, *common_args]) == 0
    assert collect_rows(lake.channel_performance.read()) == [("Studio", 2, 200, 20)]
    assert main(["merge", "channel-totals", "--end", "2025-03-02", *common_args]) == 0
    assert collect_rows(ChannelTotals(lake).read(), "total_videos", "total_views") == [
        (2, 100)
    ]


def test_daily_stages_can_run_individually(spark, inputs_of, lake, tmp_path):
    runs = [run(1, at(1)), run(2, at(2))]
    pages = [page(n, 0, [item("a")]) for n in (1, 2)]
    common_args = [
        "--data",
        inputs_of(ingest_runs=runs, api_pages=pages).data_dir,
        "--lake",
        lake.root,
    ]
    assert main(["silver-from-bronze", *common_args]) == 1
    assert main(["land", *common_args]) == 0
    assert main(["silver-from-bronze", *common_args]) == 0
    assert main(["gold", "--lake", lake.root]) == 0
    assert main(["silver-from-bronze", *common_args, "--date", "2025-03-01"]) == 0
    assert (
        main(["audit", "--lake", lake.root, "--output", str(tmp_path / "findings")])
        == 0
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "findings"))) == [
        ("channel_performance", None, 0, 1, 0, 0),
        ("daily_category_performance", day(1), 0, 0, 1, 0),
        ("daily_most_liked_video", day(1), 0, 0, 1, 0),
    ]


def test_validation_failure_in_spark_task_logs_only_its_message(store, lake, caplog):
    duplicate_categories = category_file("PL", ("1", "Songs"), ("1", "Games"))
    Path(store, duplicate_categories["file_name"]).write_text(
        duplicate_categories["content"]
    )
    assert (
        main(["silver", "--store", store, "--region", "PL", "--lake", lake.root]) == 1
    )
    assert caplog.messages == ["PL_category_id.json repeats category id '1'"]


def test_missing_snapshot_logs_error_and_exits_with_status_1(store, lake, caplog):
    options = [
        "--store",
        store,
        "--region",
        "PL",
        "--lake",
        lake.root,
        "--date",
        "2025-03-09",
    ]
    assert main(["silver", *options]) == 1
    assert "no snapshot file for 2025-03-09" in caplog.text


def test_malformed_date_is_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["gold", "--lake", "unused", "--date", "yesterday"])
    assert "yesterday" in capsys.readouterr().err


def test_queries_are_listed_and_run_by_name(awkward_dir, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert main(["query", "category_options", "--data", awkward_dir]) == 0
    assert "Küche" in capsys.readouterr().out
