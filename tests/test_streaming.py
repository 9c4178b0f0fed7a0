"""Tests that streams match batch results regardless of arrival order, batching and failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chartlake.catalog import all_queries
from chartlake.duckdb_sql import get_query_sql
from chartlake.errors import WriteRefusedError
from chartlake.plans.incremental import ChannelTotals, CurrentVideos, merge_arrivals
from chartlake.plans.silver import backfill_silver, run_silver
from chartlake.sources.inputs import Inputs
from chartlake.storage.lake import Lake
from chartlake.storage.ledger import Ledger
from chartlake.storage.log import BatchLog
from chartlake.storage.table import Table
from chartlake.streaming import fetches, health, jobs, queries, tables
from chartlake.streaming.runner import await_streams
from tests.awkward import generate_edge_case_tables
from tests.building import (
    at,
    day,
    item,
    bronze_file,
    bronze_item,
    page,
    run,
    snapshot_path,
    write_tables,
)
from tests.comparing import assert_matches_sql, list_data_files, collect_rows
from tests.stopping import Stopped, stopped_before

STREAM_QUERIES = [
    query for query in all_queries().values() if query.__module__ == queries.__name__
]


@pytest.fixture
def feed(spark, lake, tmp_path):
    """Return a function that appends input rows and runs a stream until they are processed."""

    def append_and_process(stream: str, **rows):
        await_streams(
            *jobs.STREAMS[stream](
                lake, Inputs(spark, write_tables(tmp_path / "data", **rows))
            )
        )

    return append_and_process


def delete_last_commits(lake: Lake) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch output and commit."""
    commit_dirs = list(Path(lake.root).glob("*/*/_checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = max(commit_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_failure_and_replay(
    spark, query, input_dir: Path, failure_schedules: dict
) -> None:
    """Stream three input chunks, with a failure in the second and a replay before the third."""
    rows = generate_edge_case_tables(seed=2)
    data_dir = write_tables(input_dir, category_files=rows.pop("category_files"))
    chunks = [
        {name: table[index::3] for name, table in rows.items()} for index in range(3)
    ]
    lake = Lake.scratch(spark)
    query(spark, write_tables(input_dir, **chunks[0]))
    failure_schedules[lake.root] = iter([False, True])
    with pytest.raises(StreamingQueryException, match=Stopped.__name__):
        query(spark, write_tables(input_dir, **chunks[1]))
    query(spark, data_dir)
    delete_last_commits(lake)
    assert_matches_sql(
        query(spark, write_tables(input_dir, **chunks[2])),
        data_dir,
        get_query_sql(query),
    )


def test_backlog_is_processed_in_multiple_micro_batches(spark, lake, tmp_path):
    for day_no in (1, 2, 3):
        write_tables(
            tmp_path / "data", bronze_items=[bronze_item(day_no, at(day_no), item("a"))]
        )
    inputs = Inputs(spark, str(tmp_path / "data"), batch_bytes=1)
    (query,) = jobs.start_table(tables.RegionLeaders, lake, inputs)
    await_streams(query)
    assert query.lastProgress.batchId == 2
    assert tables.RegionLeaders(lake).read().count() == 3


def test_stream_with_trigger_interval_keeps_running(spark, lake, tmp_path):
    inputs = Inputs(spark, write_tables(tmp_path / "data"))
    (query,) = jobs.start_table(tables.RegionLeaders, lake, inputs, "100 milliseconds")
    try:
        for entry_id, likes in enumerate(["5", "9", "7"]):
            new_item = bronze_item(entry_id, at(1), item(f"v{likes}", likes=likes))
            write_tables(tmp_path / "data", bronze_items=[new_item])
            query.processAllAvailable()
        assert collect_rows(tables.RegionLeaders(lake).read(), "video_id") == [("v9",)]
    finally:
        query.stop()


def test_late_event_merges_sessions_without_rewriting_other_weeks(feed, lake):
    sessions = tables.TrendingSessions(lake)
    initial_items = [
        bronze_item(1, at(8), item("a")),
        bronze_item(2, at(11), item("a")),
        bronze_item(3, at(20), item("b")),
    ]
    feed("trending-sessions", bronze_items=initial_items)
    assert collect_rows(sessions.read(), "video_id", "sightings") == [
        ("a", 1),
        ("a", 1),
        ("b", 1),
    ]
    original_files = list_data_files(sessions.table, day(17))
    feed("trending-sessions", bronze_items=[bronze_item(4, at(9, 17), item("a"))])
    assert collect_rows(sessions.read(), "video_id", "sightings") == [
        ("a", 3),
        ("b", 1),
    ]
    assert list_data_files(sessions.table, day(17)) == original_files


@pytest.mark.parametrize(
    "stream, kind",
    [
        ("trending-sessions", tables.TrendingSessions),
        ("view-milestones", tables.ViewMilestones),
    ],
)
def test_returning_video_does_not_rewrite_existing_files(feed, lake, stream, kind):
    feed(stream, bronze_items=[bronze_item(1, at(4), item("a", views="100000"))])
    original_files = set(kind(lake).read().inputFiles())
    feed(stream, bronze_items=[bronze_item(2, at(20), item("a", views="1000000"))])
    assert kind(lake).read().count() == 2
    assert original_files and original_files < set(kind(lake).read().inputFiles())


def test_out_of_order_event_corrects_stored_milestone(feed, lake):
    feed(
        "view-milestones",
        bronze_items=[bronze_item(1, at(11), item("a", views="1000000"))],
    )
    feed(
        "view-milestones",
        bronze_items=[bronze_item(2, at(8), item("a", views="100000"))],
    )
    milestones = collect_rows(
        tables.ViewMilestones(lake).read(), "milestone", "view_count"
    )
    assert milestones == [(100_000, 100_000), (1_000_000, 1_000_000)]


def test_run_is_emitted_once_when_missing_page_arrives(feed, lake):
    final_page = page(1, 1, [item("b")])
    feed("ended-runs", api_pages=[final_page])
    assert fetches.ended_runs(lake).read().isEmpty()
    feed("ended-runs", api_pages=[page(1, 0, [item("a")], "more")])
    feed("ended-runs", api_pages=[final_page, page(1, 2, [item("c")])])
    assert collect_rows(fetches.ended_runs(lake).read()) == [(1, True, 2, 2, "b", 1, 0)]


def test_ended_runs_from_multiple_batches_share_partition(feed, lake):
    for run_id in (1, 2, 3):
        feed("ended-runs", api_pages=[page(run_id, 0, [item("a")])])
    ended_runs = fetches.ended_runs(lake)
    assert (ended_runs.read().count(), ended_runs.partitions()) == (3, ["0"])


def test_interrupted_log_compaction_preserves_all_pages(feed, lake, monkeypatch):
    monkeypatch.setattr(BatchLog, "batches_per_segment", 2)
    for page_no in (1, 0):
        feed("ended-runs", api_pages=[page(1, page_no, [item("a")], "more")])
    with stopped_before(Table, "replace_partitions") as failure:
        feed("ended-runs", api_pages=[page(1, 2, [item("b")])])
    feed("ended-runs")
    assert failure.happened
    assert collect_rows(fetches.ended_runs(lake).read()) == [(1, True, 3, 3, "b", 2, 1)]
    assert len(list(Path(lake.root).glob("state/page_log/segment=0/part-*"))) == 1


def test_incremental_table_rejects_mixing_batch_and_streaming_writes(
    feed, lake, inputs_of
):
    items = [bronze_item(1, at(1), item("a"))]
    entries_df = inputs_of(bronze_items=items).entries()
    merge_arrivals(ChannelTotals(lake), entries_df, None, day(2))
    with pytest.raises(WriteRefusedError, match="another feed"):
        feed("channel-totals", bronze_items=items)
    feed("current-videos")
    with pytest.raises(WriteRefusedError, match="another feed"):
        merge_arrivals(CurrentVideos(lake), entries_df, None, day(2))


def test_alert_is_retracted_when_on_time_final_page_is_delivered_late(feed, lake):
    alerts = fetches.stalled_runs(lake)
    feed("stalled-runs", ingest_runs=[run(1, at(1))])
    assert collect_rows(alerts.read(), "run_id", "timely_pages") == [(1, 0)]
    feed("stalled-runs", api_pages=[page(1, 0, [item("a")])])
    assert alerts.read().isEmpty()


@pytest.mark.parametrize("batch_bytes", [1, 2**30])
def test_fetch_health_counts_late_and_duplicate_pages_once(
    spark, lake, tmp_path, batch_bytes
):
    valid = page(2, 0, [], logged_at=at(20))
    failed = page(1, 0, None, http_status=403)
    for pages in (
        [valid, valid],
        [page(3, 0, None, logged_at=at(20), body="<")],
        [failed, valid],
    ):
        data_dir = write_tables(tmp_path / "data", api_pages=pages)
    await_streams(*jobs.start_fetch_health(lake, Inputs(spark, data_dir, batch_bytes)))
    assert collect_rows(health.FetchHealth(lake).read().drop("window_start")) == [
        (1, 0, 1, 0, 1.0, day(1)),
        (2, 0, 0, 1, 0.5, day(20)),
    ]


def test_large_file_is_parsed_in_parallel_with_identical_results(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **generate_edge_case_tables())
    parallel_inputs = Inputs(spark, data_dir, bytes_per_parser=1)
    plan = parallel_inputs.arriving_pages()._jdf.queryExecution().analyzed().toString()
    assert ("Repartition" in plan) == (spark.sparkContext.defaultParallelism > 1)

    def run_monitoring_streams(inputs: Inputs, lake_name: str) -> list:
        lake = Lake(spark, str(tmp_path / lake_name))
        start_fns = (
            jobs.start_ended_runs,
            jobs.start_stalled_runs,
            jobs.start_fetch_health,
        )
        await_streams(
            *(stream for start_fn in start_fns for stream in start_fn(lake, inputs))
        )
        output_tables = (fetches.ended_runs, fetches.stalled_runs, health.FetchHealth)
        return [collect_rows(table(lake).read()) for table in output_tables]

    results = run_monitoring_streams(parallel_inputs, "spread")
    assert all(results) and results == run_monitoring_streams(
        Inputs(spark, data_dir), "plain"
    )


def test_single_stream_writes_silver_and_quarantine_idempotently(feed, lake):
    blank_file = bronze_file(2, snapshot_path(2), "")
    files = [bronze_file(1, snapshot_path(1), [item("a")] * 2), blank_file]
    with stopped_before(Ledger, "record", call=2) as failure:
        feed("silver", bronze_files=files)
    assert failure.happened and lake.silver.read().count() == 2
    feed("silver")
    assert (lake.silver.read().count(), lake.quarantined_files.read().count()) == (2, 1)
    assert len(list(Path(lake.root).glob("*/*/_checkpoint"))) == 1


def test_stream_does_not_revert_or_duplicate_reloaded_partition(feed, lake, inputs_of):
    incorrect_file = bronze_file(
        1, snapshot_path(1), [item("wrong"), item("wrong too")]
    )
    removed_file = bronze_file(2, snapshot_path(1, "060000"), [item("withdrawn")])
    other_date_file = bronze_file(3, snapshot_path(2), [item("b")])
    with stopped_before(Ledger, "record", call=2):
        feed("silver", bronze_files=[incorrect_file, removed_file, other_date_file])
    original_files = list_data_files(lake.silver, day(2))
    late_file = bronze_file(4, snapshot_path(1, "070000"), [item("late")])
    inputs = inputs_of(
        bronze_files=[bronze_file(1, snapshot_path(1), [item("right")]), late_file]
    )
    run_silver(lake, inputs.files(), inputs.categories(), day(1))
    assert list_data_files(lake.silver, day(2)) == original_files
    feed(
        "silver",
        bronze_files=[
            late_file,
            bronze_file(5, snapshot_path(1, "080000"), [item("later")]),
        ],
    )
    assert collect_rows(lake.silver.read(), "video_id") == [
        ("b",),
        ("late",),
        ("later",),
        ("right",),
    ]


def test_backfill_rejects_silver_table_written_by_stream(feed, lake, inputs_of):
    feed("silver", bronze_files=[bronze_file(1, snapshot_path(1), "")])
    assert collect_rows(lake.quarantined_files.read(), "file_id", "reason") == [
        (1, "blank")
    ]
    inputs = inputs_of()
    with pytest.raises(WriteRefusedError, match="fed by a stream"):
        backfill_silver(lake, inputs.table("bronze_items"), inputs.categories())


def test_stream_rejects_silver_table_with_batch_loads(feed, lake, inputs_of):
    inputs = inputs_of(bronze_items=[bronze_item(1, at(1), item("a"))])
    backfill_silver(lake, inputs.table("bronze_items"), inputs.categories())
    with pytest.raises(WriteRefusedError, match="holds batch loads"):
        feed("silver")
