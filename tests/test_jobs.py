"""Tests for batch job output, preservation of existing data, and failure handling."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from chartlake.errors import (
    InvalidDateError,
    NoSnapshotsError,
    UnreadableFileError,
    WriteRefusedError,
)
from chartlake.plans import daily, gold, incremental, landing, silver
from chartlake.quality.audit import audit_gold
from chartlake.sources.inputs import Inputs
from chartlake.sources.items import is_late
from chartlake.storage.files import FileSystem
from chartlake.storage.lake import Lake
from chartlake.storage.table import Table
from tests.building import (
    at,
    category_file,
    day,
    item,
    bronze_file,
    bronze_item,
    page,
    run,
    snapshot_path,
)
from tests.comparing import list_data_files, collect_rows
from tests.stopping import stopped_before

CATEGORIES = [category_file("PL", ("1", "Songs"), ("2", "Games"))]
DUPLICATE_CATEGORIES = [category_file("PL", ("1", "Songs"), ("1", "Games"))]
# The truncated JSON is synthetic test data.
FILES = [
    bronze_file(1, snapshot_path(1), [item("a")]),
    bronze_file(
        2, snapshot_path(2), [item("a", tags=["x", None]), item("b", categoryId="9")]
    ),
    bronze_file(3, snapshot_path(2, "170000"), [item("a", views="150")]),
    bronze_file(4, snapshot_path(2, "180000"), '[{"id": "cut'),
    bronze_file(5, "9999/trending_videos_050000.json", [item("stray")]),
]


def land(inputs: Inputs, lake) -> list:
    runs_df = inputs.table("ingest_runs")
    pages_df = inputs.table("api_pages")
    return landing.land_snapshots(runs_df, pages_df, lake.bronze_root)


def load(inputs: Inputs, lake, *args, **kwargs) -> silver.SilverLoadResult:
    files_df = inputs.table("bronze_files")
    categories_df = inputs.categories()
    return silver.run_silver(lake, files_df, categories_df, *args, **kwargs)


def backfill(inputs: Inputs, lake) -> None:
    silver.backfill_silver(lake, inputs.table("bronze_items"), inputs.categories())


def run_daily(inputs: Inputs, lake) -> list:
    runs_df = inputs.table("ingest_runs")
    pages_df = inputs.table("api_pages")
    return daily.run_daily(lake, runs_df, pages_df, inputs.categories())


def catch_up(inputs: Inputs, lake) -> daily.CatchUpResult:
    return daily.catch_up(lake, inputs.table("bronze_files"), inputs.categories())


def read_bronze_lines(lake) -> list[str]:
    paths = Path(lake.bronze_root).glob("ingestion_date=*/part-*")
    return sorted(
        line for path in paths for line in path.read_text("utf-8").splitlines()
    )


def read_gold_rows(lake) -> list[list[tuple]]:
    tables = (
        lake.daily_category_performance,
        lake.channel_performance,
        lake.daily_most_liked_video,
    )
    return [collect_rows(table.read()) for table in tables]


class TestLanding:
    def test_preserves_all_fields_and_writes_unicode_unescaped(self, inputs_of, lake):
        payload = item("a", title="żółć 🎧") | {
            "unknown": {"list": [1, 2.5, None, True], "none": None}
        }
        inputs = inputs_of(
            ingest_runs=[run(1, at(1))], api_pages=[page(1, 0, [payload], "more")]
        )
        assert land(inputs, lake) == [day(1)]
        (line,) = read_bronze_lines(lake)
        assert "żółć 🎧" in line
        record = json.loads(line)
        assert record["item"] == payload
        assert (record["run_label"], record["is_complete"]) == ("050000", False)

    def test_rerun_overwrites_only_matching_snapshots(self, inputs_of, lake):
        runs = [
            run(1, at(1)),
            run(2, at(1, 17)),
            run(3, at(1), chart_id=2),
            run(4, at(2)),
        ]
        pages = [
            page(run_id, 0, [item("old"), item("older")]) for run_id in (1, 2, 3, 4)
        ]
        land(inputs_of(ingest_runs=runs, api_pages=pages), lake)
        lines_before = read_bronze_lines(lake)
        land(
            inputs_of(
                ingest_runs=[run(9, at(1))], api_pages=[page(9, 0, [item("new")])]
            ),
            lake,
        )
        lines_after = read_bronze_lines(lake)
        assert (len(lines_after), len(set(lines_after) - set(lines_before))) == (7, 1)
        bronze_df = landing.read_snapshots(lake.spark, lake.bronze_root, [day(1)])
        replaced_df = bronze_df.filter("chart_id = 1 and run_label = '050000'")
        assert collect_rows(replaced_df, "item.id") == [("new",)]

    def test_next_run_completes_interrupted_landing(self, inputs_of, lake):
        def land_run(run_id: int, run_ts) -> None:
            pages = [page(run_id, 0, [item(f"v{run_id}")])]
            land(inputs_of(ingest_runs=[run(run_id, run_ts)], api_pages=pages), lake)

        land_run(1, at(1))
        land_run(0, at(1, 17))
        with stopped_before(Table, "replace_partitions") as interruption:
            land_run(2, at(1, 17))
        land_run(3, at(2))
        bronze_df = landing.read_snapshots(
            lake.spark, lake.bronze_root, [day(1), day(2)]
        )
        assert interruption.happened and collect_rows(bronze_df, "item.id") == [
            ("v1",),
            ("v2",),
            ("v3",),
        ]

    def test_writes_nothing_without_items(self, inputs_of, lake):
        inputs = inputs_of(
            ingest_runs=[run(1, at(1)), run(2, at(2))], api_pages=[page(1, 0, [])]
        )
        assert land(inputs, lake) == []
        assert not Path(lake.bronze_root).exists()

    def test_keeps_item_with_duplicate_json_key(self, inputs_of, lake):
        duplicate_key_page = page(
            1, 0, None, body='{"items": [{"id": "a", "kind": 1, "kind": 2}]}'
        )
        land(
            inputs_of(ingest_runs=[run(1, at(1))], api_pages=[duplicate_key_page]), lake
        )
        bronze_df = landing.read_snapshots(lake.spark, lake.bronze_root, [day(1)])
        assert collect_rows(bronze_df, "item.id") == [("a",)]

    def test_preserves_number_formatting_and_key_order(self, inputs_of, lake):
        numbers = f"100.0,0.{'1234567890' * 3},{'9' * 43},-0,1e2,2.50E-3"
        raw_items = [
            rf'{{"z":[{numbers}],"a":"1.0#","#":"say \"2#","a":"\\","":{{}}}}',
            *('"{no object"', '"5"', "5", "null", "true", '["#",1]'),
        ]
        api_page = page(1, 0, None, body='{"items": [\n' + ",\n".join(raw_items) + "]}")
        land(
            inputs_of(ingest_runs=[run(1, at(1))], api_pages=[api_page, api_page]), lake
        )
        assert [
            line.partition('"item":')[2][:-1] for line in read_bronze_lines(lake)
        ] == raw_items

    def test_api_and_file_ingestion_parse_counters_identically(
        self, spark, inputs_of, lake
    ):
        items = [item("a", views=100.0, likes=7), item("b", views=10**30, likes=" 8 ")]
        inputs = inputs_of(
            ingest_runs=[run(1, at(1))],
            api_pages=[page(1, 0, items)],
            bronze_files=[bronze_file(1, snapshot_path(1), items)],
        )
        lake_from_files = Lake.scratch(spark)
        run_daily(inputs, lake)
        load(inputs, lake_from_files)
        for target_lake in (lake, lake_from_files):
            counters = collect_rows(
                target_lake.silver.read(), "view_count", "like_count"
            )
            assert counters == [(None, 7), (None, 8)]

    def test_new_snapshot_is_appended_without_rewriting_partition(
        self, inputs_of, lake
    ):
        bronze = landing.bronze_table(lake.spark, lake.bronze_root)
        pages = [page(1, 0, [item("a")])]
        land(inputs_of(ingest_runs=[run(1, at(1))], api_pages=pages), lake)
        files_before = list_data_files(bronze, day(1))
        land(inputs_of(ingest_runs=[run(1, at(1, 17))], api_pages=pages), lake)
        assert (
            files_before < list_data_files(bronze, day(1))
            and len(read_bronze_lines(lake)) == 2
        )


class TestOneBronze:
    @pytest.fixture
    def inputs(self, inputs_of, lake) -> Inputs:
        """Import files into bronze, then land an API run that replaces one of them."""
        inputs = inputs_of(
            bronze_files=[*FILES, bronze_file(6, snapshot_path(3), "")],
            ingest_runs=[run(1, at(2, 17))],
            api_pages=[page(1, 0, [item("c"), item(None), item("c", views="1")])],
        )
        landing.import_files(inputs.files(), lake.bronze_root)
        land(inputs, lake)
        return inputs

    def test_import_and_landing_are_idempotent(self, inputs, lake):
        lines_before = read_bronze_lines(lake)
        landing.import_files(inputs.files(), lake.bronze_root)
        land(inputs, lake)
        assert read_bronze_lines(lake) == lines_before
        assert (
            landing.misplaced_files_table(lake.spark, lake.bronze_root).read().count()
            == 1
        )

    def test_catch_up_loads_latest_valid_runs_then_only_changed_dates(
        self, inputs, lake
    ):
        def load_pending_dates() -> list:
            result = daily.catch_up_from_bronze(
                lake, inputs.categories(), latest_run_only=True
            )
            return result.silver_dates

        assert load_pending_dates() == [day(1), day(2), day(3)]
        assert collect_rows(lake.silver.read(), "video_id", "view_count") == [
            ("a", 100),
            ("c", 100),
        ]
        assert load_pending_dates() == []
        land(inputs, lake)
        assert load_pending_dates() == [day(2)]


class TestSilver:
    @pytest.fixture
    def inputs(self, inputs_of) -> Inputs:
        return inputs_of(bronze_files=FILES, category_files=CATEGORIES)

    def test_loads_all_runs_for_latest_date(self, inputs, lake):
        for _ in range(2):
            assert load(inputs, lake) == silver.SilverLoadResult(
                [day(2)], unreadable_files=1
            )
        silver_df = lake.silver.read().filter("processed_timestamp is not null")
        assert collect_rows(
            silver_df, "video_id", "view_count", "category_name", "tags"
        ) == [
            ("a", 100, "Songs", ["x", None]),
            ("a", 150, "Songs", None),
            ("b", 100, None, None),
        ]

    def test_quarantines_and_logs_unreadable_files(self, inputs, lake, caplog):
        load(inputs, lake)
        quarantined = collect_rows(
            lake.quarantined_files.read(), "file_id", "reason", "content"
        )
        assert quarantined == [(4, "corrupt", FILES[3]["content"])]
        assert "set 1 unreadable files aside" in caplog.text

    def test_latest_run_only_loads_latest_readable_run(self, inputs, lake):
        load(inputs, lake, latest_run_only=True)
        assert collect_rows(lake.silver.read(), "video_id", "view_count") == [
            ("a", 150)
        ]

    def test_loads_older_date_without_rewriting_other_partitions(self, inputs, lake):
        load(inputs, lake)
        files_before = list_data_files(lake.silver, day(2))
        assert load(inputs, lake, "2025-03-01") == silver.SilverLoadResult(
            [day(1)], unreadable_files=0
        )
        assert list_data_files(lake.silver, day(2)) == files_before
        assert lake.silver.read().count() == 4

    @pytest.mark.parametrize(
        "date, error",
        [("2025-02-30", InvalidDateError), ("2025-03-09", NoSnapshotsError)],
    )
    def test_rejects_invalid_date_or_date_without_snapshots(
        self, inputs, lake, date, error
    ):
        with pytest.raises(error, match=date):
            load(inputs, lake, date)

    def test_strict_load_reports_corrupt_file_and_writes_nothing(self, inputs, lake):
        with pytest.raises(
            UnreadableFileError, match="180000.json of chart 1 is corrupt"
        ):
            load(inputs, lake, strict=True)
        assert not lake.silver.exists()

    def test_duplicate_category_id_fails_without_modifying_silver(
        self, inputs, inputs_of, lake
    ):
        load(inputs, lake)
        files_before = list_data_files(lake.silver, day(2))
        with pytest.raises(PySparkException, match="repeats category id '1'"):
            load(
                inputs_of(bronze_files=FILES, category_files=DUPLICATE_CATEGORIES), lake
            )
        assert list_data_files(lake.silver, day(2)) == files_before

    def test_backfill_clears_partitions_missing_from_source(self, inputs_of, lake):
        items = [bronze_item(1, at(1), item("a")), bronze_item(2, at(2), item("b"))]
        for source_items in (items, items[:1]):
            backfill(inputs_of(bronze_items=source_items), lake)
            gold.rebuild_gold(lake, lake.silver.read())
        assert collect_rows(lake.silver.read(), "ingestion_date", "video_id") == [
            (day(1), "a")
        ]
        assert [len(rows) for rows in read_gold_rows(lake)] == [1, 1, 1]
        assert gold.run_gold(lake) == day(1)

    def test_strict_backfill_routes_rows_to_silver_or_quarantine(
        self, spark, awkward_dir, lake
    ):
        items_df = Inputs(spark, awkward_dir).table("bronze_items")
        silver.backfill_silver_strictly(lake, items_df)
        valid_ids = collect_rows(lake.silver.read(), "entry_id")
        quarantined_ids = collect_rows(lake.quarantined_items.read(), "entry_id")
        assert (
            valid_ids and quarantined_ids and not set(valid_ids) & set(quarantined_ids)
        )
        assert sorted(valid_ids + quarantined_ids) == collect_rows(items_df, "entry_id")


class TestGold:
    ITEMS = [
        bronze_item(1, at(1), item("a")),
        bronze_item(2, at(2), item("b", views="20", likes="5")),
        bronze_item(3, at(2), item("a", views="300", likes="5"), landed_at=at(4)),
    ]

    @pytest.fixture
    def inputs(self, inputs_of) -> Inputs:
        return inputs_of(bronze_items=self.ITEMS, category_files=CATEGORIES)

    def test_refreshes_latest_date_and_all_time_channel_totals(self, inputs, lake):
        backfill(inputs, lake)
        for _ in range(2):
            assert gold.run_gold(lake) == day(2)
            assert read_gold_rows(lake) == [
                [(day(2), "Songs", 320, 10, 2, 2)],
                [("Studio", 3, 420, 20)],
                [(day(2), "a", "Title a", "Studio", "Songs", 300, 5)],
            ]

    def test_refreshes_given_date_without_rewriting_other_partitions(
        self, inputs, lake
    ):
        backfill(inputs, lake)
        gold.run_gold(lake)
        files_before = list_data_files(lake.daily_category_performance, day(2))
        assert gold.run_gold(lake, "2025-03-01") == day(1)
        assert [len(rows) for rows in read_gold_rows(lake)] == [2, 1, 2]
        assert list_data_files(lake.daily_category_performance, day(2)) == files_before

    def test_logs_and_skips_write_when_silver_is_empty(self, lake, caplog):
        assert gold.run_gold(lake) is None
        assert "is empty" in caplog.text
        assert not Path(lake.root).exists()

    def test_fails_on_sum_overflow(self, inputs_of, lake):
        items = [
            bronze_item(entry_id, at(1), item("a", views=str(2**62)))
            for entry_id in (1, 2)
        ]
        backfill(inputs_of(bronze_items=items), lake)
        with pytest.raises(PySparkException, match="view_count overflows"):
            gold.run_gold(lake)

    def test_late_rows_rewrite_only_affected_partitions_in_daily_tables(
        self, inputs, lake
    ):
        entries_df = inputs.named_entries()
        tables = (lake.daily_category_performance, lake.daily_most_liked_video)
        gold.backfill_daily_tables(lake, entries_df.filter(~is_late()))
        files_before = [list_data_files(table, day(1)) for table in tables]
        assert collect_rows(gold.refresh_stale_dates(lake, entries_df, is_late())) == [
            (day(1), "Songs", 1, 1, 100, 100, False),
            (day(2), "Songs", 1, 2, 20, 320, True),
        ]
        assert [list_data_files(table, day(1)) for table in tables] == files_before
        assert collect_rows(lake.daily_most_liked_video.read(), "video_id") == [
            ("a",),
            ("a",),
        ]


class TestAudit:
    def test_counts_duplicate_and_orphaned_gold_rows(self, inputs_of, lake):
        items = [
            bronze_item(1, at(1), item("a")),
            bronze_item(2, at(2), item("b", channelTitle=None)),
        ]
        entries_df = inputs_of(bronze_items=items).named_entries()
        gold.rebuild_gold(lake, entries_df)
        first_day_df = entries_df.filter("entry_id = 1")
        lake.daily_most_liked_video.append(gold.daily_most_liked_video(first_day_df))
        assert collect_rows(audit_gold(lake, first_day_df)) == [
            ("channel_performance", None, 1, 0, 0, 1),
            ("daily_category_performance", day(1), 1, 0, 0, 0),
            ("daily_category_performance", day(2), 0, 0, 0, 1),
            ("daily_most_liked_video", day(1), 1, 0, 0, 1),
            ("daily_most_liked_video", day(2), 0, 0, 0, 1),
        ]


class TestDailyRun:
    FETCHED = {
        "ingest_runs": [run(1, at(1)), run(2, at(2))],
        "api_pages": [
            page(1, 0, [item("a")]),
            page(2, 0, [item("a"), item("b", likes="11")]),
        ],
    }

    def test_is_idempotent_across_all_layers(self, inputs_of, lake):
        inputs = inputs_of(**self.FETCHED, category_files=CATEGORIES)
        lake_states = []
        for _ in range(2):
            assert run_daily(inputs, lake) == [day(1), day(2)]
            silver_rows = collect_rows(lake.silver.read().drop("processed_timestamp"))
            lake_states.append(
                [read_bronze_lines(lake), silver_rows, *read_gold_rows(lake)]
            )
        assert lake_states[0] == lake_states[1]
        assert [len(rows) for rows in lake_states[0]] == [3, 3, 2, 1, 2]

    def test_stage_failure_skips_downstream_stages(self, inputs_of, lake):
        with pytest.raises(PySparkException, match="repeats category id"):
            run_daily(
                inputs_of(**self.FETCHED, category_files=DUPLICATE_CATEGORIES), lake
            )
        assert len(read_bronze_lines(lake)) == 3
        assert not Path(lake.root, "gold").exists()

    def test_restart_runs_only_incomplete_stages(self, inputs_of, lake):
        inputs = inputs_of(bronze_files=FILES, category_files=CATEGORIES)
        with stopped_before(daily, "refresh_gold") as interruption:
            catch_up(inputs, lake)
        assert interruption.happened and not Path(lake.root, "gold").exists()
        files_before = list_data_files(lake.silver, day(1))
        assert catch_up(inputs, lake) == daily.CatchUpResult([], [day(1), day(2)])
        assert catch_up(inputs, lake) == daily.CatchUpResult([], [])
        assert list_data_files(lake.silver, day(1)) == files_before
        assert [len(rows) for rows in read_gold_rows(lake)] == [3, 1, 2]

    def test_reprocesses_partition_with_late_arriving_file(self, inputs_of, lake):
        catch_up(inputs_of(bronze_files=FILES), lake)
        late_file = bronze_file(
            6, snapshot_path(1), [item("c")], chart_id=2, landed_at=at(4)
        )
        result = catch_up(inputs_of(bronze_files=[*FILES, late_file]), lake)
        assert result == daily.CatchUpResult([day(1)], [day(1)])
        assert collect_rows(lake.channel_performance.read()) == [("Studio", 5, 550, 50)]

    def test_reprocesses_partitions_overwritten_by_another_job(self, inputs_of, lake):
        inputs = inputs_of(
            bronze_files=[*FILES, bronze_file(6, snapshot_path(3), "[]")]
        )
        catch_up(inputs, lake)
        expected_rows = read_gold_rows(lake)
        backfill(inputs, lake)
        gold.rebuild_gold(lake, lake.silver.read())
        assert catch_up(inputs, lake) == daily.CatchUpResult(
            [day(1), day(2)], [day(1), day(2)]
        )
        assert read_gold_rows(lake) == expected_rows


class TestRunningTables:
    def test_late_snapshot_does_not_overwrite_newer_record(self, inputs_of, lake):
        items = [
            bronze_item(1, at(3), item("a", title="first")),
            bronze_item(2, at(11), item("a", views=None, title="newest")),
            bronze_item(3, at(1), item("a", title="late"), landed_at=at(18)),
            bronze_item(4, at(3), item("b")),
        ]
        entries_df = inputs_of(bronze_items=items).entries()
        videos = incremental.CurrentVideos(lake)
        for week_start in (3, 10, 17, 10):
            incremental.merge_arrivals(
                videos, entries_df, day(week_start), day(week_start + 7)
            )
        assert collect_rows(
            videos.read(), "video_id", "video_title", "view_count", "first_seen"
        ) == [
            ("a", "newest", None, at(1).replace(tzinfo=None)),
            ("b", "Title b", 100, at(3).replace(tzinfo=None)),
        ]

    def test_channel_totals_update_incrementally_without_source_history(
        self, inputs_of, lake
    ):
        old_items = [
            bronze_item(1, at(1), item("a")),
            bronze_item(2, at(1), item("b", channelTitle=None)),
        ]
        new_items = [
            bronze_item(3, at(2), item("c", channelTitle=title)) for title in (None, "")
        ]
        totals = incremental.ChannelTotals(lake)
        incremental.merge_arrivals(
            totals, inputs_of(bronze_items=old_items).entries(), None, day(2)
        )
        for _ in range(2):
            batch_df = inputs_of(bronze_items=new_items).entries()
            incremental.merge_arrivals(totals, batch_df, day(2), day(3))
        assert collect_rows(totals.changes_since(day(2))) == [
            ("", 1, 100, 10, "inserted"),
            ("Studio", 1, 100, 10, "unchanged"),
            (None, 2, 200, 20, "updated"),
        ]

    @pytest.mark.parametrize(
        "kind", [incremental.ChannelTotals, incremental.CurrentVideos]
    )
    def test_merge_does_not_read_or_rewrite_existing_data_files(
        self, inputs_of, lake, kind
    ):
        items = [bronze_item(day_num, at(day_num), item("a")) for day_num in (1, 2)]
        entries_df = inputs_of(bronze_items=items).entries()
        table = kind(lake)
        incremental.merge_arrivals(table, entries_df, None, day(2))
        backups = {
            path: path.read_bytes() for path in Path(table.table.path).rglob("part-*")
        }
        for path in backups:
            path.write_text("unreadable")
        incremental.merge_arrivals(table, entries_df, day(2), day(3))
        assert backups and all(path.read_text() == "unreadable" for path in backups)
        for path, content in backups.items():
            path.write_bytes(content)
        assert collect_rows(table.read(), "last_seen") == [
            (at(2).replace(tzinfo=None),)
        ]

    def test_compaction_bounds_layer_count_and_is_crash_safe(
        self, inputs_of, lake, monkeypatch
    ):
        monkeypatch.setattr(incremental.ChannelTotals, "layers_per_tier", 2)
        totals = incremental.ChannelTotals(lake)
        batch_df = totals.seed(
            inputs_of(bronze_items=[bronze_item(1, at(1), item("a"))]).entries()
        )
        for batch_id in range(11):
            if batch_id in (3, 7):
                with stopped_before(FileSystem, "write_note"):
                    totals.merge(f"stream_{batch_id}", batch_df)
                assert collect_rows(totals.read(), "total_videos") == [(batch_id,)]
            for _ in range(2):
                totals.merge(f"stream_{batch_id}", batch_df)
        assert collect_rows(totals.read(), "total_videos", "total_views") == [
            (11, 1100)
        ]
        assert len(list(Path(totals.table.path).glob("layer-*"))) <= 4

    def test_merge_rejects_overlapping_periods(self, inputs_of, lake):
        entries_df = inputs_of(
            bronze_items=[bronze_item(1, at(4), item("a"))]
        ).entries()
        totals = incremental.ChannelTotals(lake)
        incremental.merge_arrivals(totals, entries_df, day(3), day(6))
        for start, end in [
            (None, day(4)),
            (day(4), day(5)),
            (day(5), day(9)),
            (day(1), day(9)),
        ]:
            with pytest.raises(WriteRefusedError, match="overlaps"):
                incremental.merge_arrivals(totals, entries_df, start, end)
        for start, end in [(None, day(3)), (day(6), day(7))]:
            incremental.merge_arrivals(totals, entries_df, start, end)
        assert collect_rows(totals.read(), "total_videos") == [(1,)]
