"""Test the readers for JSON documents, category files, snapshot files and API pages."""

import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.errors import NoCategoriesError, NoSnapshotsError
from chartlake.quality.fetches import get_run_status
from chartlake.sources import pages
from chartlake.sources.documents import with_parsed_json
from chartlake.sources.items import flatten_items
from chartlake.sources.landing_store import LandingStore
from chartlake.sources.snapshots import (
    extract_file_items,
    filter_files_by_dates,
    parse_files,
    list_snapshot_dates,
)
from tests.building import (
    at,
    category_file,
    day,
    item,
    bronze_file,
    page,
    run,
    snapshot_path,
)
from tests.comparing import collect_rows


def is_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


@pytest.mark.parametrize("schema", [f"array<{schemas.ITEM_JSON}>", schemas.PAGE_JSON])
def test_malformed_json_detection_matches_python_parser(spark, schema):
    items = [item("a", tags=["x", None], extra={"n": [1.5, True]}), {}]
    valid_json = json.dumps(
        items if schema.startswith("array") else {"items": items, "more": None}
    )
    # Synthetic corruption: at every position, truncate or insert, replace or delete a character.
    texts = {
        mutated
        for index in range(len(valid_json) + 1)
        for char in ("", *'{}[],:"1x')
        for mutated in (
            valid_json[:index],
            valid_json[:index] + char + valid_json[index:],
            valid_json[:index] + char + valid_json[index + 1 :],
        )
    }
    # Synthetic JSON injection: append trailing content, or close and reopen any enclosing wrapper.
    suffixes = [
        ',"x":1',
        ',"closed":true}',
        ',"nextPageToken":"x"',
        ",1",
        f",{valid_json}",
        ",null]}",
    ]
    suffixes += [
        f'{closer},"x":{opener}{valid_json}'
        for closer, opener in ("][", ("}", '{"y":'))
    ]
    texts |= {
        value + suffix for value in (valid_json, "1", "{}", "[]") for suffix in suffixes
    }
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    results = collect_rows(
        with_parsed_json(df, F.col("text"), schema), "text", "is_json"
    )
    assert [text for text, is_valid in results if is_valid != is_json(text)] == []


def test_type_mismatch_affects_only_that_field(inputs_of):
    items = [
        item("a", views=12, tags="not a list"),
        {"id": "b", "snippet": "", "statistics": [1]},
    ]
    files_df = inputs_of(bronze_files=[bronze_file(1, snapshot_path(1), items)]).table(
        "bronze_files"
    )
    entries_df = flatten_items(extract_file_items(parse_files(files_df)))
    assert collect_rows(
        entries_df, "item_no", "video_id", "video_title", "tags", "view_count"
    ) == [
        (1, "a", "Title a", None, 12),
        (2, "b", None, None, None),
    ]


def test_duplicate_category_id_is_reported_in_error(inputs_of):
    invalid_file = category_file("PL", ("1", "Songs"), ("2", "Games"), ("2", "Toys"))
    with pytest.raises(
        PySparkException, match="PL_category_id.json repeats category id '2'"
    ):
        inputs_of(category_files=[invalid_file]).categories().collect()


def test_run_keeps_pages_before_first_error(inputs_of):
    items = [item("a"), item("b")]
    api_pages = [
        *(
            page(1, 0, items, "t"),
            page(1, 0, items, "t"),
            page(1, 1, None, "t"),
            page(1, 2, items),
        ),
        *(page(2, 0, items, ""), page(2, 1, items)),
        *(page(3, 0, items, "t"), page(3, 2, items)),
        *(
            page(4, 0, items, "t"),
            page(4, 1, items, body='{"items": [{"id"'),
            page(4, 2, items),
        ),
        page(5, 0, items, http_status=403),
        page(6, 0, items, http_status=None),
        page(99, 0, items),
    ]
    runs = [run(run_id, at(1)) for run_id in range(1, 8)]
    inputs = inputs_of(ingest_runs=runs, api_pages=api_pages)
    assert collect_rows(
        get_run_status(inputs.table("ingest_runs"), inputs.table("api_pages"))
    ) == [
        (1, 3, 4, 0, "complete"),
        (2, 1, 2, 1, "complete"),
        (3, 1, 2, 1, "missing_page"),
        (4, 1, 2, 2, "bad_json"),
        (5, 0, 0, 1, "http_error"),
        (6, 0, 0, 1, "no_response"),
        (7, 0, 0, 0, "missing_page"),
    ]


@pytest.mark.parametrize("block_size", [1, 4, 1024])
def test_blockwise_run_progress_matches_sequential_pagination(spark, block_size):
    rng = random.Random(1)
    rows = []
    expected_progress = []
    expected_offsets = []
    outcomes = [pages.CONTINUES] * 25 + [pages.COMPLETE, "bad_json", pages.MISSING_PAGE]
    for run_id in range(60):
        num_pages = run_id % 20 + 2
        run_pages = [
            (n, rng.choice(outcomes), rng.choice([0, 0, 1, 5]))
            for n in range(num_pages)
        ]
        logged_pages = [entry for entry in run_pages if entry[1] != pages.MISSING_PAGE]
        rows += [
            (run_id, *entry, f"v{entry[0]}") for entry in logged_pages
        ] * rng.choice([1, 2])
        terminal_pages = [
            (n, outcome) for n, outcome, _ in run_pages if outcome != pages.CONTINUES
        ]
        end, reason = (
            terminal_pages[0]
            if terminal_pages
            else (len(run_pages), pages.MISSING_PAGE)
        )
        counts = [
            count for _, _, count in run_pages[: end + (reason == pages.COMPLETE)]
        ]
        non_empty = [n for n, count in enumerate(counts) if count]
        last_id = f"v{non_empty[-1]}" if non_empty else None
        num_ignored = len(logged_pages) - len(counts)
        expected_progress.append(
            (run_id, len(counts), sum(counts), num_ignored, reason, last_id)
        )
        expected_offsets += [
            (run_id, n, sum(counts[:n]), reason == pages.COMPLETE) for n in non_empty
        ]
    schema = "run_id bigint, page_no int, outcome string, item_count int, last_video_id string"
    summaries_df = spark.createDataFrame(rows, schema)
    blocks_df = pages.build_page_blocks(summaries_df, block_size)
    assert collect_rows(pages.compute_run_progress(blocks_df)) == expected_progress
    accepted_df = pages.explode_kept_pages(
        blocks_df, pages.get_contributing_blocks(blocks_df)
    )
    non_empty = accepted_df.join(
        summaries_df.filter("item_count > 0"), ["run_id", "page_no"], "left_semi"
    )
    assert (
        collect_rows(non_empty, "run_id", "page_no", "offset", "is_complete")
        == expected_offsets
    )


def test_multi_chart_store_parses_region_and_chart_from_paths(spark, tmp_path):
    root = tmp_path / "landing store"
    for path in (
        f"PL/7/{snapshot_path(2)}",
        "DE/8/9999/trending_videos_1.json",
        "readme.txt",
    ):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text("[\n]")
    files_df = LandingStore(spark, str(root)).files()
    assert collect_rows(
        files_df, "chart_id", "region_code", "file_path", "content"
    ) == [
        (7, "PL", snapshot_path(2), "[\n]"),
        (8, "DE", "9999/trending_videos_1.json", "[\n]"),
        (None, None, "/readme.txt", "[\n]"),
    ]
    assert list_snapshot_dates(files_df) == [day(2)]
    single_date_df = LandingStore(spark, str(root)).files([day(2)])
    assert len(single_date_df.inputFiles()) == 1
    assert collect_rows(single_date_df) == collect_rows(files_df.filter("chart_id = 7"))


def test_newest_date_does_not_list_older_files(spark, tmp_path, monkeypatch):
    for path in (
        snapshot_path(1),
        snapshot_path(2),
        f"{day(3)}/notes.txt",
        "2025-13-01/a.json",
    ):
        (tmp_path / "PL/7" / path).parent.mkdir(parents=True)
        (tmp_path / "PL/7" / path).write_text("[]")
    listed_dates = []
    original_files = LandingStore.files

    def files_spy(store: LandingStore, dates: list):
        listed_dates.append(dates)
        return original_files(store, dates)

    monkeypatch.setattr(LandingStore, "files", files_spy)
    assert LandingStore(spark, str(tmp_path)).newest_date() == day(2)
    assert listed_dates == [[day(3)], [day(2)]]
    assert LandingStore(spark, str(tmp_path / "absent")).newest_date() is None


def test_date_filter_opens_only_matching_files(spark, tmp_path):
    for number in (1, 2):
        (tmp_path / snapshot_path(number)).parent.mkdir()
        (tmp_path / snapshot_path(number)).write_text(f"[{number}]")
    files_df = LandingStore(spark, str(tmp_path), "PL").files()
    (tmp_path / snapshot_path(1)).unlink()
    assert collect_rows(filter_files_by_dates(files_df, [day(2)]), "content") == [
        ("[2]",)
    ]


def test_missing_store_raises(spark, tmp_path):
    with pytest.raises(NoSnapshotsError, match="does not exist"):
        LandingStore(spark, str(tmp_path / "absent")).files()


def test_store_without_category_files_raises(spark, tmp_path):
    with pytest.raises(NoCategoriesError, match="holds no REGION_category_id.json"):
        LandingStore(spark, str(tmp_path)).categories()
