"""Report tests on small inputs, using hand-computed results instead of a reference query."""

from chartlake.analytics import queries as analytics
from chartlake.dashboard import queries as dashboard
from chartlake.quality import queries as quality
from chartlake.streaming import queries as streaming
from tests.building import at, category_file, day, item, bronze_item, page, run
from tests.comparing import collect_rows


def make_chart_items(*runs: tuple) -> list[dict]:
    """Build bronze items from runs given as (start time, *items in rank order) tuples."""
    entries = [
        (start, *ranked) for start, *items in runs for ranked in enumerate(items, 1)
    ]
    return [
        bronze_item(n, start, raw, item_no=rank)
        for n, (start, rank, raw) in enumerate(entries)
    ]


def result(query, inputs, *columns: str) -> list[tuple]:
    return collect_rows(query(inputs.spark, inputs.data_dir), *columns)


def test_chart_movements(inputs_of):
    charts = [(at(1), "abc"), (at(3), "zzz"), (at(3, 17), "bad"), (at(4), "bcb")]
    inputs = inputs_of(
        bronze_items=make_chart_items(
            *((start, *map(item, ids)) for start, ids in charts)
        )
    )
    columns = ("ingestion_date", "video_id", "place", "previous_place", "movement")
    assert result(analytics.chart_movements, inputs, *columns) == [
        (day(3), "a", 2, 1, "down"),
        (day(3), "b", 1, 2, "up"),
        (day(3), "c", None, 3, "out"),
        (day(3), "d", 3, None, "new"),
        (day(4), "a", None, 2, "out"),
        (day(4), "b", 1, 1, "same"),
        (day(4), "c", 2, None, "back"),
        (day(4), "d", None, 3, "out"),
    ]


def test_rerun_inflation(inputs_of):
    rerun_items = [item("a", "40"), item("a", "5"), item(None, "3"), item(None, "2")]
    items = make_chart_items((at(1), item("a", "10")), (at(1, 17), *rerun_items))
    assert result(
        quality.rerun_inflation, inputs_of(bronze_items=[*items, items[1]])
    ) == [
        (day(1), "kept", 3, 45, 0.45),
        (day(1), "listed_twice", 1, 5, 0.05),
        (day(1), "redelivered", 1, 40, 0.4),
        (day(1), "superseded", 1, 10, 0.1),
    ]


def test_channel_leaderboard_history(inputs_of):
    items = make_chart_items(
        (at(1), item("a", "50", channelTitle="B"), item("b", "20", channelTitle="A")),
        (at(3), item("b", "30", channelTitle="A"), item("c", "50", channelTitle=None)),
        (at(3, 17), item("d", None, channelTitle="C")),
    )
    assert result(
        analytics.channel_leaderboard_history, inputs_of(bronze_items=items)
    ) == [
        (day(1), 1, "B", 50, None),
        (day(1), 2, "A", 20, None),
        (day(3), 1, "A", 50, 2),
        (day(3), 2, "B", 50, 1),
        (day(3), 3, None, 50, None),
    ]


def test_category_moves(inputs_of):
    items = make_chart_items(
        (at(1), item("a"), item("b"), item("c")),
        (at(2), item("a", categoryId=None), item("c", categoryId="2")),
        (at(2, 17), item("c")),
        (at(4), item("a", "7", categoryId="2"), item("b", "5", categoryId="2")),
    )
    transitions = result(analytics.category_moves, inputs_of(bronze_items=items))
    assert transitions == [(day(4), "1", "2", 2, 12)]


def test_channel_retention(inputs_of):
    charts = [(at(3), "xy"), (at(9), "x"), (at(10), "z"), (at(17), "xz")]
    items = make_chart_items(
        *((start, *(item("a", channelId=c) for c in ids)) for start, ids in charts)
    )
    assert result(analytics.channel_retention, inputs_of(bronze_items=items)) == [
        (day(3), 0, 2, 1.0),
        (day(3), 2, 1, 0.5),
        (day(10), 0, 1, 1.0),
        (day(10), 1, 1, 1.0),
    ]


def test_short_snapshots(inputs_of):
    charts = [
        (at(1), "abcd"),
        (at(8), "abc"),
        (at(8, 17), "a"),
        (at(9), "abc"),
        (at(20), "a"),
    ]
    inputs = inputs_of(
        bronze_items=make_chart_items(
            *((start, *map(item, ids)) for start, ids in charts)
        )
    )
    columns = ("ingestion_date", "places", "longest_that_day", "usual_places")
    assert result(quality.short_snapshots, inputs, *columns) == [(day(8), 1, 3, 4)]


def test_landing_delay_profile(inputs_of):
    arrival_times = [at(1), at(1, 23.9), at(2, 0), at(4)]
    items = [
        bronze_item(n, at(1), item("a", f"{n}"), landed_at=ts)
        for n, ts in enumerate(arrival_times)
    ]
    assert result(quality.landing_delay_profile, inputs_of(bronze_items=items)) == [
        (day(1), 0, 2, 1, 0.5),
        (day(1), 1, 1, 2, 0.75),
        (day(1), 3, 1, 3, 1.0),
    ]


def test_fetch_reliability(inputs_of):
    # The last page has a synthetic body: a complete JSON object followed by a trailing field.
    malformed_page = page(3, 0, None, body='{"items":[{"id":"a"}]},"nextPageToken":"x"')
    pages = [
        page(1, 0, [item("a")] * 2),
        page(2, 0, [item("a")], "more"),
        malformed_page,
    ]
    inputs = inputs_of(
        ingest_runs=[run(n, at(1)) for n in (1, 2, 3, 4)], api_pages=pages * 2
    )
    assert result(quality.fetch_reliability, inputs) == [
        (day(1), "PL", "bad_json", 1, 0, 0, 0.25),
        (day(1), "PL", "complete", 1, 0, 2, 0.25),
        (day(1), "PL", "missing_page", 2, 1, 1, 0.5),
    ]


def test_category_name_conflicts(inputs_of):
    category_files = [
        category_file("PL", ("1", "Songs"), ("3", "Games")),
        category_file("DE", ("1", "Lieder"), ("2", "Songs"), ("3", "Games")),
    ]
    join_keys = enumerate(
        [("PL", "1"), ("PL", "1"), ("PL", "3"), ("DE", "1"), ("DE", "2"), ("DE", "3")]
    )
    items = [
        bronze_item(n, at(1), item("a", categoryId=c), region_code=r)
        for n, (r, c) in join_keys
    ]
    inputs = inputs_of(bronze_items=items, category_files=category_files)
    assert result(quality.category_name_conflicts, inputs) == [
        ("1", "Lieder", 1, 1, 100, 2, 1),
        ("1", "Songs", 1, 2, 200, 2, 2),
        ("2", "Songs", 1, 1, 100, 1, 2),
    ]


def test_views_change_breakdown(inputs_of):
    items = make_chart_items(
        (at(1), item("stays", "100"), item("goes", "30"), item(None, "1")),
        (
            at(2),
            item("stays", "110"),
            item("stays", "110"),
            item("comes", "7"),
            item(None, "3"),
        ),
    )
    assert result(dashboard.views_change_breakdown, inputs_of(bronze_items=items)) == [
        (day(2), "entered", 1, 7),
        (day(2), "growth", 1, 10),
        (day(2), "left", 1, -30),
        (day(2), "listings", 1, 110),
        (day(2), "unidentified", 0, 2),
    ]


def test_channel_leaderboard_in_range(inputs_of):
    items = make_chart_items(
        (at(1), item("too early", "900", channelTitle="A")),
        (at(2), item("a", "5", channelTitle="A"), item("b", "4", channelTitle="B")),
        (at(9), item("b", "4", channelTitle="B"), item("unnamed", categoryId="9")),
    )
    inputs = inputs_of(
        bronze_items=items, category_files=[category_file("PL", ("1", "Songs"))]
    )
    leaderboard = result(dashboard.channel_leaderboard_in_range, inputs)
    assert leaderboard == [(1, "B", 2, 8, 20), (2, "A", 1, 5, 10)]


def test_stream_current_videos(inputs_of):
    items = make_chart_items(
        (at(2), item("a", None, title="new"), item(None)), (at(1), item("a", "5"))
    )
    first_seen, last_seen = (at(day_no).replace(tzinfo=None) for day_no in (1, 2))
    current_videos = result(
        streaming.stream_current_videos, inputs_of(bronze_items=items)
    )
    assert current_videos == [("a", "new", "Studio", None, 10, first_seen, last_seen)]
