"""Tests for dashboard filters and the handling of missing or corrupt gold tables."""

from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from chartlake import schemas
from chartlake.dashboard import panels, queries
from chartlake.dashboard.view import Dashboard, read_gold
from chartlake.errors import InvalidDateError
from tests.building import day
from tests.comparing import collect_rows, select

DAILY = [
    (day(1), "Songs", 1, 1, 0, 1),
    (day(2), "D.I.Y.", 10, 1, 0, 1),
    (day(9), "Games", 1_200_000, None, 0, 2),
    (day(9), "games", None, None, 0, 1),
    (day(9), None, 5, 7, 0, 4),
]


@pytest.fixture
def daily(spark):
    return spark.createDataFrame(DAILY, schemas.DAILY_CATEGORY_PERFORMANCE)


def panel(view_df, name: str) -> list[tuple]:
    return collect_rows(view_df.filter(view_df.panel == name).drop("panel"))


def test_kpis_include_uncategorised_videos_only_for_empty_selection(daily):
    selections = {"default": None, "empty": [], "lower": ["games"], "unknown": ["Toys"]}
    assert collect_rows(panels.snapshot_kpis(daily, day(9), selections)) == [
        ("default", 1_200_000, 0, 3, "1,200,000", "0"),
        ("empty", 1_200_005, 7, 7, "1,200,005", "7"),
        ("lower", 0, 0, 1, "0", "0"),
        ("unknown", 0, 0, 0, "0", "0"),
    ]


def test_default_window_start_is_clamped_to_earliest_date(daily):
    bounds = panels.date_bounds(daily, days_back=20).first()
    assert (bounds.window_start, bounds.window_dates) == (day(1), 3)


def test_timeseries_pivot_supports_dotted_and_case_sensitive_names(daily):
    wide_df = panels.category_timeseries(daily, day(2), day(9), [])
    assert wide_df.columns == ["ingestion_date", "D.I.Y.", "Games", "games"]
    assert [tuple(row) for row in wide_df.collect()] == [
        (day(2), 10, 0, 0),
        (day(9), 0, 1_200_000, 0),
    ]


def test_most_liked_card_accepts_date_and_link_base(spark):
    rows = [
        (day(5), "abc", "Song", "Studio", None, 1, 12_345),
        (day(6), "z", "", "", None, 1, 1),
    ]
    most_liked_df = spark.createDataFrame(rows, schemas.DAILY_MOST_LIKED_VIDEO)
    assert collect_rows(
        panels.most_liked_card(most_liked_df, "2025-03-05", "https://tv.example/")
    ) == [
        ("March 05, 2025", "abc", "Song", "Studio", "12,345", "https://tv.example/abc")
    ]


def test_view_filters_by_date_range_and_categories(daily, lake):
    lake.daily_category_performance.replace_all(daily)
    view_df = Dashboard(lake, "2025-03-01", "2025-03-02", ["Songs", "D.I.Y."]).view()
    assert panel(view_df, "bar") == [(day(2), "D.I.Y.", 10)]
    assert panel(view_df, "line") == [
        (day(1), "D.I.Y.", 0),
        (day(1), "Songs", 1),
        (day(2), "D.I.Y.", 10),
        (day(2), "Songs", 0),
    ]


def test_missing_tables_are_logged_and_yield_zero_totals(lake, caplog):
    assert collect_rows(Dashboard(lake).view(), "panel", "amount") == [("kpi", 0)] * 3
    assert caplog.text.count("is missing") == 3


def test_corrupt_table_is_logged_and_affects_only_dependent_panels(
    spark, daily, lake, caplog
):
    channels_df = spark.createDataFrame(
        [("Studio", 1, 5, 0)], schemas.CHANNEL_PERFORMANCE
    )
    lake.channel_performance.replace_all(channels_df)
    lake.daily_category_performance.replace_all(daily)
    lake.daily_most_liked_video.replace_all(lake.daily_most_liked_video.empty())
    # Simulate corruption by truncating a file in a date partition that no panel displays.
    oldest_file = min(Path(lake.daily_category_performance.path).glob("*/part-*"))
    oldest_file.write_bytes(oldest_file.read_bytes()[:-20])
    dashboard = Dashboard(lake)
    assert collect_rows(dashboard.view().filter("amount > 0"), "panel", "amount") == [
        ("leaderboard", 5)
    ]
    assert dashboard.lost_panels() == {"kpi", "bar", "line", "card"}
    assert (
        list(dashboard.faults) == ["daily_category_performance"]
        and oldest_file.name in caplog.text
    )


def test_invalid_partition_date_is_null_and_not_treated_as_latest(daily, lake):
    table = lake.daily_category_performance
    table.replace_all(daily)
    Path(table.path, f"ingestion_date={day(9)}").rename(
        Path(table.path, "ingestion_date=9999")
    )
    dates_df = read_gold(table).select("ingestion_date").distinct()
    assert collect_rows(dates_df) == [(day(1),), (day(2),), (None,)]
    assert panel(Dashboard(lake).view(), "bar") == [(day(2), "D.I.Y.", 10)]


def test_rejects_start_date_after_end_date(lake):
    with pytest.raises(InvalidDateError, match="after its end"):
        Dashboard(lake, day(2), day(1))


def test_views_change_breakdown_sums_to_change_in_total_views(spark, awkward_dir):
    change_by_date = Counter()
    for row in queries.views_change_breakdown(spark, awkward_dir).collect():
        change_by_date[row.ingestion_date] += row.views_change
    sql = (
        "SELECT ingestion_date, sum(view_count) FROM entries GROUP BY ALL ORDER BY ALL"
    )
    row_pairs = pairwise(select(awkward_dir, sql))
    assert change_by_date == {
        date: total - previous for (_, previous), (date, total) in row_pairs
    }
