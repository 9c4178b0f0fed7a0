"""Dashboard job that computes each panel's data from the stored gold tables."""

import logging
import re
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.dashboard import panels
from chartlake.errors import InvalidDateError
from chartlake.functions.dates import as_date, date_literal, days_before
from chartlake.functions.parsing import iso_date
from chartlake.sources.items import newest_date
from chartlake.storage.lake import Lake
from chartlake.storage.table import Table

logger = logging.getLogger(__name__)


class Dashboard:
    """Dashboard data for a lake, filtered by date range and category selection.

    ``end`` is the snapshot date for the KPIs, bar chart and card. It defaults to the latest date
    in gold, and ``start`` defaults to a week before ``end``.

    A gold table that is missing or has an unreadable file is treated as empty, so panels backed by
    other tables still load. ``faults`` maps each table that has failed to load to its error.
    """

    def __init__(
        self,
        lake: Lake,
        start: panels.Date = None,
        end: panels.Date = None,
        categories: panels.Selection = None,
        link_base: str = panels.WATCH_LINK_BASE,
    ):
        self._lake = lake
        self._categories = categories
        self._link_base = link_base
        self.faults: dict[str, str] = {}
        self._tables: dict[str, DataFrame] = {}
        self._daily = self._gold(lake.daily_category_performance)
        self.end = newest_date(self._daily) if end is None else as_date(end)
        default_start = days_before(self.end, panels.DEFAULT_DAYS_BACK)
        self.start = default_start if start is None else as_date(start)
        if self.end is not None and self.start > self.end:
            raise InvalidDateError(
                f"the range starts on {self.start}, after its end {self.end}"
            )

    def dates(self) -> DataFrame:
        """Return the selectable date bounds and the default range."""
        return panels.date_bounds(self._daily)

    def options(self) -> DataFrame:
        """Return the category filter options."""
        return panels.category_options(self._daily)

    def totals(self) -> DataFrame:
        """Return the KPIs for the snapshot date, with display labels."""
        selections = {"current": self._categories}
        return panels.snapshot_kpis(self._daily, self.end, selections).drop("selection")

    def bars(self) -> DataFrame:
        """Return the views per category on the snapshot date."""
        return panels.views_by_category(self._daily, self.end, self._categories)

    def card(self) -> DataFrame:
        """Return the snapshot date's most liked video, with display labels and a watch link."""
        most_liked = self._gold(self._lake.daily_most_liked_video)
        return panels.most_liked_card(most_liked, self.end, self._link_base)

    def lines(self) -> DataFrame:
        """Return the daily views over the date range, with one column per category."""
        return panels.category_timeseries(
            self._daily, self.start, self.end, self._categories
        )

    def leaderboard(self) -> DataFrame:
        """Return the top channels by all-time views, ignoring the filters."""
        return panels.channel_leaderboard(self._gold(self._lake.channel_performance))

    def range_leaderboard(self) -> DataFrame:
        """Return the top channels by views with the filters applied. Requires reading silver."""
        entries = self._lake.silver.read()
        return panels.leaderboard_in_range(
            entries, self.start, self.end, self._categories
        )

    def view(self) -> DataFrame:
        """Union the panels into one ``amount`` per ``panel``, ``ingestion_date`` and ``subject``."""
        snapshot_date = date_literal(self.end)
        kpis = self.totals().unpivot(
            [], list(panels.KPI_SOURCE_COLUMNS), "kpi", "total"
        )
        lines = panels.category_lines(
            self._daily, self.start, self.end, self._categories
        )
        card = panels.filter_by_date(
            self._gold(self._lake.daily_most_liked_video), self.end
        )
        top_channels = self.leaderboard()
        panel_dfs = [
            _to_panel_rows("kpi", kpis, snapshot_date, "kpi", "total"),
            _to_panel_rows(
                "bar",
                self.bars().fillna(0),
                snapshot_date,
                "category_name",
                "total_views",
            ),
            _to_panel_rows(
                "line", lines, F.col("ingestion_date"), "category_name", "total_views"
            ),
            _to_panel_rows("card", card, snapshot_date, "video_id", "like_count"),
            _to_panel_rows(
                "leaderboard",
                top_channels,
                date_literal(None),
                "channel_title",
                "total_views",
            ),
        ]
        return reduce(DataFrame.union, panel_dfs)

    def lost_panels(self) -> set[str]:
        """Return the names of the ``view`` panels left empty by a missing or unreadable table."""
        # Without an explicit end date, the card also depends on the category table for its date.
        date_dependent_panels = set() if self.end else {"card"}
        panels_by_table = {
            self._lake.daily_category_performance: {"kpi", "bar", "line"}
            | date_dependent_panels,
            self._lake.daily_most_liked_video: {"card"},
            self._lake.channel_performance: {"leaderboard"},
        }
        unavailable_panels: set[str] = set()
        for table, panel_names in panels_by_table.items():
            self._gold(table)
            unavailable_panels |= panel_names if table.name in self.faults else set()
        return unavailable_panels

    def _gold(self, table: Table) -> DataFrame:
        if table.name not in self._tables:
            if read_error := _get_read_error(table):
                logger.warning(
                    "gold table %s %s, so its panels are empty", table.path, read_error
                )
                self.faults[table.name] = read_error
            self._tables[table.name] = table.empty() if read_error else read_gold(table)
        return self._tables[table.name]


PANELS = {
    "all": Dashboard.view,
    "dates": Dashboard.dates,
    "options": Dashboard.options,
    "totals": Dashboard.totals,
    "bars": Dashboard.bars,
    "card": Dashboard.card,
    "lines": Dashboard.lines,
    "leaderboard": Dashboard.leaderboard,
    "range-leaderboard": Dashboard.range_leaderboard,
}


def read_gold(table: Table) -> DataFrame:
    """Read a gold table, converting malformed partition dates to null."""
    if table.partition_by is None:
        return table.read()
    df = table.with_text_column("ingestion_date").read()
    return df.withColumn("ingestion_date", iso_date(F.col("ingestion_date")))


def _get_read_error(table: Table) -> str | None:
    """Return the reason a table cannot be read, or ``None`` if it is readable.

    Runs a full table scan, since corruption can occur anywhere in the data.
    """
    if not table.exists():
        return "is missing"
    try:
        read_gold(table).write.format("noop").mode("overwrite").save()
    except (Py4JJavaError, PySparkException) as error:
        if not (error_match := re.search(r"\[FAILED_READ_FILE.*", str(error))):
            raise
        return f"is unreadable ({error_match.group()})"
    return None


def _to_panel_rows(
    panel_name: str, df: DataFrame, date: Column, subject_col: str, amount_col: str
) -> DataFrame:
    return df.select(
        F.lit(panel_name).alias("panel"),
        date.alias("ingestion_date"),
        F.col(subject_col).alias("subject"),
        F.col(amount_col).alias("amount"),
    )
