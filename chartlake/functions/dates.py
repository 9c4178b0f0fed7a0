"""Date and timestamp arithmetic in UTC.

Spark's ``to_date`` and ``hour`` depend on the session time zone. These helpers use epoch seconds,
so a run that starts just before midnight lands in the same date partition on every cluster.
"""

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.errors import InvalidDateError

_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000


def as_date(value: dt.date | str) -> dt.date:
    """Parse and validate a job's date parameter before any data is read."""
    date_str = str(value)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date_str):
        raise InvalidDateError(f"{date_str!r} is not written as YYYY-MM-DD")
    try:
        return dt.date.fromisoformat(date_str)
    except ValueError as error:
        raise InvalidDateError(f"{date_str!r} is not a calendar date") from error


def days_before(date: dt.date | None, days: int) -> dt.date | None:
    """Subtract days from a date. Propagates ``None``, since an empty table has no latest date."""
    return None if date is None else date - dt.timedelta(days=days)


def dates_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    if start > end:
        raise InvalidDateError(f"the range starts on {start}, after its end {end}")
    return [
        start + dt.timedelta(days=offset) for offset in range((end - start).days + 1)
    ]


def date_literal(value: dt.date | str | None) -> Column:
    """Return a validated date literal that allows partition pruning. ``None`` matches no rows."""
    return F.lit(None if value is None else as_date(value).isoformat()).cast("date")


def date_array(dates: Iterable[dt.date]) -> Column:
    """Return the dates as an array literal."""
    return F.lit([date.isoformat() for date in dates]).cast("array<date>")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(_second_of_day(timestamp) / 3_600).cast("int")


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * _SECONDS_PER_DAY)


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add seconds to a timestamp. Unlike an interval, this ignores DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours elapsed between two timestamps, with sub-second precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _MICROS_PER_HOUR


def run_label(run_ts: Column) -> Column:
    """Format the UTC time of day as HHMMSS, to distinguish a chart's snapshots on the same date."""
    seconds = _second_of_day(run_ts)
    return F.format_string(
        "%02d%02d%02d",
        F.floor(seconds / 3_600),
        F.floor(seconds / 60) % 60,
        seconds % 60,
    )


def run_start(date: Column, label: Column) -> Column:
    """Combine a date and a UTC HHMMSS run label into a timestamp; null if the label is invalid."""
    time_suffix = F.regexp_replace(label, r"(\d\d)(\d\d)(\d\d)", "T$1:$2:$3Z")
    timestamp_str = F.when(
        label.rlike(r"\A\d{6}\z"), F.concat(date.cast("string"), time_suffix)
    )
    return timestamp_str.try_cast("timestamp")


def _second_of_day(timestamp: Column) -> Column:
    return F.pmod(F.unix_seconds(timestamp), F.lit(_SECONDS_PER_DAY))
