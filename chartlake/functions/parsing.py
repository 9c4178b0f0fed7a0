"""Parse a raw item's string fields into typed values. Malformed input yields null, not an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TZ_OFFSET_PATTERN = r"Z|[+-]\d{2}(?::?\d{2})?"
_STRICT_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?(?:{_TZ_OFFSET_PATTERN})\z"
)
_LENIENT_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}(?:\z|[T ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?))({_TZ_OFFSET_PATTERN})?\z"

# The lookaheads require at least one unit overall, and at least one after a T.
_DURATION_PATTERN = (
    r"\AP(?=.)(?:(\d{1,9})D)?(?:T(?=.)(?:(\d{1,9})H)?(?:(\d{1,9})M)?(?:(\d{1,9})S)?)?\z"
)
_SECONDS_PER_UNIT = (86_400, 3_600, 60, 1)


def counter(text: Column) -> Column:
    """Parse a 64-bit decimal integer, allowing surrounding ASCII whitespace."""
    parsed = text.try_cast("bigint")
    # The cast also trims control characters, so use the slower regex if a value doesn't round-trip.
    return F.when(
        (parsed.cast("string") == text) | text.rlike(_INTEGER_PATTERN), parsed
    )


def iso_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format. A plain cast would also accept ``9999``."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. A missing offset means UTC, not the session time zone."""
    local_ts, tz_offset = (
        F.regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    # Overlay the matched fields on the defaults. With no match, month 00 makes the cast yield null.
    normalized = F.concat(
        F.overlay(
            F.lit("0000-00-00T00:00:00"), F.replace(local_ts, F.lit(","), F.lit(".")), 1
        ),
        F.overlay(F.lit("Z"), tz_offset, 1),
    )
    return (
        F.when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )


def duration_seconds(text: Column) -> Column:
    """Parse an ISO 8601 duration of the form ``P[nD][T[nH][nM][nS]]`` into seconds."""
    seconds = sum(
        F.concat(F.lit("0"), F.regexp_extract(text, _DURATION_PATTERN, group)).cast(
            "bigint"
        )
        * unit_seconds
        for group, unit_seconds in enumerate(_SECONDS_PER_UNIT, start=1)
    )
    return F.when(text.rlike(_DURATION_PATTERN), seconds)
