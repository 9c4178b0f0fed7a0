"""Tests for column expressions against hand-computed expected values."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartlake.errors import InvalidDateError
from chartlake.functions import dates, parsing, text
from chartlake.functions.aggregates import checked_sum
from tests.building import at, day
from tests.comparing import collect_rows


def apply_to_texts(spark, column_fn, values) -> dict:
    df = spark.createDataFrame([(value,) for value in values], "text string")
    return dict(collect_rows(df.select("text", column_fn(F.col("text")))))


def test_counter_parses_only_trimmed_64_bit_decimal_integers(spark):
    valid = {"0": 0, " 12 ": 12, "\t\x0b007\f\r\n": 7, str(2**63 - 1): 2**63 - 1}
    invalid = [
        None,
        "",
        " ",
        "n/a",
        "1,204",
        "12.4K",
        "1.0",
        "1e3",
        "1 2",
        "\x011",
        "١٢",
    ]
    invalid += [str(2**63), "1\x7f"]
    expected = valid | dict.fromkeys(invalid)
    assert apply_to_texts(spark, parsing.counter, expected) == expected


def test_iso_date_parses_only_complete_valid_dates(spark):
    invalid = [
        "9999",
        "20250420",
        "2025-3-1",
        "2025-04-31",
        "2025-13-01",
        "0000-01-01",
        "tmp",
    ]
    expected = {"2025-03-01": day(1), "2025-03-01\n": None} | dict.fromkeys(invalid)
    assert apply_to_texts(spark, parsing.iso_date, expected) == expected


def test_iso_instant_defaults_to_utc_without_offset(spark, settings):
    expected_ts = dt.datetime(2025, 3, 1, 10)
    utc_inputs = ["2025-03-01T10:00:00Z", "2025-03-01T10:00:00", "2025-03-01T10:00Z"]
    utc_inputs += ["2025-03-01 10:00"]
    offset_inputs = [
        "2025-03-01T12:00:00+02:00",
        "2025-03-01T04:30:00-0530",
        "2025-03-01T11:00+01",
    ]
    invalid = [
        None,
        "",
        "now",
        "2025",
        "31/01/2025 18:00",
        "2025-02-30T10:00:00Z",
        "10:00:00",
    ]
    invalid += [
        "2025-03-01Z",
        "2025-03-01T10",
        "2025-03-01T10:00:00Z\n",
        "2025-03-01T25:00",
    ]
    expected = {
        **dict.fromkeys(utc_inputs + offset_inputs, expected_ts),
        **dict.fromkeys(invalid),
        "2025-03-01T10:00:00.25Z": expected_ts.replace(microsecond=250_000),
        "2025-03-01T10:00:00,5": expected_ts.replace(microsecond=500_000),
        "2025-03-01": expected_ts.replace(hour=0),
    }
    with settings({"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert apply_to_texts(spark, parsing.iso_instant, expected) == expected


def test_duration_seconds_parses_iso_8601_durations(spark):
    valid = {"P0D": 0, "PT45S": 45, "PT1H1S": 3601, "P1DT2H3M4S": 93_784}
    invalid = [
        None,
        "",
        "P",
        "PT",
        "P1DT",
        "PT1S1M",
        "pt1s",
        "PT1S ",
        "P1W",
        "PT1234567890S",
    ]
    expected = valid | {"P999999999D": 999_999_999 * 86_400} | dict.fromkeys(invalid)
    assert apply_to_texts(spark, parsing.duration_seconds, expected) == expected


def test_run_just_before_midnight_keeps_utc_date_and_label(spark, settings):
    run_ts = F.lit(at(2, 24) - dt.timedelta(microseconds=1))
    date = dates.utc_date(run_ts)
    label = dates.run_label(run_ts)
    with settings({"spark.sql.session.timeZone": "Europe/Warsaw"}):
        start = dates.run_start(date, label)
        result_df = spark.range(1).select(date, label, start, dates.week_start(date))
        monday = dt.date(2025, 2, 24)
        assert collect_rows(result_df) == [
            (day(2), "235959", dt.datetime(2025, 3, 2, 23, 59, 59), monday)
        ]


@pytest.mark.parametrize(
    "value", ["", "20250301", "2025-3-1", "2025-02-30", "2025-W09-6", at(1)]
)
def test_as_date_rejects_malformed_values(value):
    with pytest.raises(InvalidDateError):
        dates.as_date(value)


def test_normalize_tags_lowercases_deduplicates_and_trims_only_spaces(spark):
    tags = F.lit([" Pop ", "POP", None, "", " ", "\tpop", "ŻÓŁW"])
    assert spark.range(1).select(text.normalize_tags(tags)).first()[0] == [
        "pop",
        "\tpop",
        "żółw",
    ]


def test_words_tokenizes_unicode_text(spark):
    tokens = text.words(
        F.lit("Żółw, 2 🎧"), F.lit(None).cast("string"), F.lit("ミヨソミ\nГид")
    )
    assert spark.range(1).select(tokens).first()[0] == ["żółw", "2", "ミヨソミ", "гид"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_sum_raises_on_overflow(spark, settings, ansi):
    with settings({"spark.sql.ansi.enabled": ansi}):
        views_df = spark.range(3).select(F.lit(2**62).alias("views"))
        with pytest.raises(PySparkException, match="the sum of views overflows"):
            views_df.agg(checked_sum("views")).collect()
