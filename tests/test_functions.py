"""Tests for column expressions, compared with plain Python equivalents."""

import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from classreel.functions import dates, rounding, text


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def half_up(value):
    return float(Decimal(value).quantize(Decimal("0.1"), ROUND_HALF_UP))


def test_rounding_uses_exact_binary_value(spark):
    assert evaluate(
        spark, rounding.round_half_even, [7.25, 7.35, 7.45, None], "double"
    ) == [7.2, 7.3, 7.5, None]
    assert evaluate(
        spark, rounding.round_half_up, [7.25, 7.35, 7.45, None], "double"
    ) == [7.3, 7.3, 7.5, None]


def test_rounding_matches_python_for_running_means_and_near_ties(spark):
    means = {
        (tenths / 10 * n + vote) / (n + 1)
        for tenths in range(101)
        for n in range(40)
        for vote in range(1, 11)
    }
    ties = [twentieths / 20 for twentieths in range(1, 220, 2)]
    values = [
        *means,
        *ties,
        *(math.nextafter(tie, towards) for tie in ties for towards in (0, 99)),
    ]
    assert evaluate(spark, rounding.round_half_even, values, "double") == [
        round(value, 1) for value in values
    ]
    assert evaluate(spark, rounding.round_half_up, values, "double") == [
        half_up(value) for value in values
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(" \t\r\n\f\xa0ab"), min_size=30))
def test_whitespace_normalization_preserves_words(spark, texts):
    separators = str.maketrans("\t\r\n", "   ")
    expected = [
        " ".join(filter(None, value.translate(separators).split(" ")))
        for value in texts
    ]
    assert evaluate(spark, text.tidy_whitespace, texts) == expected


def test_strip_blanks_removes_only_leading_and_trailing_whitespace(spark):
    padded = "\N{ZERO WIDTH NO-BREAK SPACE}\xa0 a \t b\N{EM SPACE}\n"
    assert evaluate(spark, text.strip_blanks, [padded, " \n", None]) == [
        "a \t b",
        "",
        None,
    ]


def test_duration_seconds_accepts_only_up_to_nine_digits(spark):
    durations = ["0090", "999999999", "1000000000", "840.0", "-1", "60\n", " 60", ""]
    assert (
        evaluate(spark, text.duration_seconds, durations)
        == [90, 999_999_999] + [None] * 6
    )


def test_calendar_date_accepts_only_valid_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2026-02-29",
        "2026-1-6",
        "2026-01-06 ",
        "2026-01-06T10",
        "0000-01-01",
        None,
    ]
    assert (
        evaluate(spark, dates.calendar_date, date_strings)
        == [date(2024, 2, 29)] + [None] * 6
    )


def test_timestamps_are_converted_to_utc_dates(spark):
    timestamps = [
        datetime(2026, 3, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    assert evaluate(spark, dates.utc_date, timestamps, "timestamp") == [
        timestamp.date() for timestamp in timestamps
    ]
