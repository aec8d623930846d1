"""Tests for the timestamp and string column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from lendlake.functions import clock
from lendlake.functions.clock import timestamp_lit
from lendlake.functions.text import normalize_text_or_null, text_matches
from tests.support.tables import at

# This time falls in the daylight saving gap of the session time zone (New York).
DST_GAP_TIME = "2025-03-09 02:30"


@pytest.fixture
def value_of(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2025-04-01 23:59", "2025-04-02 00:01", 1),
        ("2025-04-01 00:01", "2025-04-01 23:59", 0),
        ("2025-04-02 00:01", "2025-04-01 23:59", -1),
        ("2024-02-28 12:00", "2024-03-01 11:00", 2),
    ],
)
def test_calendar_days_between_counts_date_boundaries(value_of, start, end, days):
    assert (
        value_of(clock.calendar_days_between(timestamp_lit(start), timestamp_lit(end)))
        == days
    )


def test_add_days_and_add_months_preserve_time_of_day(value_of):
    assert value_of(clock.add_days(timestamp_lit("2025-02-23 02:30"), 14)) == at(
        DST_GAP_TIME
    )
    assert value_of(clock.add_months(timestamp_lit("2025-08-31 09:15"), -6)) == at(
        "2025-02-28 09:15"
    )


def test_timestamp_arithmetic_ignores_dst(value_of):
    assert value_of(clock.start_of_hour(timestamp_lit(DST_GAP_TIME))) == at(
        "2025-03-09 02:00"
    )
    assert (
        value_of(
            clock.microseconds_between(
                timestamp_lit(DST_GAP_TIME), timestamp_lit("2025-03-09 03:30:00.000001")
            )
        )
        == 3_600_000_001
    )


def test_to_datetime_accepts_only_timezone_naive_values():
    assert (
        clock.to_datetime(date(2025, 4, 15))
        == clock.to_datetime("2025-04-15")
        == datetime(2025, 4, 15)
    )
    with pytest.raises(ValueError, match="without a zone"):
        clock.to_datetime(datetime(2025, 4, 15, tzinfo=UTC))


@pytest.mark.parametrize(
    "text", ["2024-02-29", "2025-04-10 23:59:59", f"{DST_GAP_TIME}:00"]
)
def test_parse_timestamp_accepts_supported_formats(value_of, text):
    assert value_of(clock.parse_timestamp(lit(text))) == at(text)


# These return slip dates are intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        "2025-02-29",
        "2025-4-10",
        "2025-04-10 24:00:00",
        "2025-04-10 10:00",
        "2025-04-10T10:00:00",
        "2025-04-10\n",
        None,
    ],
)
def test_parse_timestamp_returns_null_for_invalid_input(value_of, text):
    assert value_of(clock.parse_timestamp(lit(text))) is None


@pytest.mark.parametrize(
    ("text", "matches"),
    [
        ("CAFÉ  ", True),
        (" café", False),
        ("café\t", False),
        ("cafe", False),
        ("cafe\u0301", False),
    ],
)
def test_text_matches_ignores_only_case_and_trailing_spaces(value_of, text, matches):
    assert value_of(text_matches(lit(text), "Café ")) is matches


def test_blank_text_normalizes_to_null(value_of):
    assert value_of(normalize_text_or_null(lit("  "))) is None
