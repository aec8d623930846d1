"""Local timestamp helpers. All timestamps are ``timestamp_ntz``, so results never depend on the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    datediff,
    hour,
    lit,
    timestamp_add,
    when,
)

TimestampLike = datetime | date | str

MICROSECONDS_PER_MINUTE = 60_000_000
MICROSECONDS_PER_DAY = 24 * 60 * MICROSECONDS_PER_MINUTE

# Matches YYYY-MM-DD or YYYY-MM-DD HH:MM:SS, with no leading or trailing characters.
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def to_datetime(value: TimestampLike) -> datetime:
    """Convert a date, datetime or ISO string to a naive datetime. Dates are interpreted as midnight."""
    parsed = datetime.fromisoformat(
        value if isinstance(value, str) else value.isoformat()
    )
    if parsed.tzinfo is not None:
        raise ValueError(f"expected a local time without a zone, got {value!r}")
    return parsed


def timestamp_lit(value: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal via a string, since Spark applies time zone conversion to Python datetimes."""
    return lit(to_datetime(value).isoformat()).cast("timestamp_ntz")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``: 1 from 23:59 to 00:01, negative if ``end`` is an earlier date."""
    return datediff(end, start).cast("bigint")


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in microseconds. ``timestamp_diff`` would apply the session time zone."""
    return call_function("div", end - start, lit(timedelta(microseconds=1)))


def next_microsecond(timestamp: Column) -> Column:
    """Add one microsecond, giving the next representable timestamp."""
    return timestamp_add("MICROSECOND", lit(1), timestamp)


def add_days(timestamp: Column, days: Column | int) -> Column:
    """Add whole days, preserving the time of day."""
    return timestamp_add("DAY", lit(days), timestamp)


def add_months(timestamp: Column, months: int) -> Column:
    """Add whole months, preserving the time of day and clamping to the last day of a shorter month."""
    return timestamp_add("MONTH", lit(months), timestamp)


def start_of_hour(timestamp: Column) -> Column:
    """Truncate to the hour. ``date_trunc`` would apply the session time zone."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a date or timestamp string, returning null unless it is valid and in one of the two accepted formats."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
