"""UTC timestamp arithmetic in integer microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    reflect,
    regexp_replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_seconds,
    when,
)

from ingestlens.functions.columns import ColumnOrName, floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

MICROS_PER_SECOND = 1_000_000

# Components of an ISO 8601 timestamp.
_DATETIME_TO_MINUTE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, raising `ValueError` unless it is positive."""
    if duration < MICROSECOND:
        raise ValueError(f"a time span must be positive, not {duration}")
    return duration // MICROSECOND


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration_to_micros(duration)} microseconds"


def window_number(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window containing `timestamp`."""
    return floor_div(unix_micros(timestamp), duration_to_micros(duration))


def window_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing `timestamp`."""
    return timestamp_micros(
        window_number(timestamp, duration) * duration_to_micros(duration)
    )


def next_trigger(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the next trigger time: the first multiple of `interval` strictly after `timestamp`."""
    return timestamp_micros(
        (window_number(timestamp, interval) + 1) * duration_to_micros(interval)
    )


def wall_clock_timestamp() -> Column:
    """Return the wall-clock time per row. `current_timestamp` is constant within a query."""
    millis = reflect(lit("java.lang.System"), lit("currentTimeMillis"))
    return timestamp_millis(millis.cast("bigint"))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(window_number(timestamp, DAY).cast("int"))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to fractional epoch seconds. For differences, use `seconds_between`."""
    return unix_micros(timestamp) / MICROS_PER_SECOND


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in microseconds, or null if either is null."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in seconds. Dividing last preserves microsecond precision."""
    return micros_between(start, end) / MICROS_PER_SECOND


def wire_timestamp(timestamp: ColumnOrName) -> Column:
    """Format in UTC with six fractional digits and no zone, e.g. `2025-01-31 08:05:09.000120`."""
    fraction = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND)).cast("string")
    return concat(_format_whole_seconds(timestamp), lit("."), lpad(fraction, 6, "0"))


def utc_time(text: Column) -> Column:
    """Parse a timestamp string without a time zone as UTC; return null if it is invalid."""
    return concat(text, lit("Z")).try_cast("timestamp")


def iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC; return null for any other text."""
    # Validate and fill in seconds and zone first, because the cast accepts many non-ISO formats.
    normalized = (
        when(
            text.rlike(rf"\A{_DATETIME_TO_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(
            text.rlike(
                rf"\A{_DATETIME_TO_MINUTE_PATTERN}{_SECONDS_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"\A{_DATETIME_TO_MINUTE_PATTERN}\z"), concat(text, lit(":00Z"))
        )
        .when(
            text.rlike(rf"\A{_DATETIME_TO_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\z"),
            regexp_replace(text, _DATETIME_TO_MINUTE_PATTERN, "$0:00"),
        )
    )
    return normalized.try_cast("timestamp")


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Format the UTC time of day without fractional seconds, e.g. `08:05:09`."""
    return substring_index(_format_whole_seconds(timestamp), " ", -1)


def _format_whole_seconds(timestamp: ColumnOrName) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
