"""Column functions for times of day, local timestamps and running days, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    floor,
    format_string,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract,
    rpad,
    sequence,
    substring,
    try_element_at,
    when,
)

HOUR_S = 3_600
DAY_S = 86_400

# Maps each running-days phrase to its ISO weekdays, 1 (Monday) to 7 (Sunday).
DAYS_BY_PHRASE = {
    "daily": range(1, 8),
    "monday to sunday": range(1, 8),
    "monday to saturday": range(1, 7),
    "monday to friday": range(1, 6),
    "weekdays": range(1, 6),
    "mon-fri": range(1, 6),
    "saturday and sunday": range(6, 8),
    "weekends": range(6, 8),
    "saturday": range(6, 7),
    "sunday": range(7, 8),
}

_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SERVICE_TIME_PATTERN = rf"\A{_HOUR_MINUTE_PATTERN}:[0-5][0-9]\z"
_STOP_TIME_PATTERN = rf"\A{_HOUR_MINUTE_PATTERN}(?::[0-5][0-9])?\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def is_service_time(col_name: str) -> Column:
    """Check whether a value is exactly HH:MM:SS between 00:00:00 and 23:59:59. Null input returns null."""
    return col(col_name).rlike(_SERVICE_TIME_PATTERN)


def parse_service_time(col_name: str) -> Column:
    """Parse HH:MM:SS into seconds since midnight, or null if invalid."""
    return when(is_service_time(col_name), _time_to_seconds(col_name))


def parse_stop_time(col_name: str) -> Column:
    """Parse a stop table time (HH:MM or HH:MM:SS) into seconds since midnight, or null if invalid."""
    return when(
        col(col_name).rlike(_STOP_TIME_PATTERN),
        _time_to_seconds(rpad(col_name, 8, ":00")),
    )


def _time_to_seconds(time: Column | str) -> Column:
    hours, minutes, seconds = (
        substring(time, start, 2).cast("long") for start in (1, 4, 7)
    )
    return hours * HOUR_S + minutes * 60 + seconds


def seconds_until(start: Column, end: Column) -> Column:
    """Return the seconds from one time of day to the next occurrence of another, wrapping around midnight."""
    return pmod(end - start, lit(DAY_S))


def format_time(seconds: Column) -> Column:
    """Format seconds as HH:MM:SS. Hours exceed 23 for times on a later day."""
    return format_string(
        "%02d:%02d:%02d",
        floor(seconds / HOUR_S),
        floor(seconds / 60) % 60,
        seconds % 60,
    )


def running_days(frequency: Column | str) -> Column:
    """Map a running-days phrase to an array of ISO weekdays, or null if it specifies no fixed days."""
    phrases = lit(list(DAYS_BY_PHRASE))
    days = array(
        *(sequence(lit(span[0]), lit(span[-1])) for span in DAYS_BY_PHRASE.values())
    )
    return try_element_at(map_from_arrays(phrases, days), lower(frequency))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal without a time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_local_time(text: Column | str) -> Column:
    """Parse an ISO timestamp such as 2024-01-31T23:59:59, or null if invalid."""
    return regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 0).try_cast("timestamp_ntz")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two local timestamps."""
    return (end - start).cast("long")
