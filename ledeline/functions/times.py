"""Timestamp parsing, formatting and bucketing, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    try_element_at,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    upper,
    when,
)

from ledeline.functions.text import strip

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# RFC 822 time zone names. These are fixed offsets: EST is -05:00 regardless of daylight saving.
ZONE_OFFSETS = {
    "GMT": "+0000",
    "UT": "+0000",
    "UTC": "+0000",
    "Z": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}

_ISO_DATE = r"\A(?:\d{4}|[+-]\d{4,6})-\d\d-\d\d"
_ISO_MINUTE = _ISO_DATE + r"[T ]\d\d:\d\d"
_ISO_SECOND = _ISO_MINUTE + r":\d\d(?:\.\d+)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_RFC_822 = (
    r"\A(?:(?:MON|TUE|WED|THU|FRI|SAT|SUN) ?, ?)?"
    r"(\d\d? [A-Z]{3} \d\d(?:\d\d)? \d\d:\d\d(?::\d\d)? )(?:[A-Z]{1,3}|[+-]\d{4})\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp as elapsed time rather than calendar time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def floor_time(timestamp: Column | str, width: timedelta) -> Column:
    """Round a timestamp down to the start of its UTC-aligned window of size ``width``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(width))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    epoch_days = unix_seconds(floor_time(timestamp, DAY)) / DAY.total_seconds()
    return date_from_unix_date(epoch_days.cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null for invalid or unsupported input.

    A missing time zone defaults to UTC, and a date without a time defaults to midnight.
    """
    normalized = (
        when(text.rlike(rf"{_ISO_SECOND}{_ISO_ZONE}\z"), text)
        .when(text.rlike(rf"{_ISO_SECOND}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"{_ISO_DATE}\z"), concat(text, lit("T00:00:00Z")))
        .when(text.rlike(rf"{_ISO_MINUTE}\z"), concat(text, lit(":00Z")))
        .when(
            text.rlike(rf"{_ISO_MINUTE}{_ISO_ZONE}\z"),
            regexp_replace(text, _ISO_MINUTE, "$0:00"),
        )
    )
    return normalized.try_cast("timestamp")


def parse_rfc822(text: Column) -> Column:
    """Parse an RFC 822 timestamp with optional weekday and seconds, returning null on failure.

    Two-digit years map to 1950 through 2049, per RFC 2822.
    """
    normalized = regexp_replace(upper(text), r"\s\s+|[\t\r\n]", " ")
    local_time = regexp_extract(normalized, _RFC_822, 1)
    zone = substring_index(normalized, " ", -1)
    offsets = create_map(*[lit(part) for pair in ZONE_OFFSETS.items() for part in pair])
    with_century = regexp_replace(local_time, r"(?<=[A-Z] )(?=[5-9]\d )", "19")
    with_offset = concat(with_century, coalesce(try_element_at(offsets, zone), zone))
    return when(
        local_time != "",
        try_to_timestamp(with_offset, lit("d MMM [yyyy][yy] HH:mm[:ss] Z")),
    )


def parse_feed_time(text: Column | str) -> Column:
    """Parse an ISO 8601 or RFC 822 feed timestamp, truncated to seconds. Return null on failure."""
    trimmed = strip(text)
    return timestamp_seconds(
        unix_seconds(coalesce(parse_iso(trimmed), parse_rfc822(trimmed)))
    )


def format_iso8601(timestamp: Column | str) -> Column:
    """Format a timestamp like ``2025-03-05T07:08:09+00:00``, including microseconds if nonzero."""
    utc_ntz = timestamp_add(
        "SECOND",
        unix_seconds(timestamp),
        lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
    )
    micros = pmod(unix_micros(timestamp), lit(to_micros(SECOND)))
    micros_suffix = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    return concat(
        replace(utc_ntz.cast("string"), lit(" "), lit("T")),
        when(micros != 0, micros_suffix).otherwise(""),
        lit("+00:00"),
    )
