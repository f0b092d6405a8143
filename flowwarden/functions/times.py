"""Parse and format timestamps in UTC, regardless of the session time zone."""

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract,
    split,
    timestamp_micros,
    try_make_timestamp,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = _SECONDS_PER_DAY * MICROS_PER_SECOND

# Sentinel in epoch microseconds: later than any real timestamp, with headroom for addition without overflow.
FAR_FUTURE = 1 << 62

_YEAR = r"(?!0000)[0-9]{4}"
_HOUR = r"(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5][0-9]"
_ISO_TIME = (
    rf"\A({_YEAR}-[0-9]{{2}}-[0-9]{{2}}[T ]{_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}(?:\.[0-9]{{1,6}})?)"
    rf"(?:Z|([+-]{_HOUR}:{_MINUTE_OR_SECOND}))?\z"
)
_SLASH_TIME = rf"\A[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR} (?:{_HOUR}|[0-9]):{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND})?\z"


def seconds_to_micros(seconds: float) -> int:
    """Convert seconds to microseconds, rounded to the nearest integer."""
    return round(seconds * MICROS_PER_SECOND)


def timestamp_literal(text: str) -> Column:
    """Build a timestamp literal from an ISO 8601 string, defaulting to UTC."""
    parsed = datetime.fromisoformat(text)
    since_epoch = parsed.replace(
        tzinfo=parsed.tzinfo or timezone.utc
    ) - datetime.fromtimestamp(0, timezone.utc)
    return timestamp_micros(lit(since_epoch // timedelta(microseconds=1)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def iso_time(text: Column) -> Column:
    """Parse `YYYY-MM-DD[T ]HH:MM:SS[.ffffff][Z|+HH:MM|-HH:MM]`, defaulting to UTC. Returns null if invalid."""
    wall_clock = concat(regexp_extract(text, _ISO_TIME, 1), lit("Z")).try_cast(
        "timestamp"
    )
    zone = regexp_extract(text, _ISO_TIME, 2)
    offset = (
        when(zone != "", zone).otherwise("00:00").try_cast("interval hour to minute")
    )
    return when(text.rlike(_ISO_TIME), wall_clock - offset)


def parse_slash_timestamp(text: Column) -> Column:
    """Parse `M/D/YYYY H:MM[:SS]` as UTC, day first if the first number exceeds 12. Returns null if invalid."""
    parts = split(concat(text, lit(":0")), "[/ :]").try_cast("array<int>")
    first, second, year, hour, minute, seconds = (parts[index] for index in range(6))
    month = when(first > 12, second).otherwise(first)
    day = when(first > 12, first).otherwise(second)
    return when(
        text.rlike(_SLASH_TIME),
        try_make_timestamp(year, month, day, hour, minute, seconds, lit("UTC")),
    )


def parse_timestamp_with_pattern(text: Column, pattern: str) -> Column:
    """Parse a timestamp with a Spark datetime pattern, as UTC if the pattern has no zone. Returns null if invalid."""
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        text = concat(text, lit(" Z"))
        pattern = f"{pattern} X"
    ts = try_to_timestamp(text, lit(pattern))
    return when(
        ts.between(
            timestamp_literal(datetime.min.isoformat()),
            timestamp_literal(datetime.max.isoformat()),
        ),
        ts,
    )


def format_iso_timestamp(ts: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`, omitting fractional seconds if they are zero."""
    day_seconds = pmod(unix_seconds(ts), lit(_SECONDS_PER_DAY))
    micros = pmod(unix_micros(ts), lit(MICROS_PER_SECOND))
    return concat(
        utc_date(ts).cast("string"),
        format_string(
            "T%02d:%02d:%02d",
            floor(day_seconds / 3600),
            floor(day_seconds / 60) % 60,
            day_seconds % 60,
        ),
        when(micros != 0, format_string(".%06d", micros)).otherwise(""),
        lit("+00:00"),
    )
