"""Time arithmetic on epoch microseconds, so that no result depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# JSON writer options for ISO-8601 in UTC. Spark's default format truncates to milliseconds.
ISO_MICROS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(:\d\d([.,]\d+)?)?"
_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_FULL_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"T\d\d:\d\d:\d\d(\.\d+)?" + _ZONE_PATTERN + r"\z"
)

# Patterns that convert ISO-8601 basic format, such as 20250929T120000Z, to extended format.
_BASIC_DATE_PATTERN = r"\A(\d{4})(\d\d)(\d\d)"
_BASIC_TO_EXTENDED = {
    _BASIC_DATE_PATTERN + r"T(\d\d)(\d\d)(\d\d)": "$1-$2-$3T$4:$5:$6",
    _BASIC_DATE_PATTERN + r"T(\d\d)(\d\d)(?!:)": "$1-$2-$3T$4:$5",
    _BASIC_DATE_PATTERN + r"\z": "$1-$2-$3",
    _DATE_PATTERN + r"\z": "$0T00:00",
}

# Inclusive range of epoch seconds covering years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def event_micros() -> Column:
    """Return ``event_time`` in epoch microseconds."""
    return unix_micros("event_time")


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def time_bucket(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width_micros`` containing a timestamp."""
    return floor_div(unix_micros(timestamp), width_micros)


def time_bucket_start(timestamp: Column | str, width_micros: int) -> Column:
    """Return the start of the epoch-aligned bucket of size ``width_micros`` containing a timestamp."""
    return timestamp_micros(time_bucket(timestamp, width_micros) * width_micros)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket(timestamp, HOUR), lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return micros_between(start, end) / SECOND


def from_iso(text: Column) -> Column:
    """Parse basic or extended ISO-8601, defaulting to UTC. Return null for any other input.

    A plain cast would accept partial values such as ``2025`` and apply the session time zone.
    """
    extended = text
    for pattern, replacement in _BASIC_TO_EXTENDED.items():
        extended = regexp_replace(extended, pattern, replacement)
    validated = regexp_extract(
        extended, _DATE_PATTERN + _TIME_PATTERN + _ZONE_PATTERN + r"?\z", 0
    )
    with_zone = regexp_replace(validated, _DATE_PATTERN + _TIME_PATTERN + r"\z", "$0Z")
    with_seconds = regexp_replace(with_zone, r"\A(.{16})(?!:)", "$1:00")
    normalized = replace(with_seconds, lit(","), lit("."))
    return (
        when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp_ltz")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Out-of-range values become null instead of overflowing."""
    return timestamp_seconds(when(seconds.between(*_EPOCH_RANGE), seconds))
