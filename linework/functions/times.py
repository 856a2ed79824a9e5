"""UTC date helpers and strict timestamp parsing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_substr,
    substring_index,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from linework.functions.columns import ColumnOrName

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

# Reject year 0000, which is not a valid calendar year.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def period_number(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the timestamp's bucket index since the epoch, for a bucket width of ``seconds``."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp, formatted like ``2015-03``."""
    return substring_index(utc_date(timestamp).cast("string"), "-", 2)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def _extract_full_match(text: ColumnOrName, pattern: str) -> Column:
    return regexp_substr(text, lit(rf"\A{pattern}\z"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date formatted exactly like ``2015-03-09``. Return null if invalid."""
    return _extract_full_match(text, _DATE_PATTERN).try_cast("date")


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse a timestamp formatted exactly like ``2016-06-01T08:05:09Z``. Return null if invalid."""
    return _extract_full_match(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z").try_cast(
        "timestamp"
    )


def parse_plain_time(text: ColumnOrName) -> Column:
    """A real UTC time written exactly like ``2015-03-09 14:02:51``; null for any other text."""
    return concat(
        _extract_full_match(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"), lit("Z")
    ).try_cast("timestamp")
