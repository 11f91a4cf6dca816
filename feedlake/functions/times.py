"""UTC date and time arithmetic on timestamps.

Everything is derived from seconds since the epoch, so the session's time zone has no effect.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(period_number(timestamp, HOUR) * HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), 24).cast("int")


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday in UTC."""
    return weekday(utc_date(timestamp)) >= 5


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or an offset. Return null for invalid input."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
