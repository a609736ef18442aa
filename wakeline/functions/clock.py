"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_from_unix_date,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

HOUR_S = 3600
DAY_S = 86400


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_S).cast("int"))


def day_start_s(day: Column | str) -> Column:
    """Return the start of a date (midnight UTC) in epoch seconds."""
    return unix_date(day).cast("long") * DAY_S


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)


def floor_time(timestamp: Column | str, period_s: int) -> Column:
    """Round a timestamp down to a multiple of ``period_s`` seconds since the epoch."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / period_s) * period_s)


def multiples_between(start_s: Column, end_s: Column, period_s: int) -> Column:
    """Return an array of the multiples of ``period_s`` in ``[start_s, end_s]``, or null if none."""
    first_multiple = ceil(start_s / period_s) * period_s
    return when(
        first_multiple <= end_s,
        sequence(first_multiple, end_s, lit(period_s).cast("long")),
    )
