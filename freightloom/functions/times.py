"""Arithmetic on timezone-naive UTC timestamps.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the session time
zone and give wrong results around DST transitions. These functions avoid that by using intervals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, trunc, unix_micros

SECONDS_PER_HOUR = 3600

# Without this option, Spark truncates timestamps to milliseconds in JSON and CSV.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"[T ]\d\d(:\d\d(:\d\d(\.\d+)?)?)?"
_ZONE = r"(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return expr(f"INTERVAL {int(count)} HOURS")


def iso_timestamp(column: str) -> Column:
    """Parse a column of ISO-8601 dates (at midnight) or datetimes as UTC. Any other string yields null.

    A plain cast would accept strings such as ``2025`` or ``2025-7-1``, and would drop an explicit UTC offset
    instead of applying it.
    """
    quoted_col = f"`{column}`"
    offset_hhmm = f"int(rpad(translate(regexp_substr({quoted_col}, r'{_ZONE}'), 'Z:', '0'), 5, '0'))"
    return expr(rf"""CASE
        WHEN {quoted_col} RLIKE r'^{_DATE}({_TIME_OF_DAY})?\z' THEN try_cast({quoted_col} AS TIMESTAMP_NTZ)
        WHEN {quoted_col} RLIKE r'^{_DATE}{_TIME_OF_DAY}{_ZONE}'
            THEN try_cast(regexp_replace({quoted_col}, r'{_ZONE}', '') AS TIMESTAMP_NTZ)
                - make_dt_interval(0, int({offset_hhmm} / 100), {offset_hhmm} % 100)
        END""")


def as_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return _epoch() + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal, so that sums do not depend on row order."""
    return (end - start).cast("decimal(18,6)")


def to_hours(seconds: Column) -> Column:
    return seconds.cast("double") / SECONDS_PER_HOUR


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return to_hours(exact_seconds_between(start, end))


def tumbling_window_index(timestamp: Column, window_hours: int) -> Column:
    """Return the index of the epoch-aligned tumbling window of ``window_hours`` that contains ``timestamp``."""
    epoch_seconds = floor(exact_seconds_between(_epoch(), timestamp)).cast("long")
    return floor(epoch_seconds / (window_hours * SECONDS_PER_HOUR))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the calendar month as a date."""
    return trunc(timestamp.cast("date"), "month")
