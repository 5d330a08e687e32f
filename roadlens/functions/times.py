"""Time helpers that do not depend on the session time zone.

Feed times are UTC instants. Days and hours are computed from epoch seconds so that a session
set to another zone still buckets by UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR = 3600
_DAY = 86400
# Without both a date and a time, parsing would fill in today or the first of January.
_DATE_AND_TIME = r"^\s*\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}"


def _full_time(text: Column | str) -> Column:
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(_DATE_AND_TIME), col)


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text with a zone or offset to a timestamp; NULL when unparseable."""
    return F.try_to_timestamp(_full_time(text))


def parse_wall_time_as_utc(text: Column | str) -> Column:
    """Zone-less wall-clock text (``2025-11-14T16:15``) read as a UTC time; NULL if invalid."""
    # Parsed as wall time of the session zone, then the same wall time is taken in UTC.
    return F.from_utc_timestamp(F.try_to_timestamp(_full_time(text)), F.current_timezone())


def hour_floor(ts: Column | str) -> Column:
    """Timestamp truncated to the UTC hour."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / _HOUR) * _HOUR)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / _DAY).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_seconds(col) / _HOUR), 24).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    micros = F.unix_micros(a) - F.unix_micros(b)
    return (micros / F.lit(1_000_000)).cast("bigint")
