"""Time expressions that do not depend on the session time zone.

All floors and calendar parts are computed from epoch seconds, so an hour or a
day is always a UTC hour or day whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
# The open end of a current history version.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC)


def as_utc(value) -> dt.datetime:
    """Accept a datetime (naive means UTC) or ISO-8601 text; return an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def epoch_micros(value) -> int:
    value = as_utc(value)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(value) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def floor_seconds(ts: Column, unit_seconds: int) -> Column:
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(unit_seconds)))


def floor_hour(ts: Column) -> Column:
    return floor_seconds(ts, 3600)


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_parts(ts: Column) -> dict[str, Column]:
    """year, month, day and hour of an instant in UTC, as ints."""
    day = utc_date(ts)
    hour = (F.pmod(F.unix_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("int")
    return {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day), "hour": hour}


def yyyymm(value: Column, is_date: bool = False) -> Column:
    """Month key such as 202506 of a timestamp (UTC) or a date; partitions the monthly marts."""
    day = value if is_date else utc_date(value)
    return (F.year(day) * 100 + F.month(day)).cast("int")
