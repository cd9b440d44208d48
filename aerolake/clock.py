"""The run clock: one UTC instant per run, in place of repeated wall-clock reads.

Every job takes ``as_of`` explicitly.  The table-level entry points in
``aerolake.jobs`` take it from the session setting ``spark.aerolake.asOf`` (ISO-8601), from
:func:`pin`, or else from the refresh schedule: the next five-minute tick of the wall clock.  It is
never guessed from the data, so a late or early row moves no window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from aerolake.functions.timefn import UTC, as_utc

AS_OF_SETTING = "spark.aerolake.asOf"
SCHEDULE = dt.timedelta(minutes=5)
_pinned: dt.datetime | None = None


def next_tick(instant: dt.datetime, every: dt.timedelta = SCHEDULE) -> dt.datetime:
    """The first schedule tick strictly after ``instant`` (ticks are aligned to the epoch)."""
    instant = as_utc(instant)
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    step = every.total_seconds()
    elapsed = (instant - epoch).total_seconds()
    ticks = int(elapsed // step) + 1
    return epoch + dt.timedelta(seconds=ticks * step)


def pin(as_of) -> None:
    """Give every later run of this process that names no clock the instant ``as_of``."""
    global _pinned
    _pinned = as_utc(as_of)


def run_clock(spark: SparkSession, as_of=None) -> dt.datetime:
    """The run's instant: the argument, the session setting, the pinned one, or the next schedule tick."""
    configured = as_of or spark.conf.get(AS_OF_SETTING, None)
    if configured:
        return as_utc(configured)
    return _pinned or next_tick(dt.datetime.now(UTC))
