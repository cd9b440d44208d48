"""Row slices of the position fact that the marts start from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.timefn import as_utc, floor_hour, ts_lit


def recent_states(fact: DataFrame, as_of, minutes: int = 15) -> DataFrame:
    """Rows ingested at or after ``as_of - minutes``, with no upper bound.

    The filter is on ingestion time, so it reaches the Parquet scan as a
    pushed filter and prunes row groups by their ingestion-time statistics;
    event time plays no part (a late report ingested in the window is recent).
    """
    cutoff = as_utc(as_of) - dt.timedelta(minutes=minutes)
    return fact.where(F.col("ingestion_ts") >= ts_lit(cutoff))


def states_today(fact: DataFrame, as_of) -> DataFrame:
    """Rows whose event time is at or after the UTC midnight of ``as_of`` (no upper bound)."""
    midnight = as_utc(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    start = int((midnight - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds())
    return (fact.where(F.col("time_position") >= F.lit(start))
            .withColumn("ts", F.timestamp_seconds("time_position")))


def located_by_hour(fact: DataFrame) -> DataFrame:
    """Rows with both coordinates, tagged with the UTC hour of their event time (null when unknown)."""
    return (fact.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .withColumn("hour", floor_hour(F.timestamp_seconds("time_position"))))


def low_flying_states(recent: DataFrame, ceiling_m: float = 500.0) -> DataFrame:
    """Airborne rows strictly between 0 and ``ceiling_m`` metres with both coordinates."""
    return recent.where((F.col("baro_altitude") > F.lit(0.0))
                        & (F.col("baro_altitude") < F.lit(ceiling_m))
                        & ~F.col("on_ground")
                        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


# Reference SQL (DuckDB) for the slices; {as_of} is a TIMESTAMPTZ literal.
RECENT_STATES_SQL = """
SELECT * FROM position_facts WHERE ingestion_ts >= {as_of} - INTERVAL 15 MINUTE
"""

STATES_TODAY_SQL = """
SELECT *, to_timestamp(time_position) AS ts FROM position_facts
WHERE to_timestamp(time_position) >= date_trunc('day', {as_of})
"""

LOCATED_BY_HOUR_SQL = """
SELECT icao24, time_position, latitude, longitude,
       to_timestamp(time_position - time_position % 3600) AS hour
FROM position_facts WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

LOW_FLYING_STATES_SQL = """
SELECT * FROM position_facts
WHERE ingestion_ts >= {as_of} - INTERVAL 15 MINUTE
  AND baro_altitude > 0 AND baro_altitude < 500 AND NOT on_ground
  AND latitude IS NOT NULL AND longitude IS NOT NULL
"""
