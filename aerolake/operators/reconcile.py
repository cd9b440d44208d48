"""Compare the position fact with the staging it was loaded from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.timefn import floor_hour
from aerolake.operators.dedupe import CLEAN_STAGING_SQL

COMPARED = ["callsign", "longitude", "latitude", "baro_altitude", "velocity", "true_track", "vertical_rate", "on_ground"]


def reconcile_detail(clean_staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Per UTC event hour, how many positions are staged, stored, ``missing``, ``unsourced`` and ``altered``.

    A position is an aircraft and an event time.  It is missing if only staging has it, unsourced if only the
    fact has it, and altered if both have it but no staged copy agrees with a stored one in all of ``COMPARED``.
    Copies are counted away before the shuffle, so a chatty aircraft is spread over its event times.
    """
    def seen(rows: DataFrame, staged: bool) -> DataFrame:
        return (rows.where(F.col("time_position").isNotNull())
                .select("icao24", "time_position", *COMPARED, F.lit(staged).alias("staged"), F.lit(not staged).alias("stored")))

    both = [F.max("staged").alias("staged"), F.max("stored").alias("stored")]
    copies = (seen(clean_staging, True).unionByName(seen(fact, False))
              .groupBy("icao24", "time_position", *COMPARED).agg(*both))
    positions = (copies.groupBy("icao24", "time_position")
                 .agg(*both, F.max(F.col("staged") & F.col("stored")).alias("agrees")))
    staged, stored = F.col("staged"), F.col("stored")
    return (positions.groupBy(floor_hour(F.timestamp_seconds("time_position")).alias("hour"))
            .agg(F.count_if(staged).alias("staged"), F.count_if(stored).alias("stored"),
                 F.count_if(staged & ~stored).alias("missing"), F.count_if(stored & ~staged).alias("unsourced"),
                 F.count_if(staged & stored & ~F.col("agrees")).alias("altered")))


_AGREES = " AND ".join(f"s.{c} IS NOT DISTINCT FROM f.{c}" for c in COMPARED)

# Reference SQL (DuckDB): the two tables' positions joined, then judged one by one.
RECONCILE_DETAIL_SQL = """
WITH s AS (SELECT * FROM (""" + CLEAN_STAGING_SQL + """) WHERE time_position IS NOT NULL),
f AS (SELECT * FROM position_facts WHERE time_position IS NOT NULL),
judged AS (
  SELECT coalesce(s.time_position, f.time_position) AS t, coalesce(s.icao24, f.icao24) AS aircraft,
         bool_or(s.icao24 IS NOT NULL) AS staged, bool_or(f.icao24 IS NOT NULL) AS stored,
         bool_or(s.icao24 IS NOT NULL AND f.icao24 IS NOT NULL AND """ + _AGREES + """) AS agrees
  FROM s FULL JOIN f ON s.icao24 = f.icao24 AND s.time_position = f.time_position GROUP BY ALL)
SELECT to_timestamp(t - t % 3600) AS hour, count(*) FILTER (staged) AS staged, count(*) FILTER (stored) AS stored,
       count(*) FILTER (NOT stored) AS missing, count(*) FILTER (NOT staged) AS unsourced,
       count(*) FILTER (staged AND stored AND NOT agrees) AS altered
FROM judged GROUP BY hour
"""
