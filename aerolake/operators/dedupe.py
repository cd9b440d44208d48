"""Keep one row per key: the ranking windows of the pipeline.

All of them are ``row_number() == 1`` over a key, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle: each map task already keeps
only its best row per key, so a key holding a large share of the rows (a
chatty transponder) does not reach one reducer whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.text import airline_code
from aerolake.schemas import CLEAN_STAGING_COLUMNS


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Per key, the first row in ``order``; keys with nulls group together."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def dedupe_observations(clean: DataFrame) -> DataFrame:
    """One staged row per (icao24, time_position): the most recently ingested copy.

    Ties go to the greatest ``last_contact``, then the smallest position and
    speed values (nulls last), then the remaining columns, so the choice is
    total and whole-row repeats collapse to one row.
    """
    order = [F.col("ingestion_ts").desc_nulls_last(), F.col("last_contact").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in
              ("longitude", "latitude", "baro_altitude", "velocity", "true_track", "callsign",
               "origin_country", "on_ground", "vertical_rate", "geo_altitude", "squawk", "spi",
               "position_source")]
    return keep_first(clean, ["icao24", "time_position"], order).select(*CLEAN_STAGING_COLUMNS)


def with_airline_code(df: DataFrame) -> DataFrame:
    return df.withColumn("airline_code", airline_code(F.col("callsign")))


def newest_reports(observations: DataFrame) -> DataFrame:
    """Per aircraft, its most recently ingested row."""
    order = [F.col("ingestion_ts").desc_nulls_last(), F.col("time_position").desc_nulls_last(),
             F.col("last_contact").desc_nulls_last()]
    return keep_first(observations, ["icao24"], order)


def latest_attributes(observations: DataFrame) -> DataFrame:
    """Per aircraft, callsign, origin country and airline code of its newest ingested row.

    Values are taken as they are, nulls included: an older non-null value never
    replaces a newer null.
    """
    src = observations if "airline_code" in observations.columns else with_airline_code(observations)
    return newest_reports(src).select("icao24", "callsign", "origin_country", "airline_code")


def latest_positions(recent: DataFrame) -> DataFrame:
    """Per aircraft, its row with the greatest event time (null last), then newest ingestion."""
    order = [F.col("time_position").desc_nulls_last(), F.col("ingestion_ts").desc_nulls_last()]
    return keep_first(recent, ["icao24"], order)


# Reference SQL (DuckDB): staging cleaned, then one row per (icao24, time_position).
CLEAN_STAGING_SQL = """
SELECT icao24, callsign, origin_country,
       CAST(CASE WHEN lower(CAST(time_position AS VARCHAR)) LIKE '%nan' THEN NULL ELSE time_position END AS BIGINT) AS time_position,
       last_contact,
       CASE WHEN lower(CAST(longitude AS VARCHAR)) LIKE '%nan' THEN NULL ELSE longitude END AS longitude,
       CASE WHEN lower(CAST(latitude AS VARCHAR)) LIKE '%nan' THEN NULL ELSE latitude END AS latitude,
       CASE WHEN lower(CAST(baro_altitude AS VARCHAR)) LIKE '%nan' THEN NULL ELSE baro_altitude END AS baro_altitude,
       on_ground,
       CASE WHEN lower(CAST(velocity AS VARCHAR)) LIKE '%nan' THEN NULL ELSE velocity END AS velocity,
       CASE WHEN lower(CAST(true_track AS VARCHAR)) LIKE '%nan' THEN NULL ELSE true_track END AS true_track,
       CASE WHEN lower(CAST(vertical_rate AS VARCHAR)) LIKE '%nan' THEN NULL ELSE vertical_rate END AS vertical_rate,
       CASE WHEN lower(CAST(geo_altitude AS VARCHAR)) LIKE '%nan' THEN NULL ELSE geo_altitude END AS geo_altitude,
       squawk, spi, position_source,
       TRY_CAST(ingestion_ts AS TIMESTAMPTZ) AS ingestion_ts,
       to_timestamp(CAST(CASE WHEN lower(CAST(time_position AS VARCHAR)) LIKE '%nan' THEN NULL ELSE time_position END AS BIGINT)) AS ts
FROM staged_states WHERE icao24 IS NOT NULL
"""

DEDUPE_OBSERVATIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY icao24, time_position
    ORDER BY ingestion_ts DESC NULLS LAST, last_contact DESC NULLS LAST,
             longitude ASC NULLS LAST, latitude ASC NULLS LAST, baro_altitude ASC NULLS LAST,
             velocity ASC NULLS LAST, true_track ASC NULLS LAST, callsign ASC NULLS LAST,
             origin_country ASC NULLS LAST, on_ground ASC NULLS LAST, vertical_rate ASC NULLS LAST,
             geo_altitude ASC NULLS LAST, squawk ASC NULLS LAST, spi ASC NULLS LAST,
             position_source ASC NULLS LAST) AS rn
  FROM (""" + CLEAN_STAGING_SQL + """)) WHERE rn = 1
"""

LATEST_POSITIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24
    ORDER BY time_position DESC NULLS LAST, ingestion_ts DESC NULLS LAST) AS rn
  FROM position_facts WHERE ingestion_ts >= {as_of} - INTERVAL 15 MINUTE) WHERE rn = 1
"""

AIRLINE_CODE_SQL = ("CASE WHEN regexp_matches(regexp_replace(callsign, "
                    "'^[\\s\\x{1c}-\\x{1f}\\x{85}\\p{Z}]+|[\\s\\x{1c}-\\x{1f}\\x{85}\\p{Z}]+$', '', 'g'), "
                    "'^\\p{L}{3}') THEN upper(substr(regexp_replace(callsign, "
                    "'^[\\s\\x{1c}-\\x{1f}\\x{85}\\p{Z}]+', '', 'g'), 1, 3)) ELSE '' END")

LATEST_ATTRIBUTES_SQL = """
SELECT icao24, callsign, origin_country, """ + AIRLINE_CODE_SQL + """ AS airline_code FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24
    ORDER BY ingestion_ts DESC NULLS LAST, time_position DESC NULLS LAST, last_contact DESC NULLS LAST) AS r2
  FROM (""" + DEDUPE_OBSERVATIONS_SQL + """)) WHERE r2 = 1
"""
