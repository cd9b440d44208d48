"""Flights from stored positions: one row per unbroken run of an aircraft's airborne reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.geo import haversine_km
from aerolake.operators.spatial import HAVERSINE_SQL, nearest_airport

DAY = 86400


def one_per_event_time(fact: DataFrame) -> DataFrame:
    """Located positions, one per aircraft and event time: the latest ingested.

    Ties go to the smallest longitude, then latitude, then to the airborne report.
    """
    located = fact.where(F.col("time_position").isNotNull() & F.col("longitude").isNotNull()
                         & F.col("latitude").isNotNull())
    first = F.min(F.struct((-F.unix_micros("ingestion_ts")).alias("newest"), "longitude", "latitude", "on_ground"))
    return (located.groupBy("icao24", "time_position").agg(first.alias("p"))
            .select("icao24", "time_position", "p.longitude", "p.latitude", "p.on_ground"))


def _daily_pieces(positions: DataFrame, max_gap_seconds: int) -> DataFrame:
    """The part of each flight that falls on one UTC day.

    The last reports of a day are also shown to the next one, as context only, so a piece knows
    whether it ``continues`` a flight of the day before.
    """
    t, day = F.col("time_position"), F.floor(F.col("time_position") / DAY)
    days = F.when(F.pmod(t, F.lit(DAY)) >= DAY - max_gap_seconds, F.array(day, day + 1)).otherwise(F.array(day))
    shown = positions.select("*", F.explode(days).alias("day"))
    order = Window.partitionBy("icao24", "day").orderBy("time_position")
    before = {c: F.lag(c).over(order) for c in ("time_position", "longitude", "latitude", "on_ground")}
    follows = F.coalesce(~F.col("on_ground") & ~before["on_ground"]
                         & (t - before["time_position"] <= max_gap_seconds), F.lit(False))
    step = haversine_km(before["latitude"], before["longitude"], F.col("latitude"), F.col("longitude"))
    steps = (shown.withColumns({"follows": follows, "km": F.when(follows, step).otherwise(0.0)})
             .withColumn("piece", F.count_if(~F.col("follows")).over(order)))
    place = F.struct("latitude", "longitude")
    return (steps.where(~F.col("on_ground") & (F.floor(t / DAY) == F.col("day")))
            .groupBy("icao24", "day", "piece")
            .agg(F.min_by("follows", "time_position").alias("continues"),
                 F.min("time_position").alias("departed"), F.max("time_position").alias("arrived"),
                 F.count("*").alias("positions"), F.sum("km").alias("distance_km"),
                 F.min_by(place, "time_position").alias("origin"),
                 F.max_by(place, "time_position").alias("destination")))


def flight_legs(fact: DataFrame, airports: DataFrame, max_gap_minutes: int = 30,
                radius_km: float = 50.0) -> DataFrame:
    """Per flight: when and near which airport it began and ended, its positions and its length.

    A flight is a longest run of successive airborne reports at most ``max_gap_minutes`` apart.
    Runs are found per aircraft and day, at most one report a second, and the pieces are joined
    over midnight; so an aircraft that sends a large share of all reports is spread over its days.
    """
    pieces = _daily_pieces(one_per_event_time(fact), max_gap_minutes * 60)
    order = Window.partitionBy("icao24").orderBy("departed")
    legs = (pieces.withColumn("flight", F.count_if(~F.col("continues")).over(order))
            .groupBy("icao24", "flight")
            .agg(F.min("departed").alias("departed"), F.max("arrived").alias("arrived"),
                 F.sum("positions").alias("positions"), F.sum("distance_km").alias("distance_km"),
                 F.min_by("origin", "departed").alias("origin"),
                 F.max_by("destination", "departed").alias("destination")))
    for end in ("origin", "destination"):
        legs = nearest_airport(legs, airports, F.col(f"{end}.latitude"), F.col(f"{end}.longitude"),
                               f"{end}_iata", radius_km)
    return legs.select("icao24", F.timestamp_seconds("departed").alias("departed_at"),
                       F.timestamp_seconds("arrived").alias("arrived_at"), "positions", "distance_km",
                       "origin_iata", "destination_iata")


def _nearest_sql(end: str) -> str:
    distance = HAVERSINE_SQL.replace("f.latitude", f"f.{end}_lat").replace("f.longitude", f"f.{end}_lon")
    return (f"(SELECT min_by(a.iata, (({distance}), a.iata)) FROM airports a WHERE {distance} <= 50)"
            f" AS {end}_iata")


# Reference SQL (DuckDB): runs over each aircraft's whole history, airports by nested loop.
FLIGHT_LEGS_SQL = """
WITH once AS (
  SELECT * FROM position_facts
  WHERE time_position IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY icao24, time_position
                             ORDER BY ingestion_ts DESC, longitude, latitude, on_ground) = 1),
pairs AS (
  SELECT icao24, time_position, latitude, longitude, on_ground,
         lag(latitude) OVER w AS from_lat, lag(longitude) OVER w AS from_lon,
         coalesce(NOT on_ground AND NOT lag(on_ground) OVER w
                  AND time_position - lag(time_position) OVER w <= 1800, false) AS follows
  FROM once WINDOW w AS (PARTITION BY icao24 ORDER BY time_position)),
steps AS (
  SELECT f.*, CASE WHEN follows THEN """ + HAVERSINE_SQL.replace("a.latitude", "f.from_lat").replace(
    "a.longitude", "f.from_lon") + """ ELSE 0 END AS km,
         count(*) FILTER (NOT follows) OVER (PARTITION BY icao24 ORDER BY time_position) AS flight
  FROM pairs f),
legs AS (
  SELECT icao24, flight, min(time_position) AS departed, max(time_position) AS arrived,
         count(*) AS positions, sum(km) AS distance_km,
         arg_min(latitude, time_position) AS origin_lat, arg_min(longitude, time_position) AS origin_lon,
         arg_max(latitude, time_position) AS destination_lat, arg_max(longitude, time_position) AS destination_lon
  FROM steps WHERE NOT on_ground GROUP BY icao24, flight)
SELECT icao24, to_timestamp(departed) AS departed_at, to_timestamp(arrived) AS arrived_at, positions,
       distance_km, """ + _nearest_sql("origin") + ", " + _nearest_sql("destination") + """
FROM legs f
"""
