"""Distinct counts and means behind the traffic and airline marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aircraft_per_airport_hour(pairs: DataFrame) -> DataFrame:
    """Distinct aircraft per airport and event hour; pairs without an hour are dropped.

    The distinct count is planned as a partial aggregate on (airport, hour,
    aircraft) before the shuffle, so repeated reports of one aircraft collapse
    on the map side.
    """
    return (pairs.where(F.col("hour").isNotNull())
            .groupBy("airport_iata", "airport_name", "hour")
            .agg(F.count_distinct("icao24").alias("unique_aircraft")))


def airline_aggregates(today: DataFrame) -> DataFrame:
    """Per airline code other than "": distinct aircraft, mean altitude and speed, distinct regions.

    Means skip nulls and are null when nothing is left.
    """
    return (today.where(F.col("airline_code") != F.lit(""))
            .groupBy("airline_code")
            .agg(F.count_distinct("icao24").alias("flight_count"),
                 F.avg("baro_altitude").alias("avg_altitude"),
                 F.avg("velocity").alias("avg_speed"),
                 F.count_distinct("region").alias("countries")))


def aircraft_per_region(latest: DataFrame) -> DataFrame:
    """Distinct aircraft per region of their latest position."""
    return latest.groupBy("region").agg(F.count_distinct("icao24").alias("aircraft_count"))
