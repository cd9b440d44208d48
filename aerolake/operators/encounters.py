"""Aircraft that came too close to each other in the air."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import EARTH_RADIUS_KM, haversine_km
from aerolake.functions.timefn import floor_hour
from aerolake.operators.spatial import HAVERSINE_SQL

CUBE_KM, SLOT_SECONDS = 20.0, 20


def _axes() -> list[Column]:
    """The point below an aircraft in kilometres from the centre of the earth.

    Cubes of this space have no seam at 180 degrees and no narrow cells near the poles, and a
    straight line is never longer than the way over ground.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [a * F.lit(EARTH_RADIUS_KM) for a in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def close_encounters(fact: DataFrame, within_km: float = 9.26, within_m: float = 300.0,
                     within_seconds: int = 10) -> DataFrame:
    """Per pair of aircraft and UTC hour: when they first came too close in the air, and how close they came.

    Two airborne reports are an encounter if they are at most ``within_seconds`` apart in time, and less than
    ``within_km`` over ground and ``within_m`` in altitude.  Reports meet in cubes of space and slots of time: the
    later one in its own, the earlier one in all that its reach touches.  So each pair is judged once, and work grows
    with the traffic around an aircraft, not with all traffic.
    """
    needed = ["time_position", "longitude", "latitude", "baro_altitude"]
    reports = fact.where(~F.col("on_ground")).select("icao24", *needed).dropna(subset=needed).distinct()
    reach = F.lit(within_km + 0.01)  # more than rounding can take away

    def touched(low: Column, high: Column, size: float) -> Column:
        return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))

    t = F.col("time_position")
    later = reports.select("*", F.floor(t / SLOT_SECONDS).alias("slot"),
                           *[F.floor(a / CUBE_KM).alias(name) for a, name in zip(_axes(), "xyz")])
    earlier = reports.withColumn("slot", touched(t, t + within_seconds, SLOT_SECONDS))
    for axis, name in zip(_axes(), "xyz"):
        earlier = earlier.withColumn(name, touched(axis - reach, axis + reach, CUBE_KM))
    a, b = earlier.alias("a"), later.alias("b")
    wait = F.col("b.time_position") - F.col("a.time_position")
    km = haversine_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    near = ((F.col("a.icao24") != F.col("b.icao24")) & wait.between(0, within_seconds)
            & ((wait > 0) | (F.col("a.icao24") < F.col("b.icao24")))
            & (F.abs(F.col("a.baro_altitude") - F.col("b.baro_altitude")) < within_m))
    same_place = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("slot", "x", "y", "z")]
    at = F.timestamp_seconds("a.time_position")
    return (a.join(b, [*same_place, near, km < within_km])
            .groupBy(F.least("a.icao24", "b.icao24").alias("icao24_a"), F.greatest("a.icao24", "b.icao24").alias("icao24_b"),
                     floor_hour(at).alias("hour"))
            .agg(F.min(at).alias("first_at"), F.min(km).alias("closest_km")))


# Reference SQL (DuckDB): every report against all reports of the next ten seconds.
CLOSE_ENCOUNTERS_SQL = """
WITH p AS (SELECT DISTINCT icao24, time_position, longitude, latitude, baro_altitude FROM position_facts
           WHERE NOT on_ground AND time_position IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
             AND baro_altitude IS NOT NULL),
pairs AS (SELECT least(f.icao24, a.icao24) AS icao24_a, greatest(f.icao24, a.icao24) AS icao24_b, f.time_position AS t,
                 """ + HAVERSINE_SQL + """ AS km
          FROM p f JOIN p a ON a.time_position >= f.time_position AND a.time_position <= f.time_position + 10
                           AND a.icao24 <> f.icao24 AND abs(a.baro_altitude - f.baro_altitude) < 300)
SELECT icao24_a, icao24_b, to_timestamp(t - t % 3600) AS hour, to_timestamp(min(t)) AS first_at, min(km) AS closest_km
FROM pairs WHERE km < 9.26 GROUP BY ALL
"""
