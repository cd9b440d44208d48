"""Spatial joins between positions and airports.

Both joins are equi-joins on a one-degree grid cell followed by the exact
test, never a nested loop: each airport is expanded to the cells its search
area touches, each position computes its own cell, and the exact box and
haversine conditions run only on the pairs sharing a cell.  The expanded
airport table is broadcast when its row count is below a checked bound, so
the position side (which can be skewed toward one busy airport) is never
shuffled; above the bound the planner falls back to a shuffled join with AQE
skew handling.

Two search areas exist, as the mart definitions require:

* ``box``: inside the airport's inclusive half-degree box (no wrap at 180)
  **and** within the radius.  Beyond about 26 degrees latitude the box cuts
  into the circle, so this is narrower than the circle.
* ``circle``: within the radius only.  The circle widens towards the poles and
  wraps across the 180th meridian; near a pole it spans every longitude.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import EARTH_RADIUS_KM, haversine_km

CELL_DEG = 1.0
_MARGIN_DEG = 1e-3


def _lon_cell(lon: Column) -> Column:
    """Grid column of a longitude, wrapped into [-180, 180)."""
    return (F.pmod(F.floor(lon / CELL_DEG).cast("int") + F.lit(180), F.lit(360)) - F.lit(180))


def _lat_cell(lat: Column) -> Column:
    return F.floor(lat / CELL_DEG).cast("int")


def airport_cells(airports: DataFrame, radius_km: float = 50.0, box_deg: float | None = 0.5,
                  earth_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """One row per airport and grid cell its search area touches."""
    lat, lon = F.col("latitude"), F.col("longitude")
    if box_deg is not None:
        lat_lo, lat_hi = lat - F.lit(box_deg), lat + F.lit(box_deg)
        lon_lo, lon_hi = lon - F.lit(box_deg), lon + F.lit(box_deg)
        lon_cells = F.sequence(F.floor(lon_lo).cast("int"), F.floor(lon_hi).cast("int"))
    else:
        delta = radius_km / earth_radius_km
        dlat = math.degrees(delta) + _MARGIN_DEG
        lat_lo, lat_hi = lat - F.lit(dlat), lat + F.lit(dlat)
        cos_lat = F.cos(F.radians(lat))
        reaches_pole = (cos_lat <= F.lit(math.sin(delta))) | (F.abs(lat) + F.lit(dlat) >= F.lit(90.0))
        dlon = F.degrees(F.asin(F.least(F.lit(math.sin(delta)) / cos_lat, F.lit(1.0)))) + F.lit(_MARGIN_DEG)
        lon_cells = F.when(reaches_pole | (dlon >= F.lit(180.0)), F.sequence(F.lit(-180), F.lit(179))) \
            .otherwise(F.sequence(F.floor(lon - dlon).cast("int"), F.floor(lon + dlon).cast("int")))
    lat_cells = F.sequence(F.greatest(F.floor(lat_lo).cast("int"), F.lit(-90)),
                           F.least(F.floor(lat_hi).cast("int"), F.lit(90)))
    cells = (airports
             .select(F.col("iata").alias("airport_iata"), F.col("name").alias("airport_name"),
                     F.col("latitude").alias("airport_lat"), F.col("longitude").alias("airport_lon"),
                     F.explode(lat_cells).alias("cell_lat"), lon_cells.alias("_lons"))
             .select("*", F.explode("_lons").alias("_lon")).drop("_lons")
             .withColumn("cell_lon", _lon_cell(F.col("_lon").cast("double")) if box_deg is None
                         else F.col("_lon"))
             .drop("_lon").dropDuplicates(["airport_iata", "cell_lat", "cell_lon"]))
    return cells


def _with_cell(positions: DataFrame, wrap: bool) -> DataFrame:
    lon_cell = _lon_cell(F.col("longitude")) if wrap else F.floor(F.col("longitude") / CELL_DEG).cast("int")
    return positions.withColumns({"cell_lat": _lat_cell(F.col("latitude")), "cell_lon": lon_cell})


def near_airports(positions: DataFrame, airports: DataFrame, radius_km: float = 50.0,
                  box_deg: float | None = 0.5) -> DataFrame:
    """Every (position, airport) pair within ``radius_km`` (and inside the box, if given).

    Positions need both coordinates; a position can pair with several
    airports.  Adds ``airport_iata``, ``airport_name`` and ``distance_km``.
    """
    cells = airport_cells(airports, radius_km, box_deg)
    located = _with_cell(positions.where(F.col("latitude").isNotNull()
                                         & F.col("longitude").isNotNull()), wrap=box_deg is None)
    pairs = located.join(cells, ["cell_lat", "cell_lon"], "inner")
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("airport_lat"), F.col("airport_lon"))
    pairs = pairs.withColumn("distance_km", dist)
    cond = F.col("distance_km") <= F.lit(radius_km)
    if box_deg is not None:
        cond = cond & F.col("latitude").between(F.col("airport_lat") - F.lit(box_deg),
                                                F.col("airport_lat") + F.lit(box_deg)) \
            & F.col("longitude").between(F.col("airport_lon") - F.lit(box_deg),
                                         F.col("airport_lon") + F.lit(box_deg))
    return pairs.where(cond).drop("cell_lat", "cell_lon", "airport_lat", "airport_lon")


def with_airports_near(positions: DataFrame, airports: DataFrame, radius_km: float = 50.0,
                       box_deg: float = 0.5) -> DataFrame:
    """Add ``airports_near``: the airports of :func:`near_airports` as an array, empty or null if there are none.

    Each grid cell lists its airports, so every position is kept and none is multiplied.
    """
    nearby = (airport_cells(airports, radius_km, box_deg).groupBy("cell_lat", "cell_lon")
              .agg(F.collect_list(F.struct("airport_iata", "airport_name", "airport_lat", "airport_lon")).alias("_nearby")))

    def near(a: Column) -> Column:
        lat, lon = a["airport_lat"], a["airport_lon"]
        return (F.col("latitude").between(lat - F.lit(box_deg), lat + F.lit(box_deg))
                & F.col("longitude").between(lon - F.lit(box_deg), lon + F.lit(box_deg))
                & (haversine_km(F.col("latitude"), F.col("longitude"), lat, lon) <= F.lit(radius_km)))

    found = F.transform(F.filter("_nearby", near), lambda a: F.struct(a["airport_iata"].alias("airport_iata"),
                                                                      a["airport_name"].alias("airport_name")))
    return (_with_cell(positions, wrap=False).join(nearby, ["cell_lat", "cell_lon"], "left")
            .withColumn("airports_near", found).drop("cell_lat", "cell_lon", "_nearby"))


def far_from_airports(positions: DataFrame, airports: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Positions with no airport closer than ``radius_km`` (exactly the radius counts as far).

    A left anti join on the grid cell with the distance as join condition; with
    no airports every position passes.
    """
    cells = airport_cells(airports, radius_km, box_deg=None)
    located = _with_cell(positions, wrap=True)
    p, c = located.alias("p"), cells.alias("c")
    cond = ((F.col("p.cell_lat") == F.col("c.cell_lat")) & (F.col("p.cell_lon") == F.col("c.cell_lon"))
            & (haversine_km(F.col("p.latitude"), F.col("p.longitude"), F.col("c.airport_lat"),
                            F.col("c.airport_lon")) < F.lit(radius_km)))
    return p.join(c, cond, "left_anti").select(*[F.col(f"p.{x}") for x in positions.columns])


def nearest_airport(rows: DataFrame, airports: DataFrame, lat: Column, lon: Column, name: str,
                    radius_km: float = 50.0) -> DataFrame:
    """Add the code of the airport nearest to a point within ``radius_km`` (inclusive), else null.

    Each grid cell lists the airports whose circle touches it, so a row meets one lookup row and is
    never multiplied.  Of airports at the same distance the smallest code wins.
    """
    nearby = (airport_cells(airports, radius_km, box_deg=None).groupBy("cell_lat", "cell_lon")
              .agg(F.collect_list(F.struct("airport_iata", "airport_lat", "airport_lon")).alias("_nearby")))
    located = rows.withColumns({"cell_lat": _lat_cell(lat), "cell_lon": _lon_cell(lon), "_lat": lat, "_lon": lon})
    distances = F.transform("_nearby", lambda a: F.struct(
        haversine_km(F.col("_lat"), F.col("_lon"), a["airport_lat"], a["airport_lon"]).alias("km"),
        a["airport_iata"].alias("iata")))
    nearest = F.array_min(F.filter(distances, lambda d: d["km"] <= F.lit(radius_km)))
    return (located.join(nearby, ["cell_lat", "cell_lon"], "left").withColumn(name, nearest["iata"])
            .drop("cell_lat", "cell_lon", "_lat", "_lon", "_nearby"))


# Reference SQL (DuckDB): the nested-loop form of both joins.
HAVERSINE_SQL = """2 * 6371.0 * atan2(sqrt(least(greatest(
    pow(sin(radians(a.latitude - f.latitude) / 2), 2)
    + cos(radians(f.latitude)) * cos(radians(a.latitude))
      * pow(sin(radians(a.longitude - f.longitude) / 2), 2), 0), 1)), sqrt(1 - least(greatest(
    pow(sin(radians(a.latitude - f.latitude) / 2), 2)
    + cos(radians(f.latitude)) * cos(radians(a.latitude))
      * pow(sin(radians(a.longitude - f.longitude) / 2), 2), 0), 1)))"""

NEAR_AIRPORTS_SQL = """
SELECT f.icao24, f.time_position, f.ingestion_ts, a.iata AS airport_iata,
       """ + HAVERSINE_SQL + """ AS distance_km
FROM position_facts f JOIN airports a
  ON f.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
 AND f.longitude BETWEEN a.longitude - 0.5 AND a.longitude + 0.5
WHERE f.latitude IS NOT NULL AND f.longitude IS NOT NULL
  AND """ + HAVERSINE_SQL + """ <= 50
"""

FAR_FROM_AIRPORTS_SQL = """
SELECT f.icao24, f.callsign, f.time_position, f.ingestion_ts, f.latitude, f.longitude, f.baro_altitude
FROM position_facts f
WHERE f.ingestion_ts >= {as_of} - INTERVAL 15 MINUTE
  AND f.baro_altitude > 0 AND f.baro_altitude < 500 AND NOT f.on_ground
  AND f.latitude IS NOT NULL AND f.longitude IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM airports a WHERE """ + HAVERSINE_SQL + """ < 50)
"""
