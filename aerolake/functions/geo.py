"""Geographic expressions: great-circle distance and region boxes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Region boxes, inclusive at both ends and tried in this order; the first box
# containing a point names its region.  (name, lat_min, lat_max, lon_min, lon_max)
REGION_BOXES = [
    ("Europe", 35.0, 72.0, -25.0, 45.0),
    ("Asia", -10.0, 55.0, 45.0, 180.0),
    ("NorthAmerica", 15.0, 72.0, -170.0, -50.0),
    ("SouthAmerica", -56.0, 15.0, -82.0, -34.0),
    ("Africa", -35.0, 37.0, -18.0, 52.0),
    ("Oceania", -50.0, 0.0, 110.0, 180.0),
]
OTHER_REGION = "Other"


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km, haversine in the atan2 form.

    The inner term is clamped to [0, 1] so rounding can never produce NaN.
    Longitude differences wrap naturally because sin^2 is periodic.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def region_of(lat: Column, lon: Column, boxes=REGION_BOXES) -> Column:
    """Name of the first box containing the point; ``Other`` when none does or a coordinate is null."""
    expr = None
    for name, lat_lo, lat_hi, lon_lo, lon_hi in boxes:
        cond = lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_REGION))
