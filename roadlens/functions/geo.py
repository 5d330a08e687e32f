"""Distances between points given in degrees, and the bounding-box test."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.config import EARTH_RADIUS_KM, BoundingBox


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def planar_distance(lat1, lon1, lat2, lon2) -> Column:
    """sqrt(dlat^2 + dlon^2) in raw degrees, with no earth model."""
    dlat = _c(lat1) - _c(lat2)
    dlon = _c(lon1) - _c(lon2)
    return F.sqrt(dlat * dlat + dlon * dlon)


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km on a sphere, inputs in degrees."""
    p1 = F.radians(_c(lat1))
    p2 = F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def haversine_km_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """The same distance in plain Python, for bounds and checks."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp = p2 - p1
    dl = math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2.0 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(max(a, 0.0), 1.0)))


def in_box(lat, lon, box: BoundingBox) -> Column:
    """True when the point lies in the box, edges included; NULL coordinates give NULL."""
    return _c(lat).between(box.lat_min, box.lat_max) & _c(lon).between(box.lon_min, box.lon_max)
