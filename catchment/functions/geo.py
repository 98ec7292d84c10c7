"""Geodesy expressions on latitude and longitude in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for all distances.
EARTH_RADIUS_M = 6371008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres; null when any input is null."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    dist = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
    inputs_present = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    return F.when(inputs_present, dist)


def ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in metres on the sphere."""
    p, q = F.radians(lat), F.radians(lon)
    return (EARTH_RADIUS_M * F.cos(p) * F.cos(q),
            EARTH_RADIUS_M * F.cos(p) * F.sin(q),
            EARTH_RADIUS_M * F.sin(p))


def circle_area_km2(radius_m: float) -> float:
    """Planar area of a circle of the given radius, in square kilometres."""
    return math.pi * (radius_m / 1000.0) ** 2
