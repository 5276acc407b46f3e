"""Planar and spherical geometry as column expressions.

Points are (longitude, latitude) in degrees. Polygons are rings of
``STRUCT<lon, lat>`` closed from the last vertex to the first; they are
planar in degrees, include their edges and use the even-odd rule.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from geopulse.config import EARTH_RADIUS_KM


def box_centre(coordinates: Column) -> tuple[Column, Column]:
    """(longitude, latitude) of a place box by the corner rule.

    For the first ring ``r``: longitude is the mean of ``r[0]`` and ``r[2]``
    and latitude the mean of ``r[0]`` and ``r[1]``. This is the centre when
    corners 0 and 1 share a longitude (SW, NW, NE, SE order).
    """
    ring = F.get(coordinates, 0)

    def coord(i: int, axis: int) -> Column:
        return F.get(F.get(ring, i), axis)

    lon = (coord(0, 0) + coord(2, 0)) / 2
    lat = (coord(0, 1) + coord(1, 1)) / 2
    return lon, lat


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def cap_box(lat: float, lon: float, radius_km: float) -> tuple[tuple[float, float], list[tuple[float, float]] | None]:
    """A latitude range and longitude ranges that contain every point within
    ``radius_km`` of (lat, lon) on the sphere.

    Returns ``((lat_lo, lat_hi), lon_ranges)``; ``lon_ranges`` is None when
    the circle reaches a pole (every longitude is possible) and holds two
    ranges when it crosses the antimeridian. Bounds carry a small margin, so
    the box is a safe prefilter for the exact distance test.
    """
    r = radius_km / EARTH_RADIUS_KM
    pad = 1e-9
    lat_lo = lat - math.degrees(r) - pad
    lat_hi = lat + math.degrees(r) + pad
    cos_lat = math.cos(math.radians(lat))
    if lat_lo <= -90 or lat_hi >= 90 or r >= math.pi / 2 or math.sin(r) >= cos_lat:
        return (max(lat_lo, -90.0), min(lat_hi, 90.0)), None
    dlon = math.degrees(math.asin(math.sin(r) / cos_lat)) * (1 + 1e-9) + pad
    lo, hi = lon - dlon, lon + dlon
    if lo < -180:
        return (lat_lo, lat_hi), [(lo + 360, 180.0), (-180.0, hi)]
    if hi > 180:
        return (lat_lo, lat_hi), [(lo, 180.0), (-180.0, hi - 360)]
    return (lat_lo, lat_hi), [(lo, hi)]


def point_in_ring(x: Column, y: Column, ring: Column) -> Column:
    """True when (x, y) lies on an edge or vertex of ``ring`` or inside it.

    ``ring`` is an array of ``STRUCT<lon, lat>``. Each vertex ``i`` forms an
    edge with vertex ``(i + 1) % n``; a repeated closing vertex only adds an
    edge of length zero, which neither crosses nor changes the edge test.
    """
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 1)

    def ends(i: Column) -> tuple[Column, Column, Column, Column]:
        a = F.get(ring, i)
        b = F.get(ring, F.pmod(i + 1, n))
        return a["lon"], a["lat"], b["lon"], b["lat"]

    def on_edge(i: Column) -> Column:
        xi, yi, xj, yj = ends(i)
        cross = (xj - xi) * (y - yi) - (yj - yi) * (x - xi)
        return (
            (cross == 0)
            & (x >= F.least(xi, xj))
            & (x <= F.greatest(xi, xj))
            & (y >= F.least(yi, yj))
            & (y <= F.greatest(yi, yj))
        )

    def crosses(i: Column) -> Column:
        xi, yi, xj, yj = ends(i)
        straddles = (yi > y) != (yj > y)
        return straddles & (x < (xj - xi) * (y - yi) / (yj - yi) + xi)

    crossings = F.size(F.filter(idx, crosses))
    return F.when(n < 1, F.lit(False)).otherwise(F.exists(idx, on_edge) | (F.pmod(crossings, F.lit(2)) == 1))


def box_of_ring(ring: Column) -> tuple[Column, Column, Column, Column]:
    """(west, south, east, north) of a ring of ``[lon, lat]`` arrays."""
    lons = F.transform(ring, lambda c: F.get(c, 0))
    lats = F.transform(ring, lambda c: F.get(c, 1))
    return F.array_min(lons), F.array_min(lats), F.array_max(lons), F.array_max(lats)


def spherical_box_area_km2(west: Column, south: Column, east: Column, north: Column) -> Column:
    """Area of a latitude-longitude box on the sphere, in km²."""
    return (
        F.lit(EARTH_RADIUS_KM**2)
        * F.radians(east - west)
        * (F.sin(F.radians(north)) - F.sin(F.radians(south)))
    )
