"""Spatial queries: distance, polygons and place boxes.

Area membership joins documents to areas through a grid: each area lists
the one-degree cells its bounding box touches, each document knows its one
cell, and an equi-join on the cell brings together only nearby pairs. The
exact polygon test then runs on those pairs. The area side is small and
fixed; Spark broadcasts it when its measured size allows, else it shuffles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.geometry import (
    cap_box,
    haversine_km,
    point_in_ring,
    spherical_box_area_km2,
)
from geopulse.operators.ranking import top_rows

GRID_DEGREES = 1.0


def _cell(lon, lat):
    return F.floor(lon / GRID_DEGREES).cast("long") * 100000 + F.floor(lat / GRID_DEGREES).cast("long")


def area_cells(areas: DataFrame) -> DataFrame:
    """``area_id`` and ``cell`` for every grid cell that an area's vertex box touches, each pair once."""
    lons = F.transform("vertices", lambda v: v["lon"])
    lats = F.transform("vertices", lambda v: v["lat"])
    boxed = areas.select(
        "area_id",
        F.floor(F.array_min(lons) / GRID_DEGREES).cast("long").alias("x0"),
        F.floor(F.array_max(lons) / GRID_DEGREES).cast("long").alias("x1"),
        F.floor(F.array_min(lats) / GRID_DEGREES).cast("long").alias("y0"),
        F.floor(F.array_max(lats) / GRID_DEGREES).cast("long").alias("y1"),
    )
    with_x = boxed.withColumn("cx", F.explode(F.sequence("x0", "x1")))
    with_xy = with_x.withColumn("cy", F.explode(F.sequence("y0", "y1")))
    return with_xy.select("area_id", (F.col("cx") * 100000 + F.col("cy")).alias("cell")).distinct()


def documents_in_areas(docs: DataFrame, areas: DataFrame) -> DataFrame:
    """Pairs (document, area) with the document's point inside the area.

    Cells find the nearby areas by id; the vertices are joined afterwards, so an
    area over many cells is not copied into each of them.
    """
    pts = docs.select("id", "created_at", "latitude", "longitude", _cell(F.col("longitude"), F.col("latitude")).alias("cell"))
    nearby = pts.join(area_cells(areas), "cell").drop("cell")
    pairs = nearby.join(areas.select("area_id", "name", "vertices"), "area_id")
    return pairs.filter(point_in_ring(F.col("longitude"), F.col("latitude"), F.col("vertices"))).drop("vertices")


def area_post_counts(docs: DataFrame, areas: DataFrame) -> DataFrame:
    """Documents inside each area, zero for an empty area."""
    inside = documents_in_areas(docs, areas).select("area_id", F.lit(1).alias("w"))
    zeros = areas.select("area_id", F.lit(0).alias("w"))
    counts = inside.unionByName(zeros).groupBy("area_id").agg(F.sum("w").cast("long").alias("n"))
    return counts.join(areas.select("area_id", "name"), "area_id").select("area_id", "name", "n")


def polygon_filter(docs: DataFrame, vertices: list[tuple[float, float]]) -> DataFrame:
    """Documents inside a polygon known when the plan is built.

    The polygon's box is added as plain range predicates, which Spark pushes
    to the Parquet reader; the exact test runs on what they let through.
    """
    if not vertices:
        return docs.limit(0)
    xs = [v[0] for v in vertices]
    ys = [v[1] for v in vertices]
    x, y = F.col("longitude"), F.col("latitude")
    boxed = docs.filter(x.between(min(xs), max(xs)) & y.between(min(ys), max(ys)))
    ring = F.array(*[F.struct(F.lit(float(lon)).alias("lon"), F.lit(float(lat)).alias("lat")) for lon, lat in vertices])
    return boxed.filter(point_in_ring(x, y, ring))


def nearest_posts(docs: DataFrame, lat: float = 39.0, lon: float = -98.0, radius_km: float = 800.0, k: int | None = 50) -> DataFrame:
    """Documents within ``radius_km`` of (lat, lon), nearest first, ranks 1 to k.

    The circle's bounding box on the sphere goes to the Parquet reader as
    plain ranges; the exact haversine test runs on what it lets through.
    """
    (lat_lo, lat_hi), lon_ranges = cap_box(lat, lon, radius_km)
    box = F.col("latitude").between(lat_lo, lat_hi)
    if lon_ranges is not None:
        lon_ok = F.lit(False)
        for lo, hi in lon_ranges:
            lon_ok = lon_ok | F.col("longitude").between(lo, hi)
        box = box & lon_ok
    near = docs.filter(box)
    dist = haversine_km(F.lit(float(lat)), F.lit(float(lon)), F.col("latitude"), F.col("longitude"))
    scored = near.select("id", dist.alias("distance_km")).filter(F.col("distance_km") <= radius_km)
    ranked = top_rows(scored, [F.col("distance_km").asc(), F.col("id").asc()], k, "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "id", "distance_km")


BOX_PREDICATES = ("intersects", "within", "contains", "disjoint", "equals")
BOX_SCORES = ("overlapRatio", "area", "area2D")


def rank_box_overlap(
    places: DataFrame,
    west: float = -100.0,
    south: float = 30.0,
    east: float = -80.0,
    north: float = 45.0,
    predicate: str = "intersects",
    score: str = "overlapRatio",
) -> DataFrame:
    """Place boxes in a relation to the query box, ranked by a score.

    ``places`` has ``full_name, west, south, east, north``. Boxes are planar
    and closed, so boxes that touch intersect.
    """
    if predicate not in BOX_PREDICATES or score not in BOX_SCORES:
        raise ValueError("unknown predicate or score")
    w, s, e, n = F.col("west"), F.col("south"), F.col("east"), F.col("north")
    qw, qs, qe, qn = (F.lit(float(v)) for v in (west, south, east, north))
    intersects = (w <= qe) & (e >= qw) & (s <= qn) & (n >= qs)
    rel = {
        "intersects": intersects,
        "within": (w >= qw) & (e <= qe) & (s >= qs) & (n <= qn),
        "contains": (w <= qw) & (e >= qe) & (s <= qs) & (n >= qn),
        "disjoint": ~intersects,
        "equals": (w == qw) & (e == qe) & (s == qs) & (n == qn),
    }[predicate]
    iw = F.greatest(F.least(e, qe) - F.greatest(w, qw), F.lit(0.0))
    ih = F.greatest(F.least(n, qn) - F.greatest(s, qs), F.lit(0.0))
    inter = iw * ih
    area2d = (e - w) * (n - s)
    union = area2d + F.lit((east - west) * (north - south)) - inter
    scores = {
        "overlapRatio": F.try_divide(inter, union),
        "area": spherical_box_area_km2(w, s, e, n),
        "area2D": area2d,
    }
    scored = places.filter(rel).withColumn("score", scores[score].cast("double"))
    ranked = top_rows(scored, [F.col("score").desc_nulls_last(), F.col("full_name").asc()], None, "rank")
    return ranked.select("full_name", "west", "south", "east", "north", "score", F.col("rank").cast("int").alias("rank"))


def area_daily_counts(docs: DataFrame, areas: DataFrame) -> DataFrame:
    """Documents inside each area per UTC day; only days with documents appear."""
    from geopulse.functions.timeparse import utc_date

    inside = documents_in_areas(docs, areas)
    counts = inside.groupBy("area_id", utc_date(F.col("created_at")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(areas.select("area_id", "name"), "area_id").select("area_id", "name", "day", "n")


def map_tile_counts(docs: DataFrame, zooms: range = range(13)) -> DataFrame:
    """``zoom, x, y, n``: documents per web Mercator tile at every zoom level; empty tiles don't appear.

    Documents are counted once, at the deepest level. A tile of a higher level
    holds whole tiles of the deepest, so its count is a sum over theirs. Points off
    the globe are left out; those beyond the edge of the map go to its last tiles.
    """
    deepest = max(zooms)
    tiles = float(2**deepest)
    lat = F.radians("latitude")
    across = (F.col("longitude") + 180) / 360
    # At the south pole the logarithm has no value: the last tile.
    down = F.coalesce((1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2, F.lit(1.0))

    def tile(share: Column) -> Column:
        return F.greatest(F.least(F.floor(tiles * share), F.lit(2**deepest - 1)), F.lit(0)).cast("int")

    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    counts = docs.filter(on_globe).groupBy(tile(across).alias("x"), tile(down).alias("y")).agg(F.count(F.lit(1)).alias("n"))
    levels = counts.select(F.explode(F.array(*(F.lit(z) for z in zooms))).alias("zoom"), "x", "y", "n")
    width = F.lit(deepest) - F.col("zoom")
    shifted = [F.call_function("shiftright", F.col(c), width).alias(c) for c in ("x", "y")]
    return levels.groupBy("zoom", *shifted).agg(F.sum("n").alias("n"))
