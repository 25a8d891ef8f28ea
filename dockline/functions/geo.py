"""Planar geometry on nested columns.

A point is ``struct<lon, lat>``; a multipolygon is ``array<array<array<point>>>``
(parts, closed rings, vertices; ring 0 of each part is its shell, the other
rings are its holes). Everything here is a Spark column expression built from
higher-order functions, so it runs in the JVM next to the scan, except WKB
decoding, which needs a bit-level reinterpretation of bytes as doubles that SQL
lacks and runs as an Arrow-batched pandas UDF.

Containment uses even-odd ray casting with exact cross products instead of a
division, so vertices that are binary fractions give exact answers on
boundaries, and horizontal edges never divide by zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockline.functions.wkb import decode_wkb
from dockline.schemas import MULTIPOLYGON

__all__ = [
    "bbox", "centroid", "contains", "decode_wkb", "from_geojson", "in_bbox", "lat", "lon", "to_geojson", "within", "within_fast",
]


def lon(point: Column) -> Column:
    """Longitude (x) of a point; null for a null point."""
    return point["lon"]


def lat(point: Column) -> Column:
    """Latitude (y) of a point; null for a null point."""
    return point["lat"]


def _edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a closed ring as ``struct<x1, y1, x2, y2>``."""
    n = F.size(ring)
    return F.zip_with(
        F.slice(ring, 1, n - 1),
        F.slice(ring, 2, n - 1),
        lambda a, b: F.struct(
            a["lon"].alias("x1"), a["lat"].alias("y1"), b["lon"].alias("x2"), b["lat"].alias("y2")
        ),
    )


def _ring_position(ring: Column, x: Column, y: Column) -> Column:
    """``struct<crossings int, touches boolean>`` of a point against one ring."""

    def step(acc, e):
        cross = (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])
        on_edge = (
            (cross == 0)
            & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
            & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))
        )
        straddles = (e["y1"] > y) != (e["y2"] > y)
        # the crossing of the edge with the horizontal line through y lies right of x
        right = F.when(e["y2"] > e["y1"], cross > 0).otherwise(cross < 0)
        crossed = straddles & right
        return F.struct(
            (acc["crossings"] + F.when(crossed, 1).otherwise(0)).alias("crossings"),
            (acc["touches"] | on_edge).alias("touches"),
        )

    zero = F.struct(F.lit(0).alias("crossings"), F.lit(False).alias("touches"))
    return F.aggregate(_edges(ring), zero, step)


def _strictly_inside(ring: Column, x: Column, y: Column) -> Column:
    pos = _ring_position(ring, x, y)
    return (pos["crossings"] % 2 == 1) & ~pos["touches"]


def _strictly_outside(ring: Column, x: Column, y: Column) -> Column:
    pos = _ring_position(ring, x, y)
    return (pos["crossings"] % 2 == 0) & ~pos["touches"]


def within(point: Column, geom: Column) -> Column:
    """True when the point lies strictly inside some part's shell and strictly
    outside all of that part's holes; false on any boundary, and false (never
    null) for a null point or a null shape.
    """
    x, y = point["lon"], point["lat"]

    def part_holds(part):
        holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
        return _strictly_inside(part[0], x, y) & F.forall(holes, lambda h: _strictly_outside(h, x, y))

    return F.coalesce(F.exists(geom, part_holds), F.lit(False))


def in_bbox(point: Column, box: Column) -> Column:
    """Strictly inside a ``bbox()`` struct: a cheap necessary condition for :func:`within`."""
    x, y = point["lon"], point["lat"]
    return (x > box["min_lon"]) & (x < box["max_lon"]) & (y > box["min_lat"]) & (y < box["max_lat"])


def within_fast(point: Column, geom: Column, box: Column) -> Column:
    """:func:`within`, with the bounding-box test first so far pairs skip the ring test."""
    return F.when(F.coalesce(in_bbox(point, box), F.lit(False)), within(point, geom)).otherwise(F.lit(False))


def contains(geom: Column, point: Column) -> Column:
    """The mirror of :func:`within`."""
    return within(point, geom)


def _all_vertices(geom: Column) -> Column:
    return F.flatten(F.flatten(geom))


def bbox(geom: Column) -> Column:
    """``struct<min_lon, min_lat, max_lon, max_lat>`` over all vertices."""
    v = _all_vertices(geom)
    xs = F.transform(v, lambda p: p["lon"])
    ys = F.transform(v, lambda p: p["lat"])
    return F.struct(
        F.array_min(xs).alias("min_lon"),
        F.array_min(ys).alias("min_lat"),
        F.array_max(xs).alias("max_lon"),
        F.array_max(ys).alias("max_lat"),
    )


def _ring_coords(ring: Column) -> Column:
    return F.transform(ring, lambda p: F.array(p["lon"], p["lat"]))


def to_geojson(geom: Column) -> Column:
    """GeoJSON geometry text: ``Polygon`` for one part, else ``MultiPolygon``.

    Vertices are ``[lon, lat]`` in stored order; doubles are written so that
    they parse back to the same value. Null geometry gives null.
    """
    polygon = F.to_json(
        F.struct(F.lit("Polygon").alias("type"), F.transform(geom[0], _ring_coords).alias("coordinates"))
    )
    multi = F.to_json(
        F.struct(
            F.lit("MultiPolygon").alias("type"),
            F.transform(geom, lambda part: F.transform(part, _ring_coords)).alias("coordinates"),
        )
    )
    return F.when(geom.isNull(), F.lit(None)).when(F.size(geom) == 1, polygon).otherwise(multi)


def _point_of(xy: Column) -> Column:
    return F.when(F.size(xy) >= 2, F.struct(xy[0].alias("lon"), xy[1].alias("lat")))


def from_geojson(text: Column) -> Column:
    """Parse GeoJSON ``Polygon`` / ``MultiPolygon`` text into a multipolygon.

    A polygon becomes one part. Key order and white space do not matter; null,
    unparseable text or another geometry type gives null.
    """
    kind = F.get_json_object(text, "$.type")
    poly = F.from_json(text, "struct<coordinates: array<array<array<double>>>>")["coordinates"]
    multi = F.from_json(text, "struct<coordinates: array<array<array<array<double>>>>>")["coordinates"]
    as_poly = F.array(F.transform(poly, lambda ring: F.transform(ring, _point_of)))
    as_multi = F.transform(multi, lambda part: F.transform(part, lambda ring: F.transform(ring, _point_of)))
    return (
        F.when((kind == "Polygon") & poly.isNotNull(), as_poly)
        .when((kind == "MultiPolygon") & multi.isNotNull(), as_multi)
        .otherwise(F.lit(None).cast(MULTIPOLYGON))
    )


def _ring_moments(ring: Column, ox: Column, oy: Column) -> Column:
    """Shoelace sums ``struct<a2, cx6, cy6>`` of a ring, relative to the origin (ox, oy).

    ``a2`` is twice the signed area, ``cx6`` and ``cy6`` six times the first
    moments; shifting to a local origin keeps the products small.
    """

    def step(acc, e):
        x1, y1, x2, y2 = e["x1"] - ox, e["y1"] - oy, e["x2"] - ox, e["y2"] - oy
        c = x1 * y2 - x2 * y1
        return F.struct(
            (acc["a2"] + c).alias("a2"),
            (acc["cx6"] + (x1 + x2) * c).alias("cx6"),
            (acc["cy6"] + (y1 + y2) * c).alias("cy6"),
        )

    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx6"), F.lit(0.0).alias("cy6"))
    return F.aggregate(_edges(ring), zero, step)


def centroid(geom: Column) -> Column:
    """Planar area centroid ``struct<lon, lat>`` over all parts, holes subtracted.

    Each shell counts with its absolute area and each hole with minus its
    absolute area, whatever the ring orientation. Null for a null or
    zero-area shape.
    """
    origin = geom[0][0][0]
    ox, oy = origin["lon"], origin["lat"]

    def ring_term(ring, idx):
        m = _ring_moments(ring, ox, oy)
        sign = F.when(idx == 0, 1.0).otherwise(-1.0) * F.signum(m["a2"])
        return F.struct((m["a2"] * sign).alias("a2"), (m["cx6"] * sign).alias("cx6"), (m["cy6"] * sign).alias("cy6"))

    terms = F.flatten(F.transform(geom, lambda part: F.transform(part, ring_term)))
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx6"), F.lit(0.0).alias("cy6"))
    tot = F.aggregate(
        terms,
        zero,
        lambda acc, t: F.struct(
            (acc["a2"] + t["a2"]).alias("a2"),
            (acc["cx6"] + t["cx6"]).alias("cx6"),
            (acc["cy6"] + t["cy6"]).alias("cy6"),
        ),
    )
    area3 = tot["a2"] * 3.0
    return F.when(
        geom.isNotNull() & (tot["a2"] != 0),
        F.struct((ox + tot["cx6"] / area3).alias("lon"), (oy + tot["cy6"] / area3).alias("lat")),
    )
