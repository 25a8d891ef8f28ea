"""Point-in-polygon join.

Polygons are indexed by a regular lon/lat grid: each polygon is listed once per
grid cell its bounding box touches, each point falls in exactly one cell, and
the two sides meet in an equi join on the cell. Candidate pairs then pass a
bounding-box test and finally the exact containment test.

Because the join is an equi join, Spark plans it by measured size: a small
polygon set is broadcast (checked against ``autoBroadcastJoinThreshold``, and
re-checked at run time by adaptive execution), a large one is shuffled on the
cell. A point meets each polygon at most once, since it has a single cell, so
no pair is produced twice and no deduplication pass is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.geo import bbox, in_bbox, within

# Cells per average polygon side; a polygon of average size covers about this
# many cells squared, and a point's candidate list stays short.
CELLS_PER_POLYGON = 2.0


def cell_size(polygons: DataFrame, geom: str = "geom") -> float:
    """A grid step from the polygons' average bounding-box side.

    One small aggregate; the result is a single number on the driver.
    """
    b = bbox(F.col(geom))
    side = F.greatest(b["max_lon"] - b["min_lon"], b["max_lat"] - b["min_lat"])
    row = polygons.where(F.col(geom).isNotNull()).agg(F.avg(side).alias("side")).first()
    side_value = row["side"] if row is not None else None
    if not side_value or side_value <= 0:
        return 1.0
    return float(side_value) / CELLS_PER_POLYGON


def index_polygons(polygons: DataFrame, geom: str = "geom", cell: float | None = None) -> tuple[DataFrame, float]:
    """Polygons exploded to one row per covered cell: ``_cx, _cy, _box`` added."""
    step = cell if cell is not None else cell_size(polygons, geom)
    b = bbox(F.col(geom))
    boxed = polygons.where(F.col(geom).isNotNull()).withColumn("_box", b)
    def fx(v):
        return F.floor(v / F.lit(step))

    cells = boxed.withColumn(
        "_cx", F.explode(F.sequence(fx(F.col("_box.min_lon")), fx(F.col("_box.max_lon"))))
    ).withColumn("_cy", F.explode(F.sequence(fx(F.col("_box.min_lat")), fx(F.col("_box.max_lat")))))
    return cells, step


def spatial_join(
    points: DataFrame,
    polygons: DataFrame,
    point: str = "point",
    geom: str = "geom",
    cell: float | None = None,
) -> DataFrame:
    """Inner join of points with the polygons that strictly contain them.

    Null points and null shapes never match; points on a boundary never match;
    overlapping polygons give one row each.
    """
    cells, step = index_polygons(polygons, geom, cell)
    p = F.col(point)
    pts = points.where(p.isNotNull() & p["lon"].isNotNull() & p["lat"].isNotNull()).select(
        "*",
        F.floor(p["lon"] / F.lit(step)).alias("_cx"),
        F.floor(p["lat"] / F.lit(step)).alias("_cy"),
    )
    pairs = pts.join(cells, ["_cx", "_cy"], "inner")
    return pairs.where(in_bbox(p, F.col("_box"))).where(within(p, F.col(geom))).drop("_cx", "_cy", "_box")
