"""Map-ready output of the density mart: GeoJSON features, colour classes and labels.

Everything is computed per row in the JVM; the colour scale needs the global
minimum and maximum density, one small aggregate whose two values are applied
as literals. Features are written as GeoJSON lines (one Feature per line), which any
number of tasks can write in parallel; one FeatureCollection document is written
as ordered text parts, whatever the layer's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions import geo
from dockline.functions.scalar import shortest_text

BINS = 6


def feature(geom: str, properties: Sequence[str]) -> F.Column:
    """A GeoJSON Feature text of a geometry column with the given columns as properties (nulls kept)."""
    props = F.to_json(F.struct(*[F.col(p) for p in properties]), {"ignoreNullFields": "false"})
    return F.concat(
        F.lit('{"type":"Feature","geometry":'),
        F.coalesce(geo.to_geojson(F.col(geom)), F.lit("null")),
        F.lit(',"properties":'),
        props,
        F.lit("}"),
    )


def to_features(df: DataFrame, geom: str, properties: Sequence[str], key: str) -> DataFrame:
    """One row per input row: ``key, feature``."""
    return df.select(key, feature(geom, properties).alias("feature"))


def classify(df: DataFrame, column: str, bins: int = BINS, out: str = "density_class") -> DataFrame:
    """Equal-width classes 1..bins over the non-null range of a column.

    ``1 + floor(bins * (v - lo) / (hi - lo))`` capped at ``bins``; 1 when
    lo = hi; null for a null value. The two bounds are one small aggregate,
    brought to the driver and applied as literals.
    """
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    v = F.col(column)
    if bounds is None or bounds["lo"] is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    lo, hi = F.lit(float(bounds["lo"])), F.lit(float(bounds["hi"]))
    cls = (
        F.when(v.isNull(), F.lit(None))
        .when(hi == lo, F.lit(1))
        .otherwise(F.least(F.lit(1) + F.floor(F.lit(float(bins)) * (v - lo) / (hi - lo)), F.lit(bins)))
    )
    return df.withColumn(out, cls.cast("int"))


def label_text(name: F.Column, density: F.Column) -> F.Column:
    """``'<name>: <density> st/km²'``; a null density is written 'nan'."""
    return F.concat(F.coalesce(name, F.lit("")), F.lit(": "), shortest_text(density), F.lit(" st/km²"))


def centroid_labels(density: DataFrame) -> DataFrame:
    """Per district: label point (area centroid) and label text."""
    c = geo.centroid(F.col("geom"))
    return density.select(
        "arrondissement_id",
        c["lon"].alias("centroid_lon"),
        c["lat"].alias("centroid_lat"),
        label_text(F.col("arrondissement_name"), F.col("station_density")).alias("label"),
    )


def map_layer(density: DataFrame) -> DataFrame:
    """Per district: colour class, label, label point and a GeoJSON Feature."""
    classed = classify(density, "station_density")
    c = geo.centroid(F.col("geom"))
    with_label = classed.withColumn("label", label_text(F.col("arrondissement_name"), F.col("station_density")))
    return with_label.select(
        "arrondissement_id",
        "density_class",
        "label",
        c["lon"].alias("centroid_lon"),
        c["lat"].alias("centroid_lat"),
        feature("geom", ["arrondissement_id", "arrondissement_name", "station_density", "density_class", "label"]).alias(
            "feature"
        ),
    )


def write_feature_lines(features: DataFrame, path: str, column: str = "feature") -> None:
    """Write features as GeoJSON lines: one Feature per line, many files in parallel."""
    features.select(column).write.mode("overwrite").text(path)


def collection_lines(features: DataFrame, key: str, column: str = "feature") -> DataFrame:
    """The lines of one FeatureCollection document, in order of ``key`` (unique and not null).

    Written as text, the parts joined in the order of their names are the
    document; a small layer gives a single part.
    """
    least = features.agg(F.min(key)).first()[0]
    comma = F.when(F.col(key) == F.lit(least), F.lit("")).otherwise(F.lit(","))
    ends = features.sparkSession.createDataFrame(
        [(0, '{"type":"FeatureCollection","features":['), (2, "]}")], "place int, line string"
    )
    body = features.select(F.lit(1).alias("place"), F.concat(comma, column).alias("line"), F.col(key).alias("key"))
    rows = body.unionByName(ends, allowMissingColumns=True)
    return rows.orderBy("place", "key").select("line")
