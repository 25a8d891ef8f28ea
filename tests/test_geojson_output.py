"""GeoJSON text outputs parse back to the stored values."""

import glob
import json

from pyspark.sql import functions as F

from dockline import queries as Q
from dockline.plans.maplayer import collection_lines


def _coords(geom):
    return [[[[p["lon"], p["lat"]] for p in ring] for ring in part] for part in geom]


def test_geometry_to_geojson_parses_back_exactly(spark, sf_mid):
    districts = Q.Inputs(spark, sf_mid).districts.select("c_ar", "geom").collect()
    shapes = {r["c_ar"]: r["geom"] for r in districts}
    for r in Q.geometry_to_geojson(spark, sf_mid).collect():
        g = json.loads(r["geojson"])
        parts = _coords(shapes[r["c_ar"]])
        if len(parts) == 1:
            assert g["type"] == "Polygon" and g["coordinates"] == parts[0]
        else:
            assert g["type"] == "MultiPolygon" and g["coordinates"] == parts


def test_features_carry_the_mart_row(spark, sf_mid):
    mart = {r["arrondissement_id"]: r for r in Q.district_station_density(spark, sf_mid).collect()}
    feats = Q.geojson_features(spark, sf_mid).collect()
    assert len(feats) == len(mart)
    for r in feats:
        f = json.loads(r["feature"])
        row = mart[r["arrondissement_id"]]
        assert f["type"] == "Feature"
        props = f["properties"]
        assert set(props) == {"arrondissement_id", "arrondissement_name", "station_count", "surface_km2", "station_density"}
        assert props["station_density"] == row["station_density"] and props["surface_km2"] == row["surface_km2"]
        coords = f["geometry"]["coordinates"]
        parts = _coords(row["geom"])
        assert coords == (parts[0] if len(parts) == 1 else parts)


def test_map_layer_lines_and_collection(spark, sf_mid):
    layer = Q.map_layer_export(spark, sf_mid)
    rows = layer.collect()
    for r in rows:
        f = json.loads(r["feature"])
        assert f["properties"]["density_class"] == r["density_class"]
        assert f["properties"]["label"] == r["label"]
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = root.replace("file:", "")
    latest = sorted(glob.glob(f"{root}/map_layer_export-*"), key=lambda p: __import__("os").path.getmtime(p))[-1]
    lines = [json.loads(line) for part in glob.glob(f"{latest}/features/part-*") for line in open(part)]
    assert len(lines) == len(rows)
    doc = json.loads("".join(open(part).read() for part in sorted(glob.glob(f"{latest}/collection/part-*"))))
    assert doc["type"] == "FeatureCollection" and len(doc["features"]) == len(rows)
    classes = [r["density_class"] for r in rows if r["density_class"] is not None]
    assert min(classes) >= 1 and max(classes) == 6


def test_large_collection_is_one_document_in_parts(spark, scratch):
    features = spark.range(12_000).selectExpr("id", "concat('{\"id\":', id, '}') AS feature").repartition(5)
    collection_lines(features, "id").write.text(f"{scratch}/collection")
    parts = sorted(glob.glob(f"{scratch}/collection/part-*"))
    doc = json.loads("".join(open(part).read() for part in parts))
    assert [f["id"] for f in doc["features"]] == list(range(12_000))
