"""Edge cases worked out by hand, on small rows built in each test."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockline.functions import geo
from dockline.functions.scalar import location_label, safe_ratio, snapshot_name
from dockline.functions.timegrid import Grid, trailing_grid
from dockline.operators.asof import asof_resample
from dockline.operators.relational import newer_than
from dockline.plans import models as m
from dockline.plans import registry as reg
from dockline.schemas import MULTIPOLYGON, RAW_SCHEMA, REGISTRY_SCHEMA, STATUS_SCHEMA


def ts(text):
    return datetime.fromisoformat(text)


def raw_row(code, due, ingest, flag="OUI", city="Paris", name="n", point=(2.0, 48.0), bikes=1, file_name=None):
    return (
        code, name, flag, 10, 9, bikes, bikes, 0, "OUI", "OUI", ts(due) if due else None,
        None if point is None else {"lon": point[0], "lat": point[1]}, city, "75056", None,
        file_name or f"f_{ingest}", ts(ingest),
    )


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


# ---------------------------------------------------------------- admission


def test_admission_rules(spark):
    rows = [
        raw_row("at_cutoff", "2025-01-01 00:00:00", "2026-10-01 00:00:00"),
        raw_row("old_non", "2024-06-01 00:00:00", "2026-10-01 00:00:00", flag="NON"),
        raw_row("old_non", "2026-09-30 00:00:00", "2026-10-01 01:00:00"),
        raw_row("old_oui", "2024-06-01 00:00:00", "2026-10-01 00:00:00"),
        raw_row("old_oui", "2026-09-30 00:00:00", "2026-10-01 01:00:00"),
        raw_row("lower", "2026-09-30 00:00:00", "2026-10-01 00:00:00", flag="oui"),
        raw_row("spaced", "2026-09-30 00:00:00", "2026-10-01 00:00:00", city="Paris "),
        raw_row("no_due", None, "2026-10-01 00:00:00"),
    ]
    raw = raw_df(spark, rows)
    codes = {r[0] for r in m.station_codes(raw).collect()}
    assert codes == {"old_non"}
    # both rows of an admitted station reach the status history, whatever their flag
    assert m.station_status(raw, m.station_codes(raw)).count() == 2


def test_admission_is_permanent_in_incremental_runs(spark):
    first = raw_df(spark, [raw_row("s1", "2026-09-30 00:00:00", "2026-10-01 00:00:00")])
    known = m.station_codes(first)
    later = first.unionByName(raw_df(spark, [raw_row("s1", "2024-01-01 00:00:00", "2026-10-02 00:00:00")]))
    assert [r[0] for r in m.station_codes(later, existing=known).collect()] == ["s1"]
    assert m.station_codes(later).count() == 0


def test_known_null_code_is_not_added_again(spark):
    known = spark.createDataFrame([(None,), ("a",)], "station_code string")
    admitted_raw = raw_df(spark, [raw_row("a", "2026-09-30 00:00:00", "2026-10-01 00:00:00")])
    out = m.station_codes(admitted_raw, existing=known)
    assert sorted(out.collect(), key=repr) == sorted([(None,), ("a",)], key=repr)


# ---------------------------------------------------------------- grain, mark, grid, as-of


def test_one_station_three_snapshots(spark):
    raw = raw_df(
        spark,
        [raw_row("s", "2026-09-30 00:00:00", f"2026-10-0{d} 00:00:00", name=f"name{d}") for d in (1, 2, 3)],
    )
    codes = m.station_codes(raw)
    latest = m.station_info(raw, codes).collect()
    assert len(latest) == 1 and latest[0]["station_name"] == "name3"
    assert m.station_info(raw, codes, latest_only=False).count() == 3


def test_high_water_mark(spark):
    target = spark.createDataFrame([("s", 1, 1, ts("2026-10-01 10:00:00"))], STATUS_SCHEMA)
    src = raw_df(spark, [raw_row("s", "2026-09-30 00:00:00", f"2026-10-01 {h}:00:00") for h in ("09", "10", "11")])
    kept = [r["ingest_time"] for r in newer_than(src, target).collect()]
    assert kept == [ts("2026-10-01 11:00:00")]
    assert newer_than(src, target.limit(0)).count() == 3


def test_grid_floors_and_keeps_both_ends():
    g = trailing_grid("2026-10-25 12:59:00")
    slots = g.slots()
    assert len(slots) == 25
    assert slots[0].replace(tzinfo=None) == ts("2026-10-24 12:00:00")
    assert slots[-1].replace(tzinfo=None) == ts("2026-10-25 12:00:00")


def _status(spark, rows):
    return spark.createDataFrame(
        [(c, b, 10 if b is not None else None, ts(t)) for c, b, t in rows], STATUS_SCHEMA
    )


def test_asof_carries_latest_observation(spark):
    status = _status(spark, [("s", 5, "2026-10-25 09:05:00"), ("s", 7, "2026-10-25 10:00:00"), ("s", None, "2026-10-25 12:30:00")])
    grid = Grid(ts("2026-10-25 09:00:00").replace(tzinfo=trailing_grid("2026-10-25 00:00:00").start.tzinfo), 5)
    keys = spark.createDataFrame([("s",)], "station_code string")
    out = {
        r["normalized_time"].hour: (r["numbikesavailable"], r["last_record_time"])
        for r in asof_resample(keys, status, "station_code", "update_time", ["numbikesavailable"], grid).collect()
    }
    assert out[9] == (None, None)
    assert out[10][0] == 7 and out[11][0] == 7 and out[12][0] == 7
    assert out[13] == (None, ts("2026-10-25 12:30:00"))


def test_asof_old_observation_fills_every_slot(spark):
    status = _status(spark, [("s", 4, "2026-10-15 10:00:20")])
    keys = spark.createDataFrame([("s",)], "station_code string")
    rows = asof_resample(keys, status, "station_code", "update_time", ["numbikesavailable"], trailing_grid("2026-10-25 20:30:00")).collect()
    assert len(rows) == 25 and all(r["numbikesavailable"] == 4 for r in rows)


def test_observation_after_the_hour_fills_next_slot(spark):
    status = _status(spark, [("s", 3, "2026-10-25 10:00:20")])
    keys = spark.createDataFrame([("s",)], "station_code string")
    rows = asof_resample(keys, status, "station_code", "update_time", ["numbikesavailable"], trailing_grid("2026-10-25 20:30:00")).collect()
    by_hour = {(r["normalized_time"].day, r["normalized_time"].hour): r["numbikesavailable"] for r in rows}
    assert by_hour[(25, 10)] is None and by_hour[(25, 11)] == 3


# ---------------------------------------------------------------- merge


# ---------------------------------------------------------------- geometry


def square(x0, y0, x1, y1):
    return [{"lon": x0, "lat": y0}, {"lon": x1, "lat": y0}, {"lon": x1, "lat": y1}, {"lon": x0, "lat": y1}, {"lon": x0, "lat": y0}]


HOLED = [[square(0.0, 0.0, 4.0, 4.0), square(1.0, 1.0, 2.0, 2.0)]]


def test_containment_with_hole_and_boundaries(spark):
    pts = [(3.0, 3.0, True), (0.5, 1.0, True), (1.5, 1.5, False), (0.0, 2.0, False), (4.0, 4.0, False), (1.0, 1.5, False), (5.0, 5.0, False)]
    schema = T.StructType([T.StructField("p", T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])), T.StructField("want", T.BooleanType()), T.StructField("g", MULTIPOLYGON)])
    rows = [({"lon": x, "lat": y}, w, HOLED) for x, y, w in pts] + [(None, False, HOLED), ({"lon": 3.0, "lat": 3.0}, False, None)]
    df = spark.createDataFrame(rows, schema)
    got = df.select("want", geo.within(F.col("p"), F.col("g")).alias("got")).collect()
    assert all(r["want"] == r["got"] for r in got)


def test_point_in_second_part_matches_once(spark):
    two_parts = [[square(0.0, 0.0, 1.0, 1.0)], [square(2.0, 2.0, 3.0, 3.0)]]
    polygons = spark.createDataFrame([(1, two_parts)], T.StructType([T.StructField("id", T.LongType()), T.StructField("geom", MULTIPOLYGON)]))
    points = spark.createDataFrame([("a", {"lon": 2.5, "lat": 2.5})], "code string, point struct<lon:double,lat:double>")
    from dockline.operators.spatial import spatial_join

    assert spatial_join(points, polygons).count() == 1


def test_centroid_of_square_with_hole(spark):
    df = spark.createDataFrame([(HOLED,)], T.StructType([T.StructField("g", MULTIPOLYGON)]))
    c = df.select(geo.centroid(F.col("g")).alias("c")).first()["c"]
    assert c["lon"] == pytest.approx(61 / 30) and c["lat"] == pytest.approx(61 / 30)


def test_geojson_round_trip_and_key_order(spark):
    two_parts = [[square(0.0, 0.0, 1.0, 1.0)], [square(2.0, 2.0, 3.0, 3.0), square(2.25, 2.25, 2.5, 2.5)]]
    df = spark.createDataFrame([(HOLED,), (two_parts,), (None,)], T.StructType([T.StructField("g", MULTIPOLYGON)]))
    back = df.select("g", geo.from_geojson(geo.to_geojson(F.col("g"))).alias("back")).collect()
    assert all(r["g"] == r["back"] for r in back)
    text = '{"coordinates": [[[0.5, 1.5], [2.5, 1.5], [0.5, 1.5]]], "type": "Polygon"}'
    parsed = spark.createDataFrame([(text,), ("not json",)], "t string").select(geo.from_geojson(F.col("t")).alias("g")).collect()
    assert parsed[0]["g"][0][0][1]["lon"] == 2.5 and parsed[1]["g"] is None


def _wkb(parts, order="<"):
    import struct

    flag = b"\x01" if order == "<" else b"\x00"
    out = flag + struct.pack(order + "II", 6, len(parts))
    for part in parts:
        out += flag + struct.pack(order + "II", 3, len(part))
        for ring in part:
            out += struct.pack(order + "I", len(ring))
            for p in ring:
                out += struct.pack(order + "dd", p["lon"], p["lat"])
    return out


def test_wkb_both_byte_orders(spark):
    two_parts = [[square(0.0, 0.0, 1.0, 1.0)], [square(2.0, 2.0, 3.0, 3.0), square(2.25, 2.25, 2.5, 2.5)]]
    df = spark.createDataFrame([(bytearray(_wkb(two_parts, "<")),), (bytearray(_wkb(two_parts, ">")),), (None,)], "b binary")
    got = [r["g"] for r in df.select(geo.decode_wkb(F.col("b")).alias("g")).collect()]
    want = spark.createDataFrame([(two_parts,)], T.StructType([T.StructField("g", MULTIPOLYGON)])).first()["g"]
    assert got[0] == want and got[1] == want and got[2] is None


# ---------------------------------------------------------------- scalars


def test_density_and_label(spark):
    df = spark.createDataFrame([(2, 3.0), (2, 0.0), (2, None)], "n long, km2 double")
    assert [r[0] for r in df.select(safe_ratio(F.col("n"), F.col("km2"))).collect()] == [0.67, None, None]
    pts = spark.createDataFrame([({"lon": 2.3522, "lat": 48.8566},), (None,)], "p struct<lon:double,lat:double>")
    assert [r[0] for r in pts.select(location_label(F.col("p"))).collect()] == ["48.8566,2.3522", None]


def test_density_mart_skips_districts_without_stations(spark):
    counts = spark.createDataFrame([(1, 2)], "arrondissement_id long, station_count long")
    dims = spark.createDataFrame([(1, "a", 3.0, HOLED), (2, "b", 1.0, HOLED)], T.StructType([
        T.StructField("arrondissement_id", T.LongType()), T.StructField("arrondissement_name", T.StringType()),
        T.StructField("surface_km2", T.DoubleType()), T.StructField("geom", MULTIPOLYGON)]))
    rows = m.station_density(counts, dims).collect()
    assert [(r[0], r["station_density"]) for r in rows] == [(1, 0.67)]


def test_autumn_clock_change_names_collide(spark):
    df = spark.createDataFrame([(ts("2024-10-27 00:30:00"),), (ts("2024-10-27 01:30:00"),)], "t timestamp")
    names = [r[0] for r in df.select(snapshot_name(F.col("t"))).collect()]
    assert names == ["snapshot_20241027023000.parquet"] * 2


# ---------------------------------------------------------------- registry


def test_register_leaves_known_names_alone(spark):
    registry = spark.createDataFrame(
        [("a.parquet", "FAILED", ts("2026-10-01 00:00:00"), None, "unreadable file")], REGISTRY_SCHEMA
    )
    names = spark.createDataFrame([("a.parquet",), ("a.parquet",), ("b.parquet",)], "file_name string")
    out = {r["file_name"]: r for r in reg.register(registry, names, "2026-10-25 21:00:00").collect()}
    assert len(out) == 2 and out["a.parquet"]["process_status"] == "FAILED"
    assert out["b.parquet"]["process_status"] == "PENDING" and out["b.parquet"]["error_message"] == ""
    twice = reg.register(reg.register(registry, names, "2026-10-25 21:00:00"), names, "2026-10-25 22:00:00")
    assert twice.count() == 2


def test_an_hour_both_empty_and_full_fails_once(spark, monkeypatch):
    from dockline.plans import analytics

    slots = spark.createDataFrame(
        [("s", 0, 0), ("s", 0, 5), ("s", 3, 0), ("s", 2, 2), ("s", None, 0)],
        "station_code string, numbikesavailable long, numdocksavailable long",
    )
    pairs = spark.createDataFrame([("s", 1, "one")], "station_code string, arrondissement_id long, arrondissement_name string")
    monkeypatch.setattr(analytics, "status_grid", lambda *_: slots)
    row = analytics.district_service_failures(None, pairs, None).first()
    assert (row["station_hours"], row["empty_hours"], row["full_hours"], row["failure_share"]) == (4, 2, 2, 0.75)
