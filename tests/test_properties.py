"""Properties checked against brute-force versions on generated rows."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockline.functions import geo
from dockline.functions.timegrid import Grid
from dockline.operators.asof import asof_join, asof_resample
from dockline.operators.spatial import spatial_join
from dockline.schemas import MULTIPOLYGON, STATUS_SCHEMA

BASE = datetime(2026, 10, 25, 0, 0, tzinfo=timezone.utc)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

observations = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-300, 600), st.one_of(st.none(), st.integers(0, 50))),
    max_size=30,
)


def _naive(t):
    return t.astimezone(timezone.utc).replace(tzinfo=None)


@SETTINGS
@given(observations)
def test_resample_equals_brute_force(spark, obs):
    rows = [(k, b, 1, _naive(BASE + timedelta(minutes=mins))) for k, mins, b in obs]
    status = spark.createDataFrame(rows, STATUS_SCHEMA)
    keys = spark.createDataFrame([("a",), ("b",), ("c",)], "station_code string")
    grid = Grid(BASE, 8)
    got = {
        (r["station_code"], r["normalized_time"]): (r["numbikesavailable"], r["last_record_time"])
        for r in asof_resample(keys, status, "station_code", "update_time", ["numdocksavailable", "numbikesavailable"], grid).collect()
    }
    assert len(got) == 3 * 8
    for k in "abc":
        for slot in grid.slots():
            seen = [r for r in rows if r[0] == k and r[3] <= _naive(slot)]
            if not seen:
                assert got[(k, _naive(slot))] == (None, None)
                continue
            newest = max(r[3] for r in seen)
            values = {r[1] for r in seen if r[3] == newest}
            bikes, last = got[(k, _naive(slot))]
            assert last == newest and bikes in values


@SETTINGS
@given(observations, st.lists(st.tuples(st.sampled_from(["a", "b", "d"]), st.integers(-300, 700)), max_size=15))
def test_asof_join_equals_brute_force(spark, obs, lefts):
    right = spark.createDataFrame([(k, b, 1, _naive(BASE + timedelta(minutes=m))) for k, m, b in obs], STATUS_SCHEMA)
    left = spark.createDataFrame([(i, k, _naive(BASE + timedelta(minutes=m))) for i, (k, m) in enumerate(lefts)], "id long, station_code string, at timestamp")
    got = {r["id"]: r["update_time"] for r in asof_join(left, right, "station_code", "at", "update_time", ["numbikesavailable"]).collect()}
    assert len(got) == len(lefts)
    for i, (k, m) in enumerate(lefts):
        at = _naive(BASE + timedelta(minutes=m))
        times = [_naive(BASE + timedelta(minutes=mm)) for kk, mm, _ in obs if kk == k and _naive(BASE + timedelta(minutes=mm)) <= at]
        assert got[i] == (max(times) if times else None)


def _ring(points):
    ring = [{"lon": float(x), "lat": float(y)} for x, y in points]
    return ring + [ring[0]]


SHAPES = [
    (1, [[_ring([(0, 0), (4, 0), (4, 4), (0, 4)]), _ring([(1, 1), (2, 1), (2, 2), (1, 2)])]]),
    (2, [[_ring([(4, 0), (8, 0), (8, 2), (6, 2), (6, 4), (4, 4)])]]),
    (3, [[_ring([(1, 1), (2, 1), (2, 2), (1, 2)])], [_ring([(9, 9), (10, 9), (10, 10)])]]),
]

points = st.lists(
    st.tuples(st.integers(-2, 44).map(lambda v: v / 4), st.integers(-2, 44).map(lambda v: v / 4)), min_size=1, max_size=40
)


@SETTINGS
@given(points, st.sampled_from([None, 0.5, 3.0, 20.0]))
def test_indexed_spatial_join_equals_full_test(spark, pts, cell):
    polys = spark.createDataFrame(SHAPES, T.StructType([T.StructField("id", T.LongType()), T.StructField("geom", MULTIPOLYGON)]))
    pdf = spark.createDataFrame([(i, {"lon": x, "lat": y}) for i, (x, y) in enumerate(pts)], "pid long, point struct<lon:double,lat:double>")
    indexed = {(r["pid"], r["id"]) for r in spatial_join(pdf, polys, cell=cell).collect()}
    full = {
        (r["pid"], r["id"])
        for r in pdf.crossJoin(polys).where(geo.within(F.col("point"), F.col("geom"))).collect()
    }
    assert indexed == full


def test_spatial_join_without_broadcast_equals_full_test(spark):
    """The shuffled path of the spatial join (a polygon set too large to broadcast)."""
    import random

    rnd = random.Random(7)
    shapes = []
    for i in range(60):
        x, y = rnd.randint(0, 40) / 4, rnd.randint(0, 40) / 4
        w, h = rnd.randint(1, 12) / 4, rnd.randint(1, 12) / 4
        shapes.append((i, [[_ring([(x, y), (x + w, y), (x + w, y + h), (x, y + h)])]]))
    polys = spark.createDataFrame(shapes, T.StructType([T.StructField("id", T.LongType()), T.StructField("geom", MULTIPOLYGON)]))
    pts = [(i, {"lon": rnd.randint(0, 56) / 4 + 0.125 * (i % 2), "lat": rnd.randint(0, 56) / 4}) for i in range(300)]
    pdf = spark.createDataFrame(pts, "pid long, point struct<lon:double,lat:double>")
    previous = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = spatial_join(pdf, polys)
        text = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and "Broadcast" not in text
        indexed = {(r["pid"], r["id"]) for r in joined.collect()}
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    full = {(r["pid"], r["id"]) for r in pdf.crossJoin(polys).where(geo.within(F.col("point"), F.col("geom"))).collect()}
    assert indexed == full and len(full) > 0
