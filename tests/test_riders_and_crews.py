"""Nearest stations, walking areas, forecasts, rhythms and stuck stations against plain versions."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from compare import assert_same, duck
from conftest import data_root
from pyspark.sql import functions as F

from dockline import queries as Q
from dockline.expected_sql import NEAREST_AVAILABLE_STATION
from dockline.functions import geo
from dockline.plans import nearby, outlook, rebalancing
from dockline.schemas import RAW_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_distances_equal_sql(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    out = Q.nearest_available_station(spark, data_dir)
    assert out.columns == ["station_code", "numbikesavailable", "nearest_code", "distance_m"]
    assert_same(out.select("station_code", "numbikesavailable", F.round("distance_m", 3).alias("distance_m")), duck(data_dir), NEAREST_AVAILABLE_STATION)


def test_nearest_over_the_globe(spark):
    rng = np.random.default_rng(3)
    places = [(f"s{i:03}", int(rng.integers(0, 3)), float(rng.uniform(-180, 180)), float(np.degrees(np.arcsin(rng.uniform(-1, 1))))) for i in range(150)]
    places += [("east", 1, 179.9999, 0.0), ("west", 0, -179.9999, 0.0), ("pole", 0, 12.0, 90.0), ("twin", 1, 179.9999, 0.0), ("none", None, 2.3, 48.8)]
    frame = spark.createDataFrame(places, "station_code string, numbikesavailable long, lon double, lat double")
    got = {r.station_code: r for r in nearby.nearest_available(frame).collect()}
    xyz = {c: np.array([np.cos(np.radians(la)) * np.cos(np.radians(lo)), np.cos(np.radians(la)) * np.sin(np.radians(lo)), np.sin(np.radians(la))]) for c, _, lo, la in places}
    for code, *_ in places:
        far = {c: 2 * nearby.EARTH_M * np.arcsin(min(1, np.linalg.norm(xyz[code] - xyz[c]) / 2)) for c, n, *_ in places if c != code and (n or 0) >= 1}
        assert got[code].distance_m == pytest.approx(min(far.values()), abs=0.01)
        assert far[got[code].nearest_code] == pytest.approx(min(far.values()), abs=0.01)
    assert got["east"].nearest_code == "twin" and got["east"].distance_m == 0 and got["west"].distance_m < 30
    alone = nearby.nearest_available(frame.where("station_code in ('east', 'none')"))
    assert {r.station_code: r.nearest_code for r in alone.collect()} == {"east": None, "none": "east"}
    assert nearby.nearest_available(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_walk_access_by_brute_force(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    b = Q.Build(spark, data_dir)
    stations = nearby.located_stations(b.raw, b.codes, [])
    pairs = stations.crossJoin(b.t.walk_areas.where("geom is not null")).where(geo.within(F.struct("lon", "lat"), F.col("geom"))).select("area_id", "station_code").toPandas()
    slots = Q.asof_join(spark, data_dir).select("station_code", "normalized_time").distinct().toPandas()
    hours = sorted(slots["normalized_time"].unique())[-168:]
    every = Q.asof_resample(b.codes, b.status, "station_code", "update_time", ["numbikesavailable"], Q.span_grid(b.raw)).toPandas()
    served = every[(every["numbikesavailable"] >= 1) & every["normalized_time"].isin(hours)].groupby("station_code")["normalized_time"].agg(set).to_dict()
    inside = pairs.groupby("area_id")["station_code"].agg(list).to_dict()
    out = Q.walk_access(spark, data_dir).collect()
    assert len(out) == b.t.walk_areas.count() and any(r.station_count for r in out)
    for r in out:
        there = inside.get(r.area_id, [])
        with_bikes = set().union(*[served.get(s, set()) for s in there])
        assert (r.station_count, r.hours_without_bikes) == (len(there), len(hours) - len(with_bikes))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_last_value(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    out = Q.bike_forecast(spark, data_dir).toPandas()
    slots = Q.asof_join(spark, data_dir).toPandas()
    as_of = slots["normalized_time"].max() - timedelta(hours=24)
    now = slots[(slots["normalized_time"] == as_of) & slots["numbikesavailable"].notna()].set_index("station_code")["numbikesavailable"]
    assert sorted(out["station_code"]) == sorted([*now.index] * 24) and (out["forecast_bikes"] >= 0).all()
    assert set(out["normalized_time"]) == {as_of + timedelta(hours=h) for h in range(1, 25)}
    known = out.dropna(subset=["actual_bikes"])
    miss = lambda guess: (guess - known["actual_bikes"]).abs().mean()
    assert miss(known["forecast_bikes"]) < 0.95 * miss(known["station_code"].map(now))


def test_later_rows_change_no_forecast(spark, sf_small, scratch):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{sf_small}/station_snapshots.parquet")
    newest = raw.agg(F.max("ingest_time")).first()[0]
    late = F.col("ingest_time") > F.date_trunc("hour", F.lit(newest)) - F.expr("INTERVAL 24 HOURS")
    raw.withColumn("numbikesavailable", F.when(late, 99).otherwise(F.col("numbikesavailable"))).write.parquet(f"{scratch}/station_snapshots.parquet")
    guesses = [{(r.station_code, r.normalized_time): r.forecast_bikes for r in Q.bike_forecast(spark, d).collect()} for d in (sf_small, scratch)]
    assert guesses[0].keys() == guesses[1].keys() and all(guesses[1][k] == pytest.approx(v) for k, v in guesses[0].items())


def test_every_profile_is_nearest_to_its_own_group(spark, sf_mid):
    out = Q.station_rhythms(spark, sf_mid)
    slots = Q.asof_resample(Q.Build(spark, sf_mid).codes, Q.Build(spark, sf_mid).status, "station_code", "update_time", ["numbikesavailable", "numdocksavailable"], Q.span_grid(Q.Build(spark, sf_mid).raw))
    rows = out.join(outlook.day_profiles(slots), "station_code").toPandas()
    profile, own = np.stack(rows["profile"]), np.stack(rows["group_profile"])
    groups = {g: np.stack(p["profile"]).mean(0) for g, p in rows.groupby("group_id")}
    assert set(groups) == {1, 2, 3, 4, 5} and np.allclose(profile.mean(1), 0)
    far = np.stack([np.linalg.norm(profile - groups[g], axis=1) for g in sorted(groups)])
    assert np.allclose(own, np.stack([groups[g] for g in rows["group_id"]]))
    assert (far[rows["group_id"] - 1, range(len(rows))] <= far.min(0) + 1e-9).all()


def test_few_profiles_make_few_groups(spark):
    flat, wave = [0.0] * 24, [0.5, -0.5] * 12
    rows = spark.createDataFrame([("a", flat), ("b", wave), ("c", flat)], "station_code string, profile array<double>")
    group = {r.station_code: (r.group_id, r.group_profile) for r in outlook.rhythm_groups(rows).collect()}
    assert group["a"] == group["c"] != group["b"] and group["b"][1] == wave
    assert outlook.rhythm_groups(rows.limit(1)).count() == 1 and outlook.rhythm_groups(rows.limit(0)).count() == 0


def test_only_stations_that_stop_alone_are_stuck(spark):
    start = datetime(2026, 10, 20)
    rng = np.random.default_rng(1)

    def feed(still_from):  # made-up counts; the hours from which each station's stand still
        rows = []
        for s in range(30):
            bikes = 5
            for h in range(96):
                bikes = bikes if h >= still_from(s) else int(rng.integers(0, 20))
                rows += [(f"s{s}", bikes, 20 - bikes, start + timedelta(hours=h))] * (2 if h % 5 == 0 else 1)
        return spark.createDataFrame(rows, "stationcode string, numbikesavailable long, numdocksavailable long, ingest_time timestamp")

    codes = spark.createDataFrame([(f"s{s}",) for s in range(30)], "station_code string")
    stuck = lambda raw: {r.station_code for r in outlook.stuck_stations(raw, codes).collect() if r.stuck}
    assert stuck(feed(lambda s: 70 if s < 3 else 99)) == {"s0", "s1", "s2"}
    assert stuck(feed(lambda s: 70)) == set()  # a quiet day for all
    assert stuck(feed(lambda s: 0 if s < 3 else 99)) == set()  # these never moved
    assert outlook.stuck_stations(feed(lambda s: 99).limit(0), codes).count() == 0


def plain_moves(give, take, metres):
    """The least metres that place every bike of the smaller side, by cancelling cycles in a plain search for cheaper paths."""
    count = min(sum(give), sum(take))
    n, m = len(give), len(take)
    edges = []  # start, end, room, cost; an edge and its reverse stand side by side
    add = lambda a, b, room, cost: edges.extend(([a, b, room, cost], [b, a, 0, -cost]))
    for i in range(n):
        add(n + m, i, give[i], 0)
        for j in range(m):
            add(i, n + j, count, metres[i][j])
    for j in range(m):
        add(n + j, n + m + 1, take[j], 0)
    spent = 0
    for _ in range(count):
        far, by = {n + m: 0}, {}
        while True:
            changed = False
            for k, (a, b, room, cost) in enumerate(edges):
                if room and a in far and far[a] + cost < far.get(b, float("inf")) - 1e-6:
                    far[b], by[b], changed = far[a] + cost, k, True
            if not changed:
                break
        spent, at = spent + far[n + m + 1], n + m + 1
        while at != n + m:
            edges[by[at]][2] -= 1
            edges[by[at] ^ 1][2] += 1
            at = edges[by[at]][0]
    return spent


@pytest.mark.parametrize("full_share, block", [(0.3, 400), (0.7, 400), (0.5, 12)])
def test_little_driving(spark, full_share, block):
    rng = np.random.default_rng(7)
    counts = lambda: (int(rng.integers(8, 16)), 1) if rng.random() < full_share else (int(rng.integers(0, 2)), int(rng.integers(8, 16)))
    stations = [(f"s{i}", float(rng.uniform(2.25, 2.4)), float(rng.uniform(48.8, 48.9)), *counts()) for i in range(40)]
    odd = [("half", 2.3, 48.8, 5, 5), ("none", 2.3, 48.8, 0, 0), ("unknown", 2.3, 48.8, None, 9), ("below", 2.3, 48.8, -1, 9), ("edge", 2.3, 48.8, 8, 2)]
    frame = spark.createDataFrame(stations + odd, "station_code string, lon double, lat double, numbikesavailable long, numdocksavailable long")
    out = rebalancing.plan(frame, block).toPandas()
    over = {c: b - (b + d) // 2 for c, _, _, b, d in stations}
    place = {c: np.radians([lon, lat]) for c, lon, lat, *_ in stations}
    give, take = {c: o for c, o in over.items() if o > 0}, {c: -o for c, o in over.items() if o < 0}

    def metres(a, b):
        (x1, y1), (x2, y2) = place[a], place[b]
        return nearby.EARTH_M * np.arccos(min(1, np.sin(y1) * np.sin(y2) + np.cos(y1) * np.cos(y2) * np.cos(x1 - x2)))

    assert not out.duplicated(["from_code", "to_code"]).any() and (out["bikes"] >= 1).all()
    assert out["bikes"].sum() == min(sum(give.values()), sum(take.values()))
    assert all(n <= give[c] for c, n in out.groupby("from_code")["bikes"].sum().items())
    assert all(n <= take[c] for c, n in out.groupby("to_code")["bikes"].sum().items())
    assert all(r.distance_m == pytest.approx(metres(r.from_code, r.to_code), abs=0.1) for r in out.itertuples())
    least = plain_moves(list(give.values()), list(take.values()), [[metres(a, b) for b in take] for a in give])
    assert (out["bikes"] * out["distance_m"]).sum() <= least * (1.0001 if block == 400 else 1.1)


def test_nothing_to_rebalance(spark):
    schema = "station_code string, lon double, lat double, numbikesavailable long, numdocksavailable long"
    assert rebalancing.plan(spark.createDataFrame([], schema)).count() == 0
    assert rebalancing.plan(spark.createDataFrame([("a", 2.3, 48.8, 9, 0), ("b", 2.3, 48.8, 5, 5)], schema)).count() == 0
    twins = rebalancing.plan(spark.createDataFrame([("a", 2.3, 48.8, 9, 0), ("b", 2.3, 48.8, 0, 3)], schema)).collect()
    assert [tuple(r) for r in twins] == [("a", "b", 1, 0.0)]
