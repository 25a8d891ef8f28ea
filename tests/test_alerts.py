"""Alerts raised while the stream runs, and the record that late rows correct."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from dockline.schemas import RAW_SCHEMA
from dockline.streaming.alerts import AlertStream

START = datetime(2026, 10, 1)


def at(minutes):
    return START + timedelta(minutes=minutes)


def land(spark, folder, name, seen):
    """One file of made-up observations: (station, minute of the update, bikes)."""
    os.makedirs(folder, exist_ok=True)
    rows = [
        (c, "n", "OUI", 10, 9, b, 1, 0, "OUI", "OUI", None if m is None else at(m), {"lon": 2.3, "lat": 48.8}, "Paris", "75056", None, name, START)
        for c, m, b in seen
    ]
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted((r.station_code, *((t - START).total_seconds() / 60 if t else None for t in r[1:])) for r in df.collect())


def test_one_alert_per_spell_over_batches_restarts_and_late_rows(spark, scratch):
    source, root = f"{scratch}/raw", f"{scratch}/stream"
    job = lambda: AlertStream(spark, source, root)
    land(spark, source, "f1", [("a", 0, 3), ("a", 10, 0), ("b", 0, 0), ("b", 5, None), ("b", None, 0)])
    job().run()
    assert rows(job().alerts()) == [] and rows(job().result()) == []

    land(spark, source, "f2", [("a", 40, 0), ("a", 40, 0), ("b", 29, 0)])
    job().run()
    assert rows(job().alerts()) == [("a", 10, 40, None)]

    # the spell goes on, over many hours: no second alert, also after a restart with nothing new
    land(spark, source, "f3", [("a", 900, 0), ("b", 31, 2)])
    job().run()
    job().run()
    land(spark, source, "f4", [("a", 1900, 0), ("a", 1910, 1), ("a", 1950, 0), ("a", 1990, 0)])
    job().run()
    assert rows(job().alerts()) == [("a", 10, 40, None), ("a", 1950, 1990, None)]
    assert rows(job().result()) == [("a", 10, 40, 1910), ("a", 1950, 1990, None)]

    # late rows split one spell and withdraw another; a later file corrects a count
    land(spark, source, "f5", [("a", 600, 4), ("a", 1970, 1), ("b", 31, 0)])
    job().run()
    assert rows(job().result()) == [("a", 10, 40, 600), ("a", 900, 1900, 1910), ("b", 0, 31, None)]
    assert len(rows(job().alerts())) == 3 and rows(job().alerts())[-1][:3] == ("b", 0, 31)


def test_order_and_size_of_batches_leave_no_trace(spark, sf_small, scratch):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{sf_small}/station_snapshots.parquet")
    raw.union(raw.sample(0.1, seed=1)).repartition(5, F.rand(2)).write.parquet(f"{scratch}/raw")
    results = []
    for source, root, files in ((f"{sf_small}/station_snapshots.parquet", "one", None), (f"{scratch}/raw", "mixed", 2)):
        job = AlertStream(spark, source, f"{scratch}/{root}")
        job.run(files)
        results.append(rows(job.result()))
    assert results[0] and results[0] == results[1]


def test_a_repeated_batch_raises_the_same_alerts(spark, scratch):
    job = AlertStream(spark, f"{scratch}/raw", f"{scratch}/stream")
    land(spark, f"{scratch}/raw", "f1", [("a", 0, 0), ("a", 30, 0)])
    job.run()
    batch = spark.createDataFrame([("a", at(60), "f2", 1), ("a", at(70), "f2", 0), ("a", at(100), "f2", 0)], "station_code string, duedate timestamp, file_name string, numbikesavailable long")
    for _ in range(2):
        job._raise_alerts(batch, 1)
    assert rows(job.alerts()) == [("a", 0, 30, None), ("a", 70, 100, None)]
