"""Physical plans: filters reach the scan, the models stay in the JVM, the resample has no join."""

from pyspark.sql import functions as F

from dockline import queries as Q
from dockline.functions.timegrid import trailing_grid
from dockline.operators.relational import installed_in
from dockline.plans import models as m
from dockline.plans.daily import new_status_rows
from dockline.session import run_folder
from dockline.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_city_filter_reaches_the_scan(spark, sf_small):
    raw = Q.Inputs(spark, sf_small).station_snapshots
    text = plan(installed_in(raw))
    assert "PushedFilters: [IsNotNull(is_installed), IsNotNull(nom_arrondissement_communes), EqualTo(is_installed,OUI)" in text


def test_column_pruning_on_codes(spark, sf_small):
    text = plan(Q.station_codes(spark, sf_small))
    assert "ReadSchema: struct<stationcode:string,is_installed:string,duedate:timestamp,nom_arrondissement_communes:string>" in text


def test_high_water_mark_is_pushed_as_literal(spark, sf_small):
    b = Q.Build(spark, sf_small)
    from datetime import datetime

    text = plan(new_status_rows(b.raw, b.codes, datetime(2026, 10, 24, 0, 0)))
    assert "GreaterThan(ingest_time," in text


def test_models_run_without_python(spark, sf_small):
    b = Q.Build(spark, sf_small)
    for df in (b.codes, b.info, b.status, b.districts, b.pairs, b.counts, b.density, b.hourly()):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES), text[:500]


def test_resample_has_no_inequality_join(spark, sf_small):
    b = Q.Build(spark, sf_small)
    keys = b.raw.select(F.col("stationcode").alias("station_code")).distinct()
    text = plan(m.status_grid(m.conform_status(b.raw), keys, trailing_grid(Q.AS_OF)))
    assert "NestedLoopJoin" not in text and "Cartesian" not in text
    joins = [line for line in text.splitlines() if "Join" in line]
    assert all("LeftSemi" in line for line in joins)
    assert "Window" in text


def test_a_busy_day_is_spread_over_tasks(spark):
    """Rows of a single day, more than a task should take, are written by several tasks."""
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        path = run_folder(spark, "busy-day")
        rows = spark.range(0, 200_000, 1, 8).select("id", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 60).alias("at"))
        tables.write_by_day(rows, path, "at")
        stored = spark.read.parquet(path)
        assert stored.count() == 200_000
        assert len(stored.inputFiles()) > 1
    finally:
        spark.conf.set(size, before)
