"""Stored tables: reruns change nothing, only touched days are rewritten, versions never overwrite."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dockline import queries as Q
from dockline.functions.timegrid import trailing_grid
from dockline.plans import daily, ingest
from dockline.plans import models as m
from dockline.plans import registry as reg
from dockline.schemas import HOURLY_SCHEMA, REGISTRY_SCHEMA, STATUS_SCHEMA
from dockline.sources import tables


def _status(spark, rows):
    return spark.createDataFrame([(c, b, 1, datetime.fromisoformat(t)) for c, b, t in rows], STATUS_SCHEMA)


def test_write_by_day_leaves_other_days(spark, scratch):
    path = f"{scratch}/status"
    tables.write_by_day(_status(spark, [("a", 1, "2026-10-01 10:00:00"), ("a", 2, "2026-10-02 10:00:00")]), path, "update_time")
    tables.write_by_day(_status(spark, [("b", 3, "2026-10-02 11:00:00")]), path, "update_time")
    got = {(r[0], r[1]) for r in tables.read_by_day(spark, path, STATUS_SCHEMA).collect()}
    assert got == {("a", 1), ("b", 3)}


def test_merge_days_rewrites_touched_days_and_is_idempotent(spark, scratch):
    path = f"{scratch}/status"
    tables.write_by_day(_status(spark, [("a", 1, "2026-10-01 10:00:00"), ("a", 2, "2026-10-02 10:00:00")]), path, "update_time")
    before = {f for f in tables.stored_files(spark, path, STATUS_SCHEMA) if "day=2026-10-01" in f}
    source = _status(spark, [("a", 5, "2026-10-02 10:00:00"), ("b", 6, "2026-10-02 12:00:00")])
    keys = ["station_code", "update_time"]
    once = sorted(tables.merge_days(spark, path, source, keys, "update_time", STATUS_SCHEMA, scratch).collect())
    after = {f for f in tables.stored_files(spark, path, STATUS_SCHEMA) if "day=2026-10-01" in f}
    assert before == after
    assert {(r[0], r[1]) for r in once} == {("a", 1), ("a", 5), ("b", 6)}
    twice = sorted(tables.merge_days(spark, path, source, keys, "update_time", STATUS_SCHEMA, scratch).collect())
    assert once == twice


def test_merge_days_on_a_new_table(spark, scratch):
    source = _status(spark, [("a", 5, "2026-10-02 10:00:00")])
    out = tables.merge_days(spark, f"{scratch}/fresh", source, ["station_code", "update_time"], "update_time", STATUS_SCHEMA, scratch)
    assert out.count() == 1


def test_conflicting_merge_leaves_the_table_untouched(spark, scratch):
    path = f"{scratch}/status"
    tables.write_by_day(_status(spark, [("a", 1, "2026-10-02 10:00:00")]), path, "update_time")
    source = _status(spark, [("a", 5, "2026-10-02 10:00:00"), ("a", 6, "2026-10-02 10:00:00")])
    try:
        tables.merge_days(spark, path, source, ["station_code", "update_time"], "update_time", STATUS_SCHEMA, scratch)
        raise AssertionError("the merge should have failed")
    except Exception as exc:
        assert "conflicting source rows" in str(exc)
    assert [(r[0], r[1]) for r in tables.read_by_day(spark, path, STATUS_SCHEMA).collect()] == [("a", 1)]


def test_two_daily_runs_give_49_slots(spark, sf_mid, scratch):
    b = Q.Build(spark, sf_mid)
    path = f"{scratch}/hourly"
    keys = ["station_code", "normalized_time"]
    for as_of in ("2026-10-24 20:30:00", "2026-10-25 20:30:00"):
        fresh = m.status_hourly(b.status, b.pairs, trailing_grid(as_of))
        out = tables.merge_days(spark, path, fresh, keys, "normalized_time", HOURLY_SCHEMA, scratch)
    per_station = {r[0]: r[1] for r in out.groupBy("station_code").count().collect()}
    assert set(per_station.values()) == {49}


def test_materialize_twice_leaves_one_copy(spark, sf_small, scratch):
    dim = Q.Build(spark, sf_small).districts
    tables.materialize(dim, f"{scratch}/d")
    assert tables.materialize(dim, f"{scratch}/d").count() == dim.count()


def test_registry_is_created_only_when_absent(spark, scratch):
    path = f"{scratch}/registry"
    assert reg.open_registry(spark, path).count() == 0
    row = spark.createDataFrame([("a.parquet", "PENDING", datetime(2026, 10, 25), None, "")], REGISTRY_SCHEMA)
    reg.save_registry(spark, row, path)
    assert reg.open_registry(spark, path).count() == 1


def test_bootstrap_rerun_changes_nothing(spark, sf_small, scratch):
    t = Q.Inputs(spark, sf_small)
    root = f"{scratch}/boot"
    first = sorted(ingest.bootstrap(spark, root, t.districts, t.landing_files, t.pending_snapshots, Q.NOW).collect())
    raw_before = ingest.read_batches(spark, f"{root}/raw_snapshots").count()
    registry_before = sorted(reg.open_registry(spark, f"{root}/file_registry").collect())
    again = sorted(ingest.bootstrap(spark, root, t.districts, t.landing_files, t.pending_snapshots, "2026-10-26 21:00:00").collect())
    assert first == again
    assert raw_before > 0 and ingest.read_batches(spark, f"{root}/raw_snapshots").count() == raw_before
    assert sorted(reg.open_registry(spark, f"{root}/file_registry").collect()) == registry_before
    loaded = {r[0] for r in ingest.read_batches(spark, f"{root}/raw_snapshots").select("file_name").distinct().collect()}
    states = {r["file_name"]: r["process_status"] for r in reg.open_registry(spark, f"{root}/file_registry").collect()}
    assert all(states[n] == "PROCESSED" for n in loaded)
    assert all(r["iso_code"] is not None for r in first)


def test_hourly_ingest_rerun_appends_nothing(spark, sf_mid, scratch):
    t = Q.Inputs(spark, sf_mid)
    registry_path, raw_path = f"{scratch}/registry", f"{scratch}/raw"
    tables.write_version(t.file_registry, registry_path, 1)
    first = ingest.hourly_load(spark, registry_path, t.landing_files, t.pending_snapshots, t.station_snapshots, raw_path, Q.NOW)
    appended = first.rows.count()
    assert appended > 0
    raw_now = t.station_snapshots.unionByName(ingest.read_batches(spark, raw_path))
    second = ingest.hourly_load(spark, registry_path, t.landing_files, t.pending_snapshots, raw_now, raw_path, "2026-10-25 22:00:00")
    assert second.rows.count() == 0
    assert sorted(second.registry.collect()) == sorted(first.registry.collect())
    assert ingest.read_batches(spark, raw_path).count() == appended
    assert reg.pending(first.registry).count() == 0
    assert first.registry.where(F.col("process_status") == "FAILED").where(F.col("error_message") == "").count() == 0


def test_daily_build_stores_what_the_single_jobs_return(spark, sf_mid, scratch):
    daily.daily_build(spark, Q.Build(spark, sf_mid), scratch)
    jobs = {
        "station_info": Q.station_info,
        "district_info": Q.district_info,
        "station_district": Q.station_district,
        "district_counts": Q.district_station_counts,
        "district_density": Q.district_station_density,
        "station_status": Q.station_status_incremental,
        "station_status_hourly": Q.station_status_hourly_upsert,
    }
    for table, job in jobs.items():
        expected = job(spark, sf_mid)
        stored = spark.read.parquet(f"{scratch}/{table}").select(*expected.columns)
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, expected.collect())), table


def test_hourly_ingest_retry_at_the_same_instant(spark, sf_mid, scratch):
    """A scheduler retries with the same load time: after success, and after a stop before the registry update."""
    t = Q.Inputs(spark, sf_mid)
    registry_path, raw_path = f"{scratch}/registry", f"{scratch}/raw"
    tables.write_version(t.file_registry, registry_path, 1)

    def load():
        raw = t.station_snapshots.unionByName(ingest.read_batches(spark, raw_path))
        return ingest.hourly_load(spark, registry_path, t.landing_files, t.pending_snapshots, raw, raw_path, Q.NOW)

    states = sorted(load().registry.collect())
    rows = sorted(ingest.read_batches(spark, raw_path).collect(), key=repr)
    assert rows and load().rows.count() == 0
    tables.write_version(t.file_registry, registry_path, 99)  # as it was before the load
    assert sorted(load().registry.collect()) == states
    assert sorted(ingest.read_batches(spark, raw_path).collect(), key=repr) == rows
