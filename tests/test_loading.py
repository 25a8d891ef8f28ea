"""The landing listing, the audit and the hourly load over real files written by the test."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dockline.plans import ingest
from dockline.plans import quality as qa
from dockline.plans import registry as reg
from dockline.schemas import FEED_COLUMNS, RAW_SCHEMA
from dockline.sources import tables
from dockline.sources.landing import land, list_landing, read_landed


def _feed_table(n, drop=None, extra=False, code="s"):
    cols = {}
    for c in FEED_COLUMNS:
        if c == drop:
            continue
        if c in ("capacity", "numdocksavailable", "numbikesavailable", "mechanical", "ebike"):
            cols[c] = pa.array([5] * n, pa.int64())
        elif c == "duedate":
            cols[c] = pa.array([datetime(2026, 10, 25, 20, 0)] * n, pa.timestamp("us", tz="UTC"))
        elif c == "coordonnees_geo":
            cols[c] = pa.array([{"lon": 2.3, "lat": 48.8}] * n, pa.struct([("lon", pa.float64()), ("lat", pa.float64())]))
        elif c == "stationcode":
            cols[c] = pa.array([f"{code}{i}" for i in range(n)], pa.string())
        else:
            cols[c] = pa.array(["OUI"] * n, pa.string())
    if extra:
        cols["something_new"] = pa.array(["x"] * n, pa.string())
    return pa.table(cols)


def _land(folder):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(_feed_table(3, code="g"), f"{folder}/good_1.parquet")
    pq.write_table(_feed_table(2, extra=True, code="h"), f"{folder}/good_2.parquet")
    pq.write_table(_feed_table(0), f"{folder}/empty.parquet")
    pq.write_table(_feed_table(2, drop="coordonnees_geo"), f"{folder}/no_point.parquet")
    # a truncated file, made up for the test: the first bytes of a valid file
    with open(f"{folder}/good_1.parquet", "rb") as fh:
        head = fh.read(200)
    with open(f"{folder}/corrupt.parquet", "wb") as fh:
        fh.write(head)


def test_listing_reads_footers(spark, scratch):
    folder = f"{scratch}/landing"
    _land(folder)
    listing = {os.path.basename(r["path"]): r for r in list_landing(spark, folder).collect()}
    assert set(listing) == {"good_1.parquet", "good_2.parquet", "empty.parquet", "no_point.parquet", "corrupt.parquet"}
    assert listing["good_1.parquet"]["footer_rows"] == 3
    assert listing["corrupt.parquet"]["footer_columns"] is None and listing["corrupt.parquet"]["footer_rows"] is None
    audit = {r["file_name"]: (r["problem"], r["missing_columns"]) for r in qa.audit_files(list_landing(spark, folder)).collect()}
    assert audit["good_1.parquet"] == (None, [])
    assert audit["good_2.parquet"] == (None, [])
    assert audit["empty.parquet"] == ("empty", [])
    assert audit["no_point.parquet"] == ("missing_columns", ["coordonnees_geo"])
    assert audit["corrupt.parquet"] == ("unreadable", None)


def test_hourly_load_states_and_replay(spark, scratch):
    folder = f"{scratch}/landing"
    _land(folder)
    listing = list_landing(spark, folder)
    root = f"{scratch}/store"
    registry_path, raw_path = f"{root}/file_registry", f"{root}/raw"
    reg.open_registry(spark, registry_path)

    def landed_rows():
        files = [f"{folder}/good_1.parquet", f"{folder}/good_2.parquet", f"{folder}/empty.parquet"]
        from dockline.schemas import FEED_SCHEMA

        return spark.read.schema(FEED_SCHEMA).parquet(*files).withColumn(
            "file_name", F.element_at(F.split(F.input_file_name(), "/"), -1)
        )

    empty_raw = spark.createDataFrame([], RAW_SCHEMA)
    first = ingest.hourly_load(spark, registry_path, listing, landed_rows(), empty_raw, raw_path, "2026-10-25 21:00:00")
    rows = first.rows.collect()
    assert len(rows) == 5
    states = {r["file_name"]: (r["process_status"], r["error_message"]) for r in first.registry.collect()}
    assert states["good_1.parquet"][0] == "PROCESSED" and states["good_2.parquet"][0] == "PROCESSED"
    assert states["empty.parquet"][0] == "PROCESSED"
    assert states["corrupt.parquet"] == ("FAILED", "unreadable file")
    assert states["no_point.parquet"] == ("FAILED", "missing columns: coordonnees_geo")

    # a replay appends nothing and changes no state
    raw_now = ingest.read_batches(spark, raw_path)
    again = ingest.hourly_load(spark, registry_path, listing, landed_rows(), raw_now, raw_path, "2026-10-25 22:00:00")
    assert again.rows.count() == 0
    assert ingest.read_batches(spark, raw_path).count() == 5
    assert sorted(again.registry.collect(), key=repr) == sorted(first.registry.collect(), key=repr)


def test_two_files_get_their_own_load_times(spark, scratch):
    registry = spark.createDataFrame(
        [("a.parquet", "PENDING", datetime(2026, 10, 25, 19, 0), None, ""), ("b.parquet", "PENDING", datetime(2026, 10, 25, 20, 0), None, "")],
        "file_name string, process_status string, ingestion_timestamp timestamp, last_updated timestamp, error_message string",
    )
    listing = spark.createDataFrame(
        [("x/a.parquet", datetime(2026, 10, 25, 19, 0), 1, FEED_COLUMNS, 1), ("x/b.parquet", datetime(2026, 10, 25, 20, 0), 1, FEED_COLUMNS, 1)],
        "path string, modification_time timestamp, length long, footer_columns array<string>, footer_rows long",
    )
    landed = ingest.add_lineage(
        spark.createDataFrame([("s", "a.parquet"), ("s", "b.parquet")], "stationcode string, file_name string")
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "stationcode" else F.col("stationcode") for f in RAW_SCHEMA.fields[:15]], "file_name"),
        "2026-10-25 21:00:00",
    ).drop("ingest_time")
    _, loadable, _ = ingest.load_plan(registry, listing, spark.createDataFrame([], RAW_SCHEMA), "2026-10-25 21:00:00")
    times = {r["ingest_time"] for r in ingest.stamp_rows(landed, loadable).collect()}
    assert len(times) == 2


def test_versioned_registry_keeps_old_versions(spark, scratch):
    path = f"{scratch}/registry"
    first = reg.open_registry(spark, path)
    assert first.count() == 0
    names = spark.createDataFrame([("a.parquet",)], "file_name string")
    reg.save_registry(spark, reg.register(first, names, "2026-10-25 21:00:00"), path)
    assert reg.open_registry(spark, path).count() == 1
    assert tables.latest_version(spark, path, first.schema) == 1


def test_landing_round_trip(spark, scratch):
    from dockline.sources.landing import land

    rows = spark.createDataFrame(
        [("s1", "a.parquet"), ("s1", "a.parquet"), ("s2", "b.parquet")], "stationcode string, file_name string"
    ).select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "stationcode" else F.col("stationcode") for f in RAW_SCHEMA.fields[:15]], "file_name")
    manifest = {r["file_name"]: r["row_count"] for r in land(rows, f"{scratch}/landing").collect()}
    assert manifest == {"a.parquet": 2, "b.parquet": 1}
    back = read_landed(spark, f"{scratch}/landing", ["a.parquet"])
    assert back.count() == 2 and back.columns == FEED_COLUMNS + ["file_name"]


def test_a_file_with_a_sound_footer_but_bad_data_is_isolated(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(f"{landing}/file_name=good.parquet")
    os.makedirs(f"{landing}/file_name=bad.parquet")
    pq.write_table(_feed_table(4, code="g"), f"{landing}/file_name=good.parquet/part-0.parquet")
    bad_file = f"{landing}/file_name=bad.parquet/part-0.parquet"
    pq.write_table(_feed_table(400, code="b"), bad_file, compression="snappy")
    # deliberately corrupted for the test: zero the first data pages, keep the footer
    with open(bad_file, "r+b") as fh:
        fh.seek(8)
        fh.write(b"\x00" * 2000)
    listing = spark.createDataFrame(
        [
            ("landing/good.parquet", datetime(2026, 10, 25, 20, 0), 1, FEED_COLUMNS, 4),
            ("landing/bad.parquet", datetime(2026, 10, 25, 20, 0), 1, FEED_COLUMNS, 400),
        ],
        "path string, modification_time timestamp, length long, footer_columns array<string>, footer_rows long",
    )
    registry_path = f"{scratch}/registry"
    reg.open_registry(spark, registry_path)
    result = ingest.hourly_load(
        spark, registry_path, listing, None, spark.createDataFrame([], RAW_SCHEMA), f"{scratch}/raw",
        "2026-10-25 21:00:00", landing_dir=landing,
    )
    assert {r["file_name"] for r in result.rows.collect()} == {"good.parquet"}
    states = {r["file_name"]: (r["process_status"], r["error_message"]) for r in result.registry.collect()}
    assert states["good.parquet"][0] == "PROCESSED"
    assert states["bad.parquet"][0] == "FAILED" and states["bad.parquet"][1].startswith("unreadable file")


def test_names_that_never_landed_fail(spark, scratch):
    reg.save_registry(spark, reg.register(reg.open_registry(spark, f"{scratch}/registry"), spark.createDataFrame([("lost.parquet",), ("loaded.parquet",)], "file_name string"), "2026-10-25 20:00:00"), f"{scratch}/registry")
    listing = list_landing(spark, scratch).limit(0)
    raw = spark.createDataFrame([("loaded.parquet",)], "file_name string").select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "file_name" else F.col("file_name") for f in RAW_SCHEMA.fields])
    for now in ("2026-10-25 21:00:00", "2026-10-25 22:00:00"):
        result = ingest.hourly_load(spark, f"{scratch}/registry", listing, raw.drop("ingest_time"), raw, f"{scratch}/raw", now)
        states = {r["file_name"]: (r["process_status"], r["error_message"]) for r in result.registry.collect()}
        assert states == {"lost.parquet": ("FAILED", "file never landed"), "loaded.parquet": ("PROCESSED", "")}
        assert result.rows.count() == 0


def test_landed_snapshots_are_listed_and_loaded(spark, sf_small, scratch):
    pending = spark.read.parquet(f"{sf_small}/pending_snapshots.parquet")
    landing = f"{scratch}/landing"
    land(pending, landing)
    listing = list_landing(spark, landing)
    names = {r[0] for r in pending.select("file_name").distinct().collect()}
    assert {os.path.basename(r["path"]) for r in listing.collect()} == names
    reg.open_registry(spark, f"{scratch}/registry")
    result = ingest.hourly_load(
        spark, f"{scratch}/registry", listing, None, spark.createDataFrame([], RAW_SCHEMA), f"{scratch}/raw",
        "2026-10-25 21:00:00", landing_dir=landing,
    )
    assert result.rows.count() == pending.count()
    assert {r["process_status"] for r in result.registry.collect()} == {"PROCESSED"}
