"""The continuously maintained status history: later barring rows and restarts."""

import os
from datetime import datetime

from compare import duck, duck_rows, spark_rows

from dockline.expected_sql import STREAM_INGEST_SNAPSHOTS
from dockline.schemas import RAW_SCHEMA
from dockline.sources.landing import land
from dockline.streaming import StatusStream, ingest_stream, read_sink


def _row(code, due, ingest, file_name):
    return (
        code, "n", "OUI", 10, 9, 1, 1, 0, "OUI", "OUI", datetime.fromisoformat(due),
        {"lon": 2.3, "lat": 48.8}, "Paris", "75056", None, file_name, datetime.fromisoformat(ingest),
    )


def test_late_barring_row_and_restart(spark, scratch):
    source, root = f"{scratch}/raw", f"{scratch}/stream"
    os.makedirs(source)
    first = [_row("a", "2026-10-01 00:00:00", "2026-10-01 01:00:00", "f1"), _row("b", "2026-10-01 00:00:00", "2026-10-01 01:00:00", "f1")]
    spark.createDataFrame(first, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    job = StatusStream(spark, source, root)
    job.run()
    assert sorted(r["station_code"] for r in job.result().collect()) == ["a", "b"]

    # a later file brings an old qualifying row for b: b is barred from then on
    later = [_row("b", "2024-05-01 00:00:00", "2026-10-01 02:00:00", "f2"), _row("a", "2026-10-01 01:30:00", "2026-10-01 02:00:00", "f2")]
    spark.createDataFrame(later, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    job.run()
    after = sorted((r["station_code"], r["update_time"]) for r in job.result().collect())
    assert [c for c, _ in after] == ["a", "a"]

    # a restart from the checkpoints with nothing new changes nothing
    StatusStream(spark, source, root).run()
    assert sorted((r["station_code"], r["update_time"]) for r in StatusStream(spark, source, root).result().collect()) == after


def test_status_stream_reads_a_table_of_many_files(spark, sf_small, scratch):
    one = f"{sf_small}/station_snapshots.parquet"
    spark.read.parquet(one).repartition(4).write.parquet(f"{scratch}/station_snapshots.parquet")
    results = []
    for source, root in ((one, "one"), (f"{scratch}/station_snapshots.parquet", "many")):
        job = StatusStream(spark, source, f"{scratch}/{root}")
        job.run()
        results.append(sorted(job.result().collect(), key=repr))
    assert results[0] and results[0] == results[1]


def test_files_load_once_over_restarts_and_later_arrivals(spark, sf_mid, scratch):
    pending = spark.read.parquet(f"{sf_mid}/pending_snapshots.parquet")
    listing = spark.read.parquet(f"{sf_mid}/landing_files.parquet")
    names = sorted(r["file_name"] for r in pending.select("file_name").distinct().collect())
    assert len(names) >= 2
    run = lambda: ingest_stream(spark, f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt", listing)
    land(pending.where(pending["file_name"] == names[0]), f"{scratch}/landing")
    run()
    first = read_sink(spark, f"{scratch}/sink").count()
    assert first > 0
    run()
    assert read_sink(spark, f"{scratch}/sink").count() == first
    land(pending.where(pending["file_name"] != names[0]), f"{scratch}/landing")
    run()
    _, got = spark_rows(read_sink(spark, f"{scratch}/sink"))
    _, expected = duck_rows(duck(sf_mid), STREAM_INGEST_SNAPSHOTS)
    assert sorted(got, key=repr) == sorted(expected, key=repr)
