"""The command-line runner lists every job and stores a job's result."""

from dockline import cli


def test_every_job_is_listed():
    names = set(cli.jobs())
    assert {"station_codes", "location_label", "safe_ratio", "daily_transform", "hourly_ingest"} <= names
    assert len(names) >= 75


def test_run_stores_the_result(spark, sf_small, scratch):
    assert cli.main(["area_km2", sf_small, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == 20
