"""The daily build: incremental tables, marts and the declared checks.

Storage under one root folder:

- ``known_stations``: all codes admitted so far, a versioned table (a run adds codes).
- ``admitted_stations``: the codes that the raw rows admit now, replaced as a whole.
- ``station_status``: availability history, partitioned by day of
  ``update_time``; a run appends rows newer than the high-water mark and
  rewrites only the days it touches.
- ``station_info``, ``district_info``, ``station_district``, ``district_counts``,
  ``district_density``: replaced as a whole.
- ``station_status_hourly``: the hourly grid, partitioned by day of
  ``normalized_time``; a run merges its 25 slots on (station, hour).

The high-water mark is read from the newest day partition of the status table
only, and applied to the raw scan as a literal, so Parquet statistics skip
row groups that are entirely older.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions.timegrid import trailing_grid
from dockline.operators.relational import restrict
from dockline.plans import models as m
from dockline.plans import quality as qa
from dockline.schemas import CODES_SCHEMA, HOURLY_SCHEMA, STATUS_SCHEMA
from dockline.sources import tables

STATUS_KEYS = ["station_code", "update_time"]
HOURLY_KEYS = ["station_code", "normalized_time"]


def high_water_mark(spark: SparkSession, path: str, schema, ts_col: str) -> datetime | None:
    """Greatest ``ts_col`` of a day-partitioned table, read from its newest day only."""
    days = tables.stored_days(spark, path, schema)
    if not days:
        return None
    newest = tables.read_by_day(spark, path, schema, keep_day=True).where(F.col("day") == F.lit(days[-1]).cast("date"))
    return newest.agg(F.max(ts_col).alias("mark")).first()["mark"]


def update_codes(spark: SparkSession, build, path: str, seed: bool = False) -> DataFrame:
    """Add newly admitted codes to the stored admitted-codes table as a new version.

    With ``seed``, the known codes of the build's inputs are first stored as
    the table the last run left.
    """
    if seed:
        tables.write_version(build.t.known_stations.select("station_code"), path, 1)
    existing = tables.read_version(spark, path, CODES_SCHEMA)
    merged = m.station_codes(build.raw, existing=existing)
    version = tables.next_version(spark, path, CODES_SCHEMA)
    tables.write_version(merged, path, version)
    return tables.read_version(spark, path, CODES_SCHEMA, version)


def new_status_rows(raw: DataFrame, codes: DataFrame, mark: datetime | None) -> DataFrame:
    """Admitted raw rows loaded strictly after the mark, in the status shape."""
    rows = raw if mark is None else raw.where(F.col("ingest_time") > F.lit(mark))
    return m.conform_status(restrict(rows, codes))


def update_status(spark: SparkSession, build, codes: DataFrame, path: str, staging_root: str, seed: bool = False) -> DataFrame:
    """Append availability rows newer than the stored table's mark and merge them by day.

    Rows at or before the mark are never loaded, even for newly admitted
    stations. New rows sharing a key with different values fail the job.
    """
    if seed:
        tables.write_by_day(build.t.status_history, path, "update_time")
    mark = high_water_mark(spark, path, STATUS_SCHEMA, "update_time")
    fresh = new_status_rows(build.raw, codes, mark)
    return tables.merge_days(spark, path, fresh, STATUS_KEYS, "update_time", STATUS_SCHEMA, staging_root)


def update_hourly(
    spark: SparkSession, build, pairs: DataFrame, path: str, staging_root: str, seed: bool = False, status: DataFrame | None = None
) -> DataFrame:
    """Recompute the daily grid's slots and merge them on (station, hour) into the stored hourly table.

    The slots come from the raw rows of admitted stations (``status``, by default
    the build's), not from the stored status table: that one lacks the rows which
    a station had before it was admitted.
    """
    if seed:
        tables.write_by_day(build.t.hourly_history, path, "normalized_time")
    fresh = m.status_hourly(build.status if status is None else status, pairs, trailing_grid(build.as_of))
    return tables.merge_days(spark, path, fresh, HOURLY_KEYS, "normalized_time", HOURLY_SCHEMA, staging_root)


def daily_build(spark: SparkSession, build, root: str) -> DataFrame:
    """Build every table in order, then run the five declared checks over what was stored.

    The stored state of the last run (known codes, status and hourly tables)
    is seeded from the build's inputs. Attributes, pairs and the grid cover the
    stations that the raw rows admit now, which are stored once for all of them;
    ``known_stations`` also keeps those admitted by earlier runs.
    """
    root = root.rstrip("/")
    codes = update_codes(spark, build, f"{root}/known_stations", seed=True)
    admitted = tables.materialize(build.codes, f"{root}/admitted_stations")
    info = tables.materialize(m.station_info(build.raw, admitted), f"{root}/station_info")
    status = update_status(spark, build, codes, f"{root}/station_status", root, seed=True)
    districts = tables.materialize(m.district_info(build.t.districts), f"{root}/district_info")
    pairs = tables.materialize(m.station_district(admitted, info, districts), f"{root}/station_district")
    counts = tables.materialize(m.station_counts(pairs), f"{root}/district_counts")
    tables.materialize(m.station_density(counts, districts), f"{root}/district_density")
    observed = m.station_status(build.raw, admitted)
    update_hourly(spark, build, pairs, f"{root}/station_status_hourly", root, seed=True, status=observed)
    return qa.run_checks(codes, status, info, districts)
