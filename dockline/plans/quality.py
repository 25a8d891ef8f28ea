"""Data-quality checks and the landing audit.

Checks return their failing rows (``duplicates``, ``nulls``); the report runs
the five declared checks after a build and gives one row per check with its
failure count. The landing audit inspects file footers (column names and row
counts) so that a load never opens a file that would fail or be misread: Spark
reads a missing column as null, and one corrupt file fails a whole scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions.scalar import base_name, ts_lit
from dockline.schemas import FEED_COLUMNS


def duplicates(df: DataFrame, columns: Sequence[str], alias: str = "occurrences") -> DataFrame:
    """Key values with no null part that occur in more than one row, with their count."""
    cols = list(columns)
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return df.where(complete).groupBy(*cols).agg(F.count(F.lit(1)).alias(alias)).where(F.col(alias) > 1)


def nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a null in at least one required column."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def _check(name: str, failures: DataFrame) -> DataFrame:
    return failures.select(F.lit(name).alias("check_name"), F.col("failures").cast("long"))


def run_checks(codes: DataFrame, status: DataFrame, info: DataFrame, districts: DataFrame) -> DataFrame:
    """The five declared checks: one row per check with its failure count (0 passes).

    Each check is one aggregate over its model; the five are unioned into one job.
    """
    dup = (
        codes.where(F.col("station_code").isNotNull())
        .groupBy("station_code")
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    checks = [
        _check("unique_station_code", dup),
        _check("not_null_station_code", codes.agg(F.count_if(F.col("station_code").isNull()).alias("failures"))),
        _check("not_null_update_time", status.agg(F.count_if(F.col("update_time").isNull()).alias("failures"))),
        _check(
            "not_null_info_station_code", info.agg(F.count_if(F.col("station_code").isNull()).alias("failures"))
        ),
        _check(
            "not_null_arrondissement_id",
            districts.agg(F.count_if(F.col("arrondissement_id").isNull()).alias("failures")),
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def freshness(raw: DataFrame, as_of: str | datetime) -> DataFrame:
    """Newest load instant and its age in whole seconds at ``as_of`` (rounded down)."""
    newest = raw.agg(F.max("ingest_time").alias("newest_ingest_time"))
    age_us = F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("newest_ingest_time"))
    return newest.select("newest_ingest_time", F.floor(age_us / F.lit(1_000_000)).cast("long").alias("age_seconds"))


def missing_feed_columns(footer_columns: str = "footer_columns"):
    """Feed columns absent from a footer's column list, in feed order; null when unreadable."""
    cols = F.col(footer_columns)
    feed = F.array(*[F.lit(c) for c in FEED_COLUMNS])
    return F.when(cols.isNotNull(), F.filter(feed, lambda c: ~F.array_contains(cols, c)))


def audit_files(listing: DataFrame) -> DataFrame:
    """One row per landed file: ``file_name, problem, missing_columns``.

    ``problem`` is 'unreadable' (no footer), 'missing_columns', 'empty' (zero
    rows) or null. Extra columns are not a problem.
    """
    missing = missing_feed_columns()
    problem = (
        F.when(F.col("footer_columns").isNull(), F.lit("unreadable"))
        .when(F.size(missing) > 0, F.lit("missing_columns"))
        .when(F.col("footer_rows") == 0, F.lit("empty"))
    )
    return listing.select(base_name(F.col("path")).alias("file_name"), problem.alias("problem"), missing.alias("missing_columns"))


def load_errors(listing: DataFrame) -> DataFrame:
    """Landed files a load must not read: ``file_name, error_message``.

    'unreadable file' without a footer; 'missing columns: a, b' (feed order)
    when feed columns are absent.
    """
    missing = missing_feed_columns()
    error = F.when(F.col("footer_columns").isNull(), F.lit("unreadable file")).when(
        F.size(missing) > 0, F.concat(F.lit("missing columns: "), F.array_join(missing, ", "))
    )
    return listing.select(base_name(F.col("path")).alias("file_name"), error.alias("error_message")).where(
        F.col("error_message").isNotNull()
    )


def load_gaps(raw: DataFrame) -> DataFrame:
    """Whole hours between the first and the last load with no load at all: ``hour``.

    The span's hours are generated from the two bounds (one row per hour of the
    span, a size known from the bounds) and anti-joined with the loaded hours.
    """
    loaded = raw.select(F.date_trunc("hour", F.col("ingest_time")).alias("hour")).distinct()
    bounds = raw.agg(
        F.date_trunc("hour", F.min("ingest_time")).alias("lo"), F.date_trunc("hour", F.max("ingest_time")).alias("hi")
    )
    hours = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    return hours.join(loaded, "hour", "left_anti")


SNAPSHOT_STAMP = r"(\d{14})\.parquet$"


def late_loads(raw: DataFrame, tz: str = "Europe/Paris", min_lag_minutes: float = 60.0) -> DataFrame:
    """Files first loaded at least ``min_lag_minutes`` after the instant their name records.

    The name holds the landing instant as wall time in ``tz``; the lag is from
    that instant to the file's first ``ingest_time``. Columns: ``file_name,
    named_time, first_ingest_time, lag_minutes``.
    """
    first = raw.groupBy("file_name").agg(F.min("ingest_time").alias("first_ingest_time"))
    stamp = F.regexp_extract(F.col("file_name"), SNAPSHOT_STAMP, 1)
    wall = F.to_timestamp(F.when(stamp != "", stamp), "yyyyMMddHHmmss")
    named = F.to_utc_timestamp(wall, tz)
    lag = (F.unix_micros(F.col("first_ingest_time")) - F.unix_micros(F.col("named_time"))) / F.lit(60_000_000.0)
    return (
        first.select("file_name", named.alias("named_time"), "first_ingest_time")
        .withColumn("lag_minutes", lag)
        .where(F.col("lag_minutes") >= F.lit(min_lag_minutes))
    )


def station_lifecycle(raw: DataFrame) -> DataFrame:
    """Per station: first and last load, hours missing in between and loaded hours since.

    Tells retired stations from feed dropouts. Only the first load of a file
    counts, and only hours in which anything was loaded, so a loader outage is
    held against no station. Columns: ``station_code, first_load, last_load,
    missing_hours, hours_since_last``.

    Loaded hours are numbered once (one row per hour of the span), so gaps are
    differences of numbers and no station's hours are enumerated.
    """
    loads = raw.groupBy("file_name").agg(F.min("ingest_time").alias("loaded"))
    hours = loads.where("loaded is not null").select(F.date_trunc("hour", "loaded").alias("hour")).distinct()
    numbered = hours.select("hour", F.row_number().over(Window.orderBy("hour")).alias("number"), F.count("*").over(Window.partitionBy()).alias("all_hours"))
    first = raw.select("stationcode", "file_name", "ingest_time").join(loads, "file_name").where("ingest_time = loaded")
    seen = first.groupBy("stationcode", F.date_trunc("hour", "ingest_time").alias("hour")).agg(
        F.min("ingest_time").alias("first_load"), F.max("ingest_time").alias("last_load")
    )
    last = F.max("number")
    return (
        seen.join(numbered, "hour")
        .groupBy(F.col("stationcode").alias("station_code"))
        .agg(
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            (last - F.min("number") + 1 - F.count("*")).alias("missing_hours"),
            (F.max("all_hours") - last).alias("hours_since_last"),
        )
    )


def registry_backlog(registry: DataFrame, raw: DataFrame, as_of: str | datetime) -> DataFrame:
    """Per hourly load run: registered files still pending, failed, and loaded late.

    One row for each hour from the first registration to ``as_of``. A file is
    pending from its registration until it is loaded or its registry entry is
    closed; it is late if it was loaded an hour or more after registration.
    Columns: ``run_hour, pending_files, failed_files, late_files``.

    Each file changes the counts in a few hours, and a running total over the
    hours gives those pending, so files are never paired with hours.
    """
    state = F.col("process_status")
    names = registry.where("file_name is not null and ingestion_timestamp is not null").groupBy("file_name").agg(
        F.min("ingestion_timestamp").alias("registered"),
        F.min("last_updated").alias("updated"),
        (F.count_if(state == "PENDING") > 0).alias("open"),
        (F.count_if(state == "FAILED") > 0).alias("failed"),
    )
    files = names.join(raw.groupBy("file_name").agg(F.min("ingest_time").alias("loaded")), "file_name", "left").withColumn(
        "closed", F.when(F.col("loaded").isNull() & ~F.col("open"), F.coalesce("updated", "registered"))
    )
    gone = F.coalesce("loaded", "closed")

    def change(when: Column, pending: int = 0, failed: int = 0, late: int = 0) -> Column:
        counts = {"pending": pending, "failed": failed, "late": late}
        return F.struct(F.date_trunc("hour", when).alias("run_hour"), *[F.lit(n).alias(k) for k, n in counts.items()])

    changes = files.select(
        F.inline(
            F.array(
                change(F.col("registered"), pending=1),
                change(F.when(gone.isNotNull(), F.greatest(gone, "registered")), pending=-1),
                change(F.when(F.col("failed"), F.col("closed")), failed=1),
                change(F.when(F.col("loaded") >= F.col("registered") + F.expr("INTERVAL 1 HOUR"), F.col("loaded")), late=1),
            )
        )
    )
    totals = changes.groupBy("run_hour").agg(*[F.sum(c).alias(c) for c in ("pending", "failed", "late")])
    span = names.agg(F.date_trunc("hour", F.min("registered")).alias("lo")).where(F.col("lo") <= ts_lit(as_of))
    hours = span.select(F.explode(F.sequence("lo", F.date_trunc("hour", ts_lit(as_of)), F.expr("INTERVAL 1 HOUR"))).alias("run_hour"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return hours.join(totals, "run_hour", "left").select(
        "run_hour",
        count(F.sum("pending").over(Window.orderBy("run_hour"))).alias("pending_files"),
        count(F.col("failed")).alias("failed_files"),
        count(F.col("late")).alias("late_files"),
    )
