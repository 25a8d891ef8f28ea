"""Stored tables on plain Parquet.

Three layouts:

- **Replaced tables** (dimensions, marts): overwritten as a whole.
- **Day-partitioned tables** (status history, hourly status): partitioned by
  the UTC calendar day of a timestamp; a merge rewrites only the days it
  touches, with dynamic partition overwrite. The merged rows are first written
  to a staging folder next to the table and the days are then swapped in from
  there, so the job never overwrites files it is still reading, and a lost
  executor only re-runs tasks against unchanged inputs.
- **Versioned tables** (file registry, admitted codes): every write adds a new
  version partition ``_version=<n>``; readers take the greatest version. A
  table that is read and rewritten in one job thus never overwrites its input.

All layouts assume a single writer per table; a failed run is recovered by
running it again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockline.operators.merge import upsert

DAY = "day"
VERSION = "_version"
_VERSION_RE = re.compile(r"/_version=(\d+)/")
_DAY_RE = re.compile(r"/day=(\d{4}-\d{2}-\d{2})/")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Create or replace a stored table from a query; returns the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_views(views: Mapping[str, DataFrame]) -> list[str]:
    """Publish DataFrames as named relations for SQL readers (session scope)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def with_day(df: DataFrame, ts_col: str) -> DataFrame:
    """Add the UTC calendar day of a timestamp (the session zone must be UTC)."""
    return df.withColumn(DAY, F.to_date(F.col(ts_col)))


def cluster_by_day(df: DataFrame) -> DataFrame:
    """Bring each day's rows together before a day-partitioned write.

    Rows are computed once and shuffled by day; adaptive execution then splits a
    day that is large, such as one with a single big load, over several tasks
    and joins small ones.
    """
    return df.hint("rebalance", DAY)


def write_by_day(df: DataFrame, path: str, ts_col: str) -> None:
    """Store rows partitioned by day of ``ts_col``, replacing only the days present."""
    (
        cluster_by_day(with_day(df, ts_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(path)
    )


def read_by_day(spark: SparkSession, path: str, schema: T.StructType, keep_day: bool = False) -> DataFrame:
    """Read a day-partitioned table with its declared schema."""
    df = spark.read.schema(_with_day_schema(schema)).parquet(path)
    return df if keep_day else df.drop(DAY)


def _with_day_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(DAY, T.DateType())])


def stored_days(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """The day partitions of a stored table, from its file listing."""
    return sorted({m.group(1) for f in stored_files(spark, path, _with_day_schema(schema)) if (m := _DAY_RE.search(f))})


def merge_days(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    schema: T.StructType,
    staging_root: str,
) -> DataFrame:
    """Upsert ``source`` into a day-partitioned table, rewriting only touched days.

    The key must include ``ts_col``, so a row never moves between days.

    1. The source is computed once and staged by day; the touched days are
       then the staged folder names (no scan).
    2. The stored rows of those days (a partition-pruned scan) are merged with
       the staged source; conflicting source keys fail the job here, before
       the table is touched. The merged days are staged again.
    3. Dynamic partition overwrite swaps the merged days into the table.

    Returns the whole table read back.
    """
    run = f"{staging_root.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    src_path, merged_path = f"{run}/source", f"{run}/merged"
    cluster_by_day(with_day(source.select(*schema.fieldNames()), ts_col)).write.partitionBy(DAY).parquet(src_path)
    days = stored_days(spark, src_path, schema)
    staged_src = read_by_day(spark, src_path, schema, keep_day=True)
    if stored_files(spark, path, _with_day_schema(schema)) and days:
        touched = read_by_day(spark, path, schema, keep_day=True).where(F.col(DAY).isin(days))
    else:
        touched = spark.createDataFrame([], _with_day_schema(schema))
    merged = upsert(touched, staged_src, keys)
    cluster_by_day(merged).write.partitionBy(DAY).parquet(merged_path)
    if days:
        (
            read_by_day(spark, merged_path, schema, keep_day=True)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY)
            .parquet(path)
        )
    elif not stored_files(spark, path, _with_day_schema(schema)):
        spark.createDataFrame([], _with_day_schema(schema)).write.mode("overwrite").partitionBy(DAY).parquet(path)
    return read_by_day(spark, path, schema)


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write one version of a versioned table into its own folder.

    Overwriting that folder (not appending) makes a retried write idempotent,
    and an empty version still stores its schema, so it counts as existing.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{VERSION}={version}")


def stored_files(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """The data files of a stored table, from the driver's file listing; [] when absent."""
    try:
        return spark.read.schema(schema).parquet(path).inputFiles()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
            return []
        raise


def latest_version(spark: SparkSession, path: str, schema: T.StructType) -> int | None:
    """The greatest stored version of a versioned table, or None when it has none.

    Read from the file listing (partition folder names), without scanning rows.
    """
    full = T.StructType(schema.fields + [T.StructField(VERSION, T.LongType())])
    found = [int(m.group(1)) for f in stored_files(spark, path, full) if (m := _VERSION_RE.search(f))]
    return max(found) if found else None


def read_version(spark: SparkSession, path: str, schema: T.StructType, version: int | None = None) -> DataFrame | None:
    """Read one version (the latest by default) of a versioned table; None when absent."""
    v = latest_version(spark, path, schema) if version is None else version
    if v is None:
        return None
    full = T.StructType(schema.fields + [T.StructField(VERSION, T.LongType())])
    return spark.read.schema(full).parquet(path).where(F.col(VERSION) == F.lit(v)).drop(VERSION)


def next_version(spark: SparkSession, path: str, schema: T.StructType) -> int:
    current = latest_version(spark, path, schema)
    return 1 if current is None else current + 1
