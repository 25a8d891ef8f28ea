"""The file registry: load state of every landed snapshot file.

Five columns: ``file_name, process_status, ingestion_timestamp, last_updated,
error_message``. A file goes ``PENDING -> PROCESSED`` or ``PENDING -> FAILED``;
failed files are never retried. Every operation takes the registry as a
DataFrame and returns the registry after the change; storage is a versioned
table (see ``dockline.sources.tables``), one version per run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions.scalar import ts_lit
from dockline.schemas import REGISTRY_SCHEMA
from dockline.sources import tables

PENDING = "PENDING"
PROCESSED = "PROCESSED"
FAILED = "FAILED"
COLUMNS = REGISTRY_SCHEMA.fieldNames()


def open_registry(spark: SparkSession, path: str) -> DataFrame:
    """The stored registry; an empty one is created first when none exists."""
    if tables.latest_version(spark, path, REGISTRY_SCHEMA) is None:
        tables.write_version(spark.createDataFrame([], REGISTRY_SCHEMA), path, 0)
    return tables.read_version(spark, path, REGISTRY_SCHEMA)


def save_registry(spark: SparkSession, registry: DataFrame, path: str) -> DataFrame:
    """Store the registry as a new version and return it read back."""
    version = tables.next_version(spark, path, REGISTRY_SCHEMA)
    tables.write_version(registry.select(*COLUMNS), path, version)
    return tables.read_version(spark, path, REGISTRY_SCHEMA, version)


def register(registry: DataFrame, names: DataFrame, now: str | datetime, name_col: str = "file_name") -> DataFrame:
    """Add each distinct unseen name as PENDING; names known in any state are left alone."""
    fresh = (
        names.select(F.col(name_col).alias("file_name"))
        .where(F.col("file_name").isNotNull())
        .distinct()
        .join(registry.select("file_name"), "file_name", "left_anti")
    )
    rows = fresh.select(
        "file_name",
        F.lit(PENDING).alias("process_status"),
        ts_lit(now).alias("ingestion_timestamp"),
        ts_lit(now).alias("last_updated"),
        F.lit("").alias("error_message"),
    )
    return registry.select(*COLUMNS).unionByName(rows)


def pending(registry: DataFrame) -> DataFrame:
    """Distinct names with at least one PENDING row."""
    return registry.where(F.col("process_status") == PENDING).select("file_name").distinct()


def _flagged(registry: DataFrame, files: DataFrame, flag: str) -> DataFrame:
    marks = files.select(F.col("file_name").alias("_f")).where(F.col("_f").isNotNull()).distinct().withColumn(flag, F.lit(True))
    return registry.join(marks, registry["file_name"] == marks["_f"], "left").drop("_f")


def _set(hit: Column, status: str, now, error: Column | None = None) -> list[Column]:
    cols = [
        F.col("file_name"),
        F.when(hit, F.lit(status)).otherwise(F.col("process_status")).alias("process_status"),
        F.col("ingestion_timestamp"),
        F.when(hit, ts_lit(now)).otherwise(F.col("last_updated")).alias("last_updated"),
        (F.when(hit, error).otherwise(F.col("error_message")) if error is not None else F.col("error_message")).alias(
            "error_message"
        ),
    ]
    return cols


def mark_processed(registry: DataFrame, files: DataFrame, now: str | datetime) -> DataFrame:
    """Rows of the given files become PROCESSED with ``last_updated = now``; the rest stay."""
    j = _flagged(registry, files, "_hit")
    return j.select(*_set(F.coalesce(F.col("_hit"), F.lit(False)), PROCESSED, now))


def mark_failed(registry: DataFrame, errors: DataFrame, now: str | datetime) -> DataFrame:
    """Rows of files in ``errors`` (``file_name, error_message``) become FAILED with that text."""
    errs = errors.select(F.col("file_name").alias("_f"), F.col("error_message").alias("_err")).dropDuplicates(["_f"])
    j = registry.join(errs, registry["file_name"] == errs["_f"], "left")
    return j.select(*_set(F.col("_f").isNotNull(), FAILED, now, F.col("_err")))


def reconcile(registry: DataFrame, loaded: DataFrame, now: str | datetime, name_col: str = "file_name") -> DataFrame:
    """Mark every file whose rows already sit in ``loaded`` as PROCESSED, by base name.

    ``loaded`` may carry full paths or URIs; only the last path segment is compared.
    """
    from dockline.functions.scalar import base_name

    names = loaded.select(base_name(F.col(name_col)).alias("file_name")).distinct()
    return mark_processed(registry, names, now)
