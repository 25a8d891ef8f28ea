"""Loading landed snapshots into the raw table.

The hourly load, as one batch job over every pending file:

1. register landed names that the registry does not know yet (PENDING);
2. audit the footers of the landing listing: unreadable files and files
   missing feed columns must not be read;
3. loadable names: PENDING, audited good, and not yet present in the raw
   table (an anti join on ``file_name``, so a replay after a crash between the
   append and the registry update adds nothing);
4. append their rows, stamped with lineage: ``file_name`` and an
   ``ingest_time`` per file, the file's registration time (one Spark job
   stamping ``current_timestamp()`` would give every file the same time);
5. mark bad PENDING names FAILED with the error text, and so those of which
   neither a landed file nor rows exist; every other PENDING name is PROCESSED.

Only the names of the files to open reach the Spark driver, which lists the
files of any scan.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockline.functions.scalar import base_name, instant, ts_lit
from dockline.plans import quality, registry as reg
from dockline.schemas import FEED_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from dockline.sources import landing, tables

DEFAULT_FILE_NAME = "manual_load.parquet"
ISO_CODE = "FR-75"
LOADS_SCHEMA = T.StructType([T.StructField("folder", T.StringType())])


def add_lineage(df: DataFrame, now: str | datetime, file_name: str = DEFAULT_FILE_NAME) -> DataFrame:
    """Add ``file_name`` (the default where missing) and ``ingest_time = now``."""
    name = F.col("file_name") if "file_name" in df.columns else F.lit(None).cast("string")
    return df.select(
        *FEED_COLUMNS,
        F.coalesce(name, F.lit(file_name)).alias("file_name"),
        ts_lit(now).alias("ingest_time"),
    )


def backfill(df: DataFrame, column: str, value) -> DataFrame:
    """Add a column if absent and fill its nulls with a constant."""
    if column not in df.columns:
        df = df.withColumn(column, F.lit(None).cast("string"))
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def append_snapshots(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """The raw table after appending a batch: the 17 columns, no deduplication."""
    return raw.select(*RAW_COLUMNS).unionByName(batch.select(*RAW_COLUMNS))


def write_batch(batch: DataFrame, raw_path: str, batch_id: str) -> DataFrame:
    """Store one load's rows in a new folder of the raw table; returns them read back.

    The folder joins the table's list of loads only once it is complete, so a
    load that stopped halfway leaves no rows, and none overwrites another.
    """
    spark, root = batch.sparkSession, raw_path.rstrip("/")
    folder = f"{root}/rows/{batch_id}-{uuid.uuid4().hex[:12]}"
    batch.select(*RAW_COLUMNS).write.parquet(folder)
    listed = [*_loads(spark, root), folder]
    version = tables.next_version(spark, f"{root}/loads", LOADS_SCHEMA)
    tables.write_version(spark.createDataFrame([(f,) for f in listed], LOADS_SCHEMA), f"{root}/loads", version)
    return spark.read.schema(RAW_SCHEMA).parquet(folder)


def _loads(spark: SparkSession, root: str) -> list[str]:
    """The folders of all complete loads, one for each load run."""
    found = tables.read_version(spark, f"{root}/loads", LOADS_SCHEMA)
    return [r["folder"] for r in found.collect()] if found is not None else []


def read_batches(spark: SparkSession, raw_path: str) -> DataFrame:
    """The rows of all complete loads stored by :func:`write_batch`."""
    folders = _loads(spark, raw_path.rstrip("/"))
    return spark.read.schema(RAW_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], RAW_SCHEMA)


def load_plan(registry: DataFrame, listing: DataFrame, raw: DataFrame, now: str | datetime):
    """What a load at ``now`` does: ``(registered, loadable, errors)``.

    ``registered`` is the registry after registering unseen landed names,
    ``loadable`` the names to read with their ``ingest_time``, ``errors`` the
    PENDING names that fail the audit or never landed, with their error text.
    """
    names = listing.select(base_name(F.col("path")).alias("file_name"))
    registered = reg.register(registry, names, now)
    bad = quality.load_errors(listing).dropDuplicates(["file_name"])
    good = names.join(bad.select("file_name"), "file_name", "left_anti").distinct()
    waiting = reg.pending(registered)
    present = raw.select("file_name").join(waiting, "file_name", "left_semi").distinct()
    stamps = registered.groupBy("file_name").agg(F.min("ingestion_timestamp").alias("ingest_time"))
    loadable = (
        waiting.join(good, "file_name", "left_semi")
        .join(present, "file_name", "left_anti")
        .join(stamps, "file_name", "inner")
    )
    lost = waiting.join(names, "file_name", "left_anti").join(present, "file_name", "left_anti")
    errors = bad.join(waiting, "file_name", "left_semi").unionByName(lost.withColumn("error_message", F.lit("file never landed")))
    return registered, loadable, errors


def stamp_rows(landed: DataFrame, loadable: DataFrame) -> DataFrame:
    """Landed rows of loadable files with their file's ``ingest_time``, repeats kept.

    ``loadable`` holds one row per file (a short list), so the join is
    planned as a broadcast when its measured size allows.
    """
    return landed.join(loadable, "file_name", "inner").select(*RAW_COLUMNS)


def settle(registered: DataFrame, errors: DataFrame, now: str | datetime) -> DataFrame:
    """The registry after a load: bad PENDING names FAILED, all other PENDING names PROCESSED."""
    failed = reg.mark_failed(registered, errors, now)
    done = reg.pending(failed).join(errors.select("file_name"), "file_name", "left_anti")
    return reg.mark_processed(failed, done, now)


@dataclass
class LoadResult:
    rows: DataFrame
    registry: DataFrame


def hourly_load(
    spark: SparkSession,
    registry_path: str,
    listing: DataFrame,
    landed: DataFrame | None,
    raw: DataFrame,
    raw_path: str,
    now: str | datetime,
    landing_dir: str | None = None,
) -> LoadResult:
    """Run one hourly load; returns the appended rows and the new registry, both read back.

    The landed rows come either as a DataFrame with a ``file_name`` column
    (``landed``; only loadable files' rows are used) or from the files stored
    under ``landing_dir`` (see ``dockline.sources.landing.land``). Of those, only
    audited loadable files are opened. Tasks first decode each one as a trial;
    files whose footer is sound but whose data is not are marked FAILED with the
    error, and stop no other.
    ``raw`` is the raw table as it is before the load; new rows are stored
    under ``raw_path`` in a folder of their own; with nothing to load, none is written.
    """
    registry = reg.open_registry(spark, registry_path)
    registered, loadable, errors = load_plan(registry, listing, raw, now)
    if landing_dir is not None:
        found = landing.decode_errors(spark, landing_dir, _names(loadable))
        broken = tables.materialize(found, f"{raw_path.rstrip('/')}/trials/{uuid.uuid4().hex[:12]}")
        loadable = loadable.join(broken, "file_name", "left_anti")
        errors = errors.unionByName(broken)
        landed = landing.read_landed(spark, landing_dir, _names(loadable))
    appended = spark.createDataFrame([], RAW_SCHEMA)
    if not loadable.isEmpty():
        appended = write_batch(stamp_rows(landed, loadable), raw_path, instant(now).strftime("%Y%m%d%H%M%S"))
    saved = reg.save_registry(spark, settle(registered, errors, now), registry_path)
    return LoadResult(appended, saved)


def _names(files: DataFrame) -> list[str]:
    return sorted(r["file_name"] for r in files.select("file_name").collect())


def earliest_snapshot(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """The landed file with the earliest modification time among readable, complete files with rows."""
    bad = quality.load_errors(listing).select(F.col("file_name").alias("_bad"))
    good = listing.join(bad, base_name(F.col("path")) == F.col("_bad"), "left_anti")
    named = good.select(base_name(F.col("path")).alias("file_name"), "modification_time").join(
        landed.select("file_name").distinct(), "file_name", "left_semi"
    )
    return named.orderBy("modification_time", "file_name").limit(1).select("file_name")


def bootstrap(
    spark: SparkSession,
    root: str,
    districts: DataFrame,
    listing: DataFrame,
    landed: DataFrame,
    now: str | datetime,
) -> DataFrame:
    """First load on an empty system; returns the district table as stored.

    Creates the registry if absent, stores the districts once with their ISO
    code filled, registers and loads the earliest landed snapshot with
    lineage, and marks it PROCESSED by base name, so the hourly load skips it.
    A rerun leaves every table unchanged.
    """
    root = root.rstrip("/")
    registry_path, districts_path, raw_path = f"{root}/file_registry", f"{root}/raw_districts", f"{root}/raw_snapshots"
    registry = reg.open_registry(spark, registry_path)
    filled = backfill(districts, "iso_code", ISO_CODE)
    filled.write.mode("ignore").parquet(districts_path)
    if not _loads(spark, raw_path):
        first = earliest_snapshot(listing, landed)
        registered = reg.register(registry, first, now)
        write_batch(add_lineage(landed.join(first, "file_name", "left_semi"), now), raw_path, "bootstrap")
        loaded = read_batches(spark, raw_path)
        reg.save_registry(spark, reg.reconcile(registered, loaded, now), registry_path)
    return spark.read.schema(filled.schema).parquet(districts_path)
