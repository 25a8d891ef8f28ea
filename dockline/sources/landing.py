"""The landing area: stored snapshot files before they are loaded.

``land`` writes snapshot rows as one stored snapshot per file name (a
partition folder ``file_name=<name>``) and returns the manifest that feeds
registration. ``list_landing`` lists the stored files with what each footer
says (column names, row count) without reading any data page: the listing
comes from Spark's ``binaryFile`` source with the content column pruned, and
footers are read in Arrow batches on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.schemas import FEED_COLUMNS, LANDED_SCHEMA, LISTING_SCHEMA
from dockline.sources.footers import read_footers, try_files

NAME_PARTITION = "file_name"


def land(df: DataFrame, landing: str, name_col: str = "file_name") -> DataFrame:
    """Write rows to the landing area, one stored snapshot per distinct file name.

    Snapshots that landed before stay, unless they have one of these names. Returns the manifest ``file_name, row_count`` (repeats counted). Rows are
    shuffled by name, so an ordinary snapshot is one file, while adaptive
    execution splits an unusually large one into several files of its folder
    instead of loading one task.
    """
    rows = df.select(*FEED_COLUMNS, F.col(name_col).alias(NAME_PARTITION))
    rows.hint("rebalance", NAME_PARTITION).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(NAME_PARTITION).parquet(landing)
    return df.groupBy(F.col(name_col).alias("file_name")).agg(F.count(F.lit(1)).alias("row_count"))


def read_landed(spark: SparkSession, landing: str, names: list[str] | None = None) -> DataFrame:
    """Landed rows with their snapshot name, from a folder written by :func:`land`.

    With ``names``, only those snapshots' folders are opened.
    """
    reader = spark.read.schema(LANDED_SCHEMA).option("basePath", landing)
    if names is None:
        return reader.parquet(landing)
    if not names:
        return spark.createDataFrame([], LANDED_SCHEMA)
    return reader.parquet(*[f"{landing.rstrip('/')}/{NAME_PARTITION}={n}" for n in names])


def list_landing(spark: SparkSession, landing: str, pattern: str = "*.parquet") -> DataFrame:
    """One row per landed snapshot: ``path, modification_time, length, footer_columns, footer_rows``.

    A snapshot that :func:`land` stored as part files in a folder of its name is
    listed under that name, with the sums of its parts.

    Footer fields are null when the footer cannot be read (a corrupt or
    truncated file).
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(landing)
        .select("path", F.col("modificationTime").alias("modification_time"), "length")
    )
    parts = files.mapInPandas(read_footers, LISTING_SCHEMA)
    snapshot = F.regexp_replace("path", f"/{NAME_PARTITION}=([^/]+)/[^/]+$", "/$1")
    readable = F.count("footer_columns") == F.count("*")
    return parts.groupBy(snapshot.alias("path")).agg(
        F.max("modification_time").alias("modification_time"),
        F.sum("length").alias("length"),
        F.when(readable, F.min("footer_columns")).alias("footer_columns"),
        F.when(readable, F.sum("footer_rows")).alias("footer_rows"),
    )


def decode_errors(spark: SparkSession, landing: str, names: list[str]) -> DataFrame:
    """Which of these snapshots hold data that can't be decoded: ``file_name, error_message``.

    Every file is decoded once, each in the task that opens it.
    """
    if not names:
        return spark.createDataFrame([], "file_name string, error_message string")
    folders = [f"{landing.rstrip('/')}/{NAME_PARTITION}={n}" for n in names]
    files = spark.read.format("binaryFile").option("basePath", landing).load(folders).select("path", F.col(NAME_PARTITION).cast("string").alias("file_name"))
    tried = files.repartition(len(names)).mapInPandas(try_files, "file_name string, error_message string")
    return tried.groupBy("file_name").agg(F.min("error_message").alias("error_message")).where("error_message is not null")
