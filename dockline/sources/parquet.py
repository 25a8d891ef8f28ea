"""Parquet scans with declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dockline.schemas import TABLE_SCHEMAS


def scan(spark: SparkSession, paths: str | Iterable[str], schema: T.StructType | None = None) -> DataFrame:
    """Expose Parquet files as a table without copying them.

    With a schema the files are read as declared (no inference pass over the
    footers); filters and column selections reach the scan.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the named input tables of a data folder with its declared schema."""
    return scan(spark, table_path(data_dir, name), TABLE_SCHEMAS.get(name))
