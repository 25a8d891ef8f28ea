"""Numbering rows in order, without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.llm.common import stored


def with_places(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place``, the row's number within its group from 0, and ``n``, the group's size.

    Rows are cut into ranges of group and order, so a large group is spread over
    many tasks; a range starts where the ones before it end. Nulls come first.
    The group must not be null. All columns are shuffled, so leave wide ones out.
    """
    cut = stored(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()), "ranges")
    in_order = Window.partitionBy(group).orderBy("part")
    sizes = cut.groupBy(group, "part").agg(F.count("*").alias("size"))
    starts = sizes.select(
        group,
        "part",
        (F.sum("size").over(in_order) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy(group)).alias("n"),
    )
    own = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) - 1
    return cut.withColumn("place", own.cast("long")).join(starts, [group, "part"]).withColumn("place", F.col("place") + F.col("before")).drop("part", "before")
