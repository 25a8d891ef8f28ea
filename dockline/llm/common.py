"""What the operators share: the word rule, reading documents, and storing intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.session import run_folder

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Spark's setting to delete shuffle files at the end of the query that wrote them.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder once and read it back.

    Later jobs then start from files that every executor can reach, whatever
    executors were lost in between. What was shuffled for the table is deleted as
    soon as it is written, so disks don't fill up over the steps of a job.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
