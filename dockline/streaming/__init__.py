"""Structured Streaming variants of the loads.

``ingest_stream``: landed snapshot files are read as a file stream with a
declared schema and appended once each to a Parquet sink, stamped with their
file name and their landing time (from the landing listing, or else the file's
modification time). The file
sink and the checkpoint make every file count exactly once: a restart resumes
from the checkpoint, and a run with no new files adds nothing.

``StatusStream``: the availability history of admitted stations, maintained
from the raw table read as a stream. Admission depends on every row a station
ever had (one old qualifying row bars it for good), so it is kept as
streaming state: a per-station aggregate (earliest qualifying ``duedate``) in
complete mode, written per micro-batch as a new version of a small table. The
status rows go to an append-only Parquet sink. The current history is the
status rows of the stations the state admits, so a station barred by a late
row drops out.

Both use ``trigger(availableNow=True)``: each run processes what is there and
stops, which suits an hourly scheduler; a long-running deployment can use a
processing-time trigger instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockline.functions.scalar import base_name, ts_lit
from dockline.operators.relational import qualifying_duedate
from dockline.plans.models import CITY, CUTOFF, conform_status
from dockline.schemas import FEED_COLUMNS, LANDED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, STATUS_SCHEMA
from dockline.sources import tables

ADMISSION_SCHEMA = "stationcode string, first_duedate timestamp"


def ingest_stream(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, listing: DataFrame | None = None, max_files: int | None = None
):
    """Append every new landed file once to the raw sink, with lineage; runs until caught up.

    ``landing`` is a folder written by ``dockline.sources.landing.land`` (one
    ``file_name=<name>`` folder per snapshot). ``listing`` (``path,
    modification_time``) says when files landed, where they were copied since;
    files that it lacks have their own time.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA).option("basePath", landing)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(landing)
    rows = stream.select(*FEED_COLUMNS, "file_name", F.col("_metadata.file_modification_time").alias("ingest_time"))
    if listing is not None:
        landed = listing.groupBy(base_name(F.col("path")).alias("file_name")).agg(F.max("modification_time").alias("landed"))
        rows = rows.join(landed, "file_name", "left").select(*FEED_COLUMNS, "file_name", F.coalesce("landed", "ingest_time").alias("ingest_time"))
    query = (
        rows.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """What a Parquet stream sink holds (only committed files, through the sink's log)."""
    return spark.read.schema(RAW_SCHEMA).parquet(sink).select(*RAW_COLUMNS)


class StatusStream:
    """The status history of admitted stations, maintained from a stream of raw files.

    ``source`` is a folder of raw snapshot files, or one file; ``root`` holds
    the sinks and checkpoints.
    """

    def __init__(self, spark: SparkSession, source: str, root: str, city: str = CITY, cutoff: str | datetime = CUTOFF):
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.city = city
        self.cutoff = cutoff

    def _stream(self, max_files: int | None = None) -> DataFrame:
        """The rows of the table's files; a table that is one file is picked out of its folder."""
        folder, _, name = self.source.rstrip("/").rpartition("/")
        reader = self.spark.readStream.schema(RAW_SCHEMA)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        first = self.spark.read.format("binaryFile").load(self.source).select("path").first()
        if first and first["path"].endswith(f"/{name}"):
            return reader.option("pathGlobFilter", name).parquet(folder)
        return reader.parquet(self.source)

    def run(self) -> None:
        """Process everything available, then stop."""
        raw = self._stream()
        rows = conform_status(raw.select("stationcode", "numbikesavailable", "numdocksavailable", "ingest_time"))
        status_q = (
            rows.writeStream.format("parquet")
            .option("path", f"{self.root}/status_rows")
            .option("checkpointLocation", f"{self.root}/_checkpoints/status_rows")
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        state_q = self._keep_admission(raw)
        status_q.awaitTermination()
        state_q.awaitTermination()

    def _keep_admission(self, raw: DataFrame) -> StreamingQuery:
        """Start keeping each station's earliest qualifying ``duedate``."""
        admission = raw.groupBy("stationcode").agg(F.min(qualifying_duedate(self.city)).alias("first_duedate"))
        path = f"{self.root}/admission"

        def write_state(batch: DataFrame, batch_id: int) -> None:
            tables.write_version(batch, path, batch_id + 1)

        return (
            admission.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{self.root}/_checkpoints/admission")
            .foreachBatch(write_state)
            .trigger(availableNow=True)
            .start()
        )

    def admitted(self) -> DataFrame:
        """Codes the current state admits: earliest qualifying ``duedate`` after the cutoff."""
        state = tables.read_version(self.spark, f"{self.root}/admission", _admission_schema())
        if state is None:
            return self.spark.createDataFrame([], "station_code string")
        return state.where(F.col("first_duedate") > ts_lit(self.cutoff)).select(F.col("stationcode").alias("station_code"))

    def result(self) -> DataFrame:
        """The status rows of admitted stations, as of the last processed micro-batch."""
        rows = self.spark.read.schema(STATUS_SCHEMA).parquet(f"{self.root}/status_rows")
        return rows.join(self.admitted(), "station_code", "left_semi")


def _admission_schema():
    from pyspark.sql import types as T

    return T.StructType([T.StructField("stationcode", T.StringType()), T.StructField("first_duedate", T.TimestampType())])
