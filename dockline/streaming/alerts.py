"""Alerts to stations that stay without bikes, from the stream of raw snapshots.

Two results come from one stream. The *alerts* are raised batch by batch, so
that crews can leave at once: a small table keeps each station's last hours and
its last alert. The *record* says what happened in the end: it is computed from
every observation, so rows that arrive late, twice or out of order leave no
trace in it, however late they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockline.sources import tables
from dockline.streaming import StatusStream

OBSERVATION = "station_code string, duedate timestamp, file_name string, numbikesavailable long"
RECENT = f"{OBSERVATION}, last_alert timestamp"
SPELL = "station_code string, empty_since timestamp, last_empty timestamp, alert_time timestamp, ended_at timestamp"
ALERT = "station_code string, empty_since timestamp, alert_time timestamp, ended_at timestamp"
#: How long a station must be empty, and how late a row may be to change an alert that is yet to be raised.
PATIENCE, LATENESS = "INTERVAL 30 MINUTES", "INTERVAL 6 HOURS"


def observations(rows: DataFrame) -> DataFrame:
    """One observation per station and update time: that of the greatest file name, then the most bikes.

    Rows without a time or a count are no observations. A station that is listed
    many times in each file is reduced before the shuffle.
    """
    known = rows.where("duedate is not null and numbikesavailable is not null")
    best = known.groupBy("station_code", "duedate").agg(F.max(F.struct("file_name", "numbikesavailable")).alias("best"))
    return best.select("station_code", "duedate", "best.file_name", "best.numbikesavailable")


def in_spells(seen: DataFrame) -> DataFrame:
    """Observations with ``empty_since``, the start of the empty spell that they are in, and the ``following`` time.

    A spell is an unbroken run of a station's observations without a bike.
    """
    over = Window.partitionBy("station_code").orderBy("duedate")
    empty = F.col("numbikesavailable") <= 0
    starts = empty & ~F.coalesce(F.lag(empty).over(over), F.lit(False))
    marked = seen.withColumns({"starts": F.when(starts, F.col("duedate")), "following": F.lead("duedate").over(over)})
    return marked.withColumn("empty_since", F.when(empty, F.last("starts", ignorenulls=True).over(over))).drop("starts")


def by_spell(spells: DataFrame) -> DataFrame:
    """One row per empty spell: ``station_code, empty_since, last_empty, alert_time, ended_at``.

    The alert's time is null until a spell is seen to last 30 minutes, the end while it lasts.
    """
    late_enough = F.col("duedate") >= F.col("empty_since") + F.expr(PATIENCE)
    return (
        spells.where("empty_since is not null")
        .groupBy("station_code", "empty_since")
        .agg(
            F.max("duedate").alias("last_empty"),
            F.min(F.when(late_enough, F.col("duedate"))).alias("alert_time"),
            F.max_by("following", "duedate").alias("ended_at"),
        )
    )


class AlertStream(StatusStream):
    """Raises alerts from a stream of raw files, and keeps the record of empty spells.

    Every micro-batch writes folders of its own number, from the state that the
    batch before it left. A batch that is repeated after a failure therefore
    writes the same again, and no alert is raised twice.
    """

    def run(self, max_files: int | None = None) -> None:
        """Process everything available, ``max_files`` files at a time, then stop."""
        raw = self._stream(max_files)
        columns = [F.col("stationcode").alias("station_code"), "duedate", "file_name", "numbikesavailable"]
        alerts = (
            raw.select(*columns)
            .writeStream.option("checkpointLocation", f"{self.root}/_checkpoints/alerts")
            .foreachBatch(self._raise_alerts)
            .trigger(availableNow=True)
            .start()
        )
        admission = self._keep_admission(raw)
        alerts.awaitTermination()
        admission.awaitTermination()

    def _raise_alerts(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's observations, raise the alerts that are due, and keep what the next batch needs.

        A spell raises an alert if it began after the station's last alert. Kept
        are each station's last hours and the start of any spell that reaches into them.

        Observations are put in order once, for the spells. What follows needs one
        row per spell or station, and these are sent to the observations.
        """
        spark, root = batch.sparkSession, self.root
        tables.write_version(observations(batch), f"{root}/observations", batch_id)
        seen = tables.read_version(spark, f"{root}/observations", T.StructType.fromDDL(OBSERVATION), batch_id)
        told = spark.createDataFrame([], "station_code string, last_alert timestamp")
        if batch_id:
            before = tables.read_version(spark, f"{root}/recent", T.StructType.fromDDL(RECENT), batch_id - 1)
            told = before.groupBy("station_code").agg(F.max("last_alert").alias("last_alert"))
            seen = observations(before.drop("last_alert").unionByName(seen))
        tables.write_version(by_spell(in_spells(seen)), f"{root}/spells", batch_id)
        spells = tables.read_version(spark, f"{root}/spells", T.StructType.fromDDL(SPELL), batch_id)
        due = spells.where("alert_time is not null").join(told, "station_code", "left").where("last_alert is null or empty_since > last_alert")
        tables.write_version(due.select("station_code", "empty_since", "alert_time", "ended_at"), f"{root}/alerts", batch_id)
        raised = tables.read_version(spark, f"{root}/alerts", T.StructType.fromDDL(ALERT), batch_id)
        last = told.unionByName(raised.select("station_code", F.col("alert_time").alias("last_alert"))).groupBy("station_code").agg(F.max("last_alert").alias("last_alert"))
        horizon = seen.groupBy("station_code").agg((F.max("duedate") - F.expr(LATENESS)).alias("horizon"))
        reaching = horizon.join(spells, "station_code").where("empty_since < horizon and last_empty >= horizon").select("station_code", "empty_since")
        needed = horizon.join(reaching, "station_code", "left").join(last, "station_code", "left")
        kept = seen.join(F.broadcast(needed), "station_code").where("duedate >= horizon or duedate = empty_since")
        tables.write_version(kept.select("station_code", "duedate", "file_name", "numbikesavailable", "last_alert"), f"{root}/recent", batch_id)

    def alerts(self) -> DataFrame:
        """The alerts raised so far at admitted stations, as they were known when they were raised."""
        return self._read("alerts", ALERT)

    def result(self) -> DataFrame:
        """The record: every spell of 30 minutes or more at admitted stations, from all observations so far."""
        spells = by_spell(in_spells(observations(self._read("observations", OBSERVATION))))
        return spells.where("alert_time is not null").drop("last_empty")

    def _read(self, name: str, schema: str) -> DataFrame:
        stored = self.spark.read.schema(schema).parquet(f"{self.root}/{name}").drop(tables.VERSION)
        return stored.join(F.broadcast(self.admitted()), "station_code", "left_semi")
