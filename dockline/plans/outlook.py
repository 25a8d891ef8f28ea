"""What stations will do and what they usually do: forecasts, daily rhythms, and terminals that got stuck."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions.scalar import ts_lit
from dockline.operators.relational import restrict

#: Hours ahead that are forecast.
AHEAD = 24
#: Loads that a station needs in the last day to be judged, and movements that were to be expected of a stuck one.
LOADS, EXPECTED = 12, 4.0
GROUPS = 5
#: Clusterings that are tried; the tightest one counts.
TRIES = 8


def forecast(slots: DataFrame, as_of: datetime) -> DataFrame:
    """Bikes in each of the 24 hours after ``as_of``: ``station_code, ahead, forecast_bikes``.

    ``slots`` holds ``station_code, normalized_time, numbikesavailable`` for whole
    hours up to ``as_of``; it is read several times, so store it first. Stations
    with a count at ``as_of`` are forecast.

    A station tends towards its own mean for the hour of the day. How far that
    mean can be trusted, and how long a deviation from it lasts, is fitted on all
    stations: earlier days are forecast from the same hour as ``as_of``, so each
    slot of the past is one example.
    """
    hour = F.floor((F.unix_timestamp("normalized_time") - F.unix_timestamp(ts_lit(as_of))) / 3600)
    past = slots.where("numbikesavailable is not null").select("station_code", hour.alias("hour"), F.col("numbikesavailable").alias("bikes"))
    past = past.where("hour <= 0").withColumn("phase", F.pmod("hour", F.lit(24)))
    means = past.groupBy("station_code").agg(F.avg("bikes").alias("mean"))
    by_hour = past.groupBy("station_code", "phase").agg(F.avg("bikes").alias("at_phase"), F.var_samp("bikes").alias("spread"), F.count("*").alias("days"))
    by_hour = by_hour.join(means, "station_code").withColumn("usual", F.col("at_phase") - F.col("mean"))
    noise = F.avg("spread") / F.avg("days")
    trust = by_hour.agg(F.greatest(F.lit(0.0), 1 - F.try_divide(noise, F.avg(F.col("usual") ** 2))).alias("x")).first()["x"] or 0.0
    usual = by_hour.select("station_code", "phase", (F.col("mean") + trust * F.col("usual")).alias("usual"))
    off = past.join(usual, ["station_code", "phase"]).select("station_code", "hour", (F.col("bikes") - F.col("usual")).alias("off"))
    origins = off.where("hour % 24 = 0").select("station_code", (-F.col("hour") / 24).cast("long").alias("day"), F.col("off").alias("before"))
    examples = off.withColumn("day", F.floor(-F.col("hour") / 24) + 1).withColumn("ahead", F.col("hour") + 24 * F.col("day")).join(origins, ["station_code", "day"])
    lasting = F.try_divide(F.sum(F.col("off") * F.col("before")), F.sum(F.col("before") ** 2))
    lasts = examples.groupBy("ahead").agg(F.greatest(F.lit(0.0), F.least(F.lit(1.0), lasting)).alias("lasts"))
    now = origins.where("day = 0").select("station_code", "before").withColumn("ahead", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(AHEAD).cast("long"))))
    known = now.withColumn("phase", F.col("ahead") % 24).join(usual, ["station_code", "phase"], "left").join(means, "station_code").join(lasts, "ahead", "left")
    bikes = F.coalesce("usual", "mean") + F.coalesce("lasts", F.lit(0.0)) * F.col("before")
    return known.select("station_code", "ahead", F.greatest(F.lit(0.0), bikes).alias("forecast_bikes"))


def stuck_stations(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """``station_code, stuck`` for each admitted station with enough loads in the last day and a count before it.

    A station is stuck if its counts stood still all day although several
    movements were to be expected: as many as it usually makes when the whole
    network moves as it did in these hours. When all stand still, none are
    expected. Repeated rows count once, and a null count is no movement.
    """
    newest = raw.agg(F.max("ingest_time").alias("newest")).first()["newest"]
    counts = F.struct("numbikesavailable", "numdocksavailable")
    known = F.col("numbikesavailable").isNotNull() & F.col("numdocksavailable").isNotNull()
    seen = restrict(raw, codes).groupBy("stationcode", "ingest_time").agg(F.max(F.when(known, counts)).alias("counts"))
    before = F.last("counts", ignorenulls=True).over(Window.partitionBy("stationcode").orderBy("ingest_time").rowsBetween(Window.unboundedPreceding, -1))
    recent = F.lit(False) if newest is None else F.col("ingest_time") > F.lit(newest) - F.expr("INTERVAL 24 HOURS")
    moves = seen.withColumn("before", before).select(
        "stationcode", "ingest_time", recent.alias("recent"), F.col("counts").isNotNull().alias("known"), F.coalesce(F.col("counts") != F.col("before"), F.lit(False)).cast("int").alias("moved")
    )
    network = moves.groupBy("ingest_time").agg(F.avg("moved").alias("share"))
    total = lambda value, when: F.sum(F.when(when, value).otherwise(0))
    late, early = F.col("recent"), ~F.col("recent")
    usual = (1 + total(F.col("moved"), early)) / (1 + total(F.col("share"), early))
    return (
        moves.join(network, "ingest_time")
        .groupBy("stationcode")
        .agg(
            total(F.lit(1), late).alias("loads"),
            F.max(early & F.col("known")).alias("known_before"),
            ((total(F.col("moved"), late) == 0) & (usual * total(F.col("share"), late) >= EXPECTED)).alias("stuck"),
        )
        .where((F.col("loads") >= LOADS) & F.col("known_before"))
        .select(F.col("stationcode").alias("station_code"), "stuck")
    )


def day_profiles(slots: DataFrame, tz: str = "Europe/Paris") -> DataFrame:
    """``station_code, profile``: how much fuller than on average a station is in each hour of the day, in wall time.

    Only stations with a fill level in all 24 hours have a profile.
    """
    docks = F.col("numbikesavailable") + F.col("numdocksavailable")
    hours = (
        slots.withColumn("fill", F.when(docks != 0, F.col("numbikesavailable") / docks))
        .where("fill is not null")
        .groupBy("station_code", F.hour(F.from_utc_timestamp("normalized_time", tz)).alias("hour"))
        .agg(F.avg("fill").alias("fill"))
    )
    days = hours.groupBy("station_code").agg(F.array_sort(F.collect_list(F.struct("hour", "fill"))).alias("hours"), F.avg("fill").alias("mean"))
    return days.where("size(hours) = 24").select("station_code", F.transform("hours", lambda h: h["fill"] - F.col("mean")).alias("profile"))


def rhythm_groups(profiles: DataFrame, groups: int = GROUPS, tries: int = TRIES) -> DataFrame:
    """``station_code, group_id, group_profile``: stations whose days are alike, by k-means.

    There are fewer groups if there are fewer different profiles. ``profiles`` is
    read many times, so store it first. An empty table gives no rows.
    """
    k = min(groups, profiles.select("profile").distinct().count())
    if k == 0:
        return profiles.select("station_code", F.lit(1).alias("group_id"), F.col("profile").alias("group_profile"))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    if k == 1:
        grouped = profiles.withColumn("group_id", F.lit(1))
    else:
        models = [KMeans(k=k, seed=s, maxIter=300, tol=0.0).fit(vectors) for s in range(tries)]
        best = min(models, key=lambda m: m.summary.trainingCost)
        grouped = best.transform(vectors).withColumn("group_id", F.col("prediction") + 1)
    mean = F.array(*[F.avg(F.col("profile")[h]) for h in range(24)])
    return grouped.join(grouped.groupBy("group_id").agg(mean.alias("group_profile")), "group_id").select("station_code", "group_id", "group_profile")
