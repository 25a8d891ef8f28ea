"""Dashboard queries over the hourly availability grid and the density mart.

All statistics run over grid slots, so a station counts once per hour however
many raw rows lie behind that hour. Standard deviations are sample deviations
(null with fewer than two values). District rollups group by name, since the
hourly rows carry the district name and area but not its id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions.scalar import safe_ratio, ts_lit
from dockline.functions.timegrid import Grid
from dockline.operators.relational import top_k
from dockline.plans.models import status_grid


def fluctuation(hourly: DataFrame) -> DataFrame:
    """Per station: sample deviation, minimum and maximum of available bikes over the grid."""
    return hourly.groupBy("station_code").agg(
        F.stddev_samp("numbikesavailable").alias("bikes_stddev"),
        F.min("numbikesavailable").alias("bikes_min"),
        F.max("numbikesavailable").alias("bikes_max"),
    )


def volatility(status: DataFrame, stations: DataFrame, grid: Grid) -> DataFrame:
    """Per station: sample deviation of slot values of bikes and how many slots had data."""
    slots = status_grid(status, stations, grid)
    return slots.groupBy("station_code").agg(
        F.stddev_samp("numbikesavailable").alias("volatility_7d"),
        F.count("numbikesavailable").alias("slots_with_data"),
    )


def top_volatile(status: DataFrame, stations: DataFrame, grid: Grid, k: int = 1) -> DataFrame:
    """The k stations with the most volatile availability over a grid (nulls skipped, ties by code)."""
    slots = status_grid(status, stations, grid)
    vol = slots.groupBy("station_code").agg(F.stddev_samp("numbikesavailable").alias("volatility"))
    return top_k(vol, "volatility", "station_code", k)


def heatmap(hourly: DataFrame, at: str | datetime) -> DataFrame:
    """Bikes at each station location at one slot."""
    return hourly.where(F.col("normalized_time") == ts_lit(at)).select("station_code", "location", "numbikesavailable")


def station_trend(hourly: DataFrame, station_code: str | None = None) -> DataFrame:
    """Availability per slot for one station, ordered by time.

    Without a code, the station with the smallest code present is used; it is
    found with a one-row aggregate, joined back as a broadcast side.
    """
    if station_code is not None:
        rows = hourly.where(F.col("station_code") == F.lit(station_code))
    else:
        first = hourly.agg(F.min("station_code").alias("station_code"))
        rows = hourly.join(F.broadcast(first), "station_code", "left_semi")
    return rows.select("normalized_time", "numbikesavailable", "numdocksavailable").orderBy("normalized_time")


def district_trend(hourly: DataFrame) -> DataFrame:
    """Total available bikes per district name and slot (null when all are null)."""
    return hourly.groupBy("arrondissement_name", "normalized_time").agg(F.sum("numbikesavailable").alias("total_bikes"))


def bike_density(hourly: DataFrame) -> DataFrame:
    """Bikes and bikes per km² (two decimals) per district and slot; the area is a group value."""
    return (
        hourly.groupBy("arrondissement_name", "surface_km2", "normalized_time")
        .agg(F.sum("numbikesavailable").alias("total_bikes"))
        .withColumn("bike_density", safe_ratio(F.col("total_bikes"), F.col("surface_km2")))
    )


def top_bike_density(hourly: DataFrame, after: str | datetime, up_to: str | datetime, k: int = 1) -> DataFrame:
    """Districts with the highest mean parked-bike density per km² over slots in ``(after, up_to]``.

    Per district and slot the density is unrounded; the mean skips null slots.
    """
    window = hourly.where((F.col("normalized_time") > ts_lit(after)) & (F.col("normalized_time") <= ts_lit(up_to)))
    per_slot = window.groupBy("arrondissement_name", "normalized_time").agg(
        F.sum("numbikesavailable").alias("bikes"), F.max("surface_km2").alias("surface_km2")
    )
    dens = per_slot.withColumn("density", F.try_divide(F.col("bikes").cast("double"), F.col("surface_km2")))
    mean = dens.groupBy("arrondissement_name").agg(F.avg("density").alias("mean_bike_density"))
    return top_k(mean, "mean_bike_density", "arrondissement_name", k)


def top_station_density(density: DataFrame, k: int = 1) -> DataFrame:
    """Districts with the most stations per km² (nulls skipped, ties by id)."""
    return top_k(
        density.select("arrondissement_id", "arrondissement_name", "station_density"),
        "station_density",
        "arrondissement_id",
        k,
    )


def empty_full_hours(hourly: DataFrame) -> DataFrame:
    """Per station: slots with data, slots with no bike to rent and slots with no free dock.

    Empty and full stations are the service failures rebalancing crews act on.
    """
    return hourly.groupBy("station_code").agg(
        F.count("numbikesavailable").alias("slots_with_data"),
        F.count_if(F.col("numbikesavailable") == 0).alias("empty_hours"),
        F.count_if(F.col("numdocksavailable") == 0).alias("full_hours"),
    )


def district_service_failures(status: DataFrame, pairs: DataFrame, grid: Grid) -> DataFrame:
    """Per district over a grid: station-hours with data, hours empty, hours full, the
    share of failing hours, and the station with the most failing hours (ties by code).

    Only hours with a number of bikes count. An hour that is both empty and full
    fails once.

    Per-station counts come first (one row per station), then a district
    rollup whose worst station is a ``max_by`` over those rows, so nothing per
    district is ever collected.
    """
    slots = status_grid(status, pairs, grid)
    empty, full = F.col("numbikesavailable") == 0, F.coalesce(F.col("numdocksavailable") == 0, F.lit(False))
    per_station = slots.where("numbikesavailable is not null").groupBy("station_code").agg(
        F.count("*").alias("hours"),
        F.count_if(empty).alias("empty_hours"),
        F.count_if(full).alias("full_hours"),
        F.count_if(empty | full).alias("failing_hours"),
    )
    failing = F.col("failing_hours")
    ranked = per_station.join(pairs.select("station_code", "arrondissement_id", "arrondissement_name"), "station_code")
    rollup = ranked.groupBy("arrondissement_id", "arrondissement_name").agg(
        F.sum("hours").alias("station_hours"),
        F.sum("empty_hours").alias("empty_hours"),
        F.sum("full_hours").alias("full_hours"),
        F.sum(failing).alias("_failing"),
        F.max(failing).alias("_worst_failing"),
    )
    worst = (
        ranked.withColumn("_failing", failing)
        .join(rollup.select("arrondissement_id", "_worst_failing"), "arrondissement_id")
        .where(F.col("_failing") == F.col("_worst_failing"))
        .groupBy("arrondissement_id")
        .agg(F.min("station_code").alias("worst_station"))
    )
    return rollup.join(worst, "arrondissement_id", "left").select(
        "arrondissement_id",
        "arrondissement_name",
        "station_hours",
        "empty_hours",
        "full_hours",
        F.round(F.try_divide(F.col("_failing").cast("double"), F.col("station_hours").cast("double")), 4).alias("failure_share"),
        "worst_station",
    )


def station_turnover(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Bikes taken from and returned to each station per day: ``station_code, day, bikes_taken, bikes_returned``.

    Sums the falls and rises of available bikes between successive feed
    updates; a change counts on the day of the later one. Rows without an
    update time or a number of bikes are skipped.

    Updates are compared within each station and day; only the first of a day
    needs the last one of the station's previous day, so a station with very
    many rows is spread over its days.
    """
    rows = raw.select(F.col("stationcode").alias("station_code"), "duedate", "file_name", F.col("numbikesavailable").alias("bikes"))
    known = rows.where("duedate is not null and bikes is not null").join(F.broadcast(codes), "station_code", "left_semi")
    updates = (
        known.groupBy("station_code", "duedate")
        .agg(F.max(F.struct("file_name", "bikes"))["bikes"].alias("bikes"))
        .withColumn("day", F.to_date("duedate"))
    )
    change = F.col("bikes") - F.lag("bikes").over(Window.partitionBy("station_code", "day").orderBy("duedate"))
    days = (
        updates.withColumn("change", change)
        .groupBy("station_code", "day")
        .agg(
            F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("taken"),
            F.sum(F.greatest(F.col("change"), F.lit(0))).alias("returned"),
            F.min_by("bikes", "duedate").alias("first"),
            F.max_by("bikes", "duedate").alias("last"),
            F.count("change").alias("changes"),
        )
        .withColumn("before", F.lag("last").over(Window.partitionBy("station_code").orderBy("day")))
    )
    overnight = F.coalesce(F.col("first") - F.col("before"), F.lit(0))
    return days.where("changes > 0 or before is not null").select(
        "station_code",
        "day",
        (F.col("taken") + F.greatest(-overnight, F.lit(0))).alias("bikes_taken"),
        (F.col("returned") + F.greatest(overnight, F.lit(0))).alias("bikes_returned"),
    )


def typical_week(hourly: DataFrame, tz: str = "Europe/Paris") -> DataFrame:
    """Mean available bikes and share of empty hours per station, weekday (1 = Monday) and local hour.

    Hours without a number of bikes don't count. When clocks go back, both hours
    count as the same one.
    """
    local = F.from_utc_timestamp("normalized_time", tz)
    bikes = F.col("numbikesavailable")
    return (
        hourly.where(bikes.isNotNull())
        .groupBy("station_code", (F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour"))
        .agg(
            F.avg(bikes).alias("mean_bikes"),
            F.avg((bikes == 0).cast("int")).alias("empty_share"),
            F.count("*").alias("slots"),
        )
    )
