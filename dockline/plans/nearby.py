"""What riders find close by: the nearest station with a bike, and service within a short walk."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.functions.timegrid import Grid, slot_index
from dockline.operators.asof import asof_resample
from dockline.operators.relational import latest_by_aggregate, restrict
from dockline.operators.spatial import spatial_join
from dockline.session import run_folder
from dockline.sources import tables

EARTH_M = 6371008.8
#: Edge of the first search's cells in metres, and how much longer each next one is.
FIRST_CELL_M, GROWTH = 600.0, 4
#: Slots in a word of a bitmap.
WORD = 63


def distance_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres on a sphere."""
    rad = F.radians
    half = F.sin((rad(lat2) - rad(lat1)) / 2) ** 2 + F.cos(rad(lat1)) * F.cos(rad(lat2)) * F.sin((rad(lon2) - rad(lon1)) / 2) ** 2
    return 2 * EARTH_M * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def located_stations(raw: DataFrame, codes: DataFrame, counts: list[str]) -> DataFrame:
    """``station_code, *counts, lon, lat`` of each admitted station's newest row, if both coordinates are known.

    Of rows equal in load time and file name, the one with the greatest counts and coordinates is taken, nulls last.
    """
    rows = restrict(raw, codes).select(
        "stationcode", "ingest_time", "file_name", *counts, F.col("coordonnees_geo.lon").alias("lon"), F.col("coordonnees_geo.lat").alias("lat")
    )
    latest = latest_by_aggregate(rows, "stationcode", ["ingest_time", "file_name"], [*counts, "lon", "lat"])
    return latest.withColumnRenamed("stationcode", "station_code").where("lon is not null and lat is not null")


def nearest_available(stations: DataFrame) -> DataFrame:
    """For each station, the nearest other one that has a bike: ``station_code, numbikesavailable, nearest_code, distance_m``.

    Stations (``station_code, numbikesavailable, lon, lat``) lie in cubes around
    the globe's surface. Each search compares a station with those in its own and
    the adjacent cubes. Whatever is found within a cube's edge is the nearest of
    all; the other stations search again with larger cubes, until these hold the
    globe. Of equally near stations the smallest code is taken. Both new columns
    are null if no other station has a bike.
    """
    spark = stations.sparkSession
    store = lambda df, name: tables.materialize(df, f"{run_folder(spark, 'nearest')}/{name}")
    lon, lat = F.radians("lon"), F.radians("lat")
    placed = store(stations.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}), "stations")
    usable = placed.where("numbikesavailable >= 1").select(F.col("station_code").alias("nearest_code"), *[F.col(c).alias(f"{c}_") for c in ("x", "y", "z", "lon", "lat")])
    cell = lambda c, edge: F.floor(F.col(c) / edge)
    edge, left, found = FIRST_CELL_M / EARTH_M, placed, []
    while True:
        near = reduce(lambda df, c: df.withColumn(f"c{c}", F.explode(F.sequence(cell(c, edge) - 1, cell(c, edge) + 1))), "xyz", left)
        there = usable.withColumns({f"c{c}": cell(f"{c}_", edge) for c in "xyz"})
        apart = F.sqrt(sum(((F.col(c) - F.col(f"{c}_")) ** 2 for c in "xyz"), F.lit(0.0)))
        best = (
            near.join(there, ["cx", "cy", "cz"])
            .where("station_code <> nearest_code")
            .groupBy("station_code")
            .agg(F.min(F.struct(apart.alias("apart"), "nearest_code", F.col("lon_").alias("to_lon"), F.col("lat_").alias("to_lat"))).alias("best"))
        )
        if edge < 2:
            best = best.where(F.col("best.apart") <= edge)
        found.append(store(best, "found"))
        left = store(left.join(found[-1], "station_code", "left_anti"), "left")
        if edge >= 2 or left.isEmpty():
            break
        edge *= GROWTH
    return placed.join(reduce(DataFrame.unionAll, found), "station_code", "left").select(
        "station_code",
        "numbikesavailable",
        F.col("best.nearest_code").alias("nearest_code"),
        distance_m(F.col("lon"), F.col("lat"), F.col("best.to_lon"), F.col("best.to_lat")).alias("distance_m"),
    )


def walk_access(areas: DataFrame, stations: DataFrame, status: DataFrame, grid: Grid) -> DataFrame:
    """Per walking area, its stations and the slots in which none of them had a bike.

    ``areas`` has ``area_id, residents, geom``, ``stations`` has ``station_code, lon, lat``.
    Each station's slots with a bike are bits of a few numbers, which areas
    combine; so a station costs an area one row, however many slots there are.
    """
    words = range((grid.count + WORD - 1) // WORD)
    slots = asof_resample(stations.select("station_code"), status, "station_code", "update_time", ["numbikesavailable"], grid)
    at = slot_index(F.col("normalized_time"), grid)
    bit = F.expr(f"shiftleft(1L, cast(at % {WORD} as int))")
    served = (
        slots.where("numbikesavailable >= 1")
        .withColumn("at", at)
        .groupBy("station_code")
        .agg(*[F.bit_or(F.when(F.floor(F.col("at") / WORD) == w, bit).otherwise(F.lit(0).cast("long"))).alias(f"w{w}") for w in words])
    )
    points = stations.join(served, "station_code", "left").select(F.struct("lon", "lat").alias("point"), *[f"w{w}" for w in words])
    inside = spatial_join(points, areas.select("area_id", "geom"))
    counts = inside.groupBy("area_id").agg(F.count("*").alias("station_count"), *[F.bit_or(f"w{w}").alias(f"w{w}") for w in words])
    with_bikes = sum((F.coalesce(F.bit_count(f"w{w}"), F.lit(0)) for w in words), F.lit(0))
    return areas.select("area_id", "residents").join(counts, "area_id", "left").select(
        "area_id", "residents", F.coalesce("station_count", F.lit(0)).alias("station_count"), (grid.count - with_bikes).cast("long").alias("hours_without_bikes")
    )
