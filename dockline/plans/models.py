"""The station and district models.

Each model is a function from DataFrames to a DataFrame; the incremental ones
take the table as the last run left it (``existing``), where None means a full
build. Grain: one row per station (its latest snapshot), per district, per
station-hour.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.scalar import km2, location_label, safe_ratio, ts_lit
from dockline.functions.timegrid import Grid
from dockline.operators.asof import asof_resample
from dockline.operators.relational import (
    first_seen_after,
    greatest_by_key,
    installed_in,
    latest_by_aggregate,
    qualifying_duedate,
    new_keys,
    restrict,
)
from dockline.operators.spatial import spatial_join

CITY = "Paris"
# Stations whose first qualifying feed update is at or before this instant are never admitted.
CUTOFF = "2025-01-01 00:00:00"


def station_codes(
    raw: DataFrame, city: str = CITY, cutoff: str | datetime = CUTOFF, existing: DataFrame | None = None
) -> DataFrame:
    """Admitted station codes: ``station_code``.

    A station is admitted when its installed, in-city rows have a smallest
    ``duedate`` strictly after the cutoff. Incremental runs only add codes
    (null equal to null), so admission is permanent.
    """
    admitted = first_seen_after(installed_in(raw, city), "stationcode", "duedate", cutoff).select(
        F.col("stationcode").alias("station_code")
    )
    if existing is None:
        return admitted
    return existing.select("station_code").unionByName(new_keys(admitted, existing, "station_code"))


def station_profile(raw: DataFrame, city: str = CITY) -> DataFrame:
    """One pass over the raw table per station: ``stationcode, first_qualifying, newest``.

    ``first_qualifying`` is the smallest ``duedate`` of installed, in-city rows
    (what admission looks at), ``newest`` the greatest load time (where the
    station's latest attributes are). Both are fixed-width, so this is a single
    hash aggregate that combines on the map side and serves both admission and
    the latest attributes.
    """
    return raw.groupBy("stationcode").agg(
        F.min(qualifying_duedate(city)).alias("first_qualifying"), F.max("ingest_time").alias("newest")
    )


def codes_from_profile(profile: DataFrame, cutoff: str | datetime = CUTOFF) -> DataFrame:
    """Admitted codes from a station profile: the same rule as :func:`station_codes`."""
    return profile.where(F.col("first_qualifying") > ts_lit(cutoff)).select(F.col("stationcode").alias("station_code"))


def info_from_profile(raw: DataFrame, profile: DataFrame, codes: DataFrame) -> DataFrame:
    """:func:`station_info` for admitted stations, using the profile's newest load time."""
    newest = restrict(profile, codes).select(F.col("stationcode").alias("_key"), F.col("newest").alias("_newest"))
    at_newest = raw.join(
        F.broadcast(newest), (raw["stationcode"] == newest["_key"]) & raw["ingest_time"].eqNullSafe(newest["_newest"]), "left_semi"
    )
    return _info_columns(greatest_by_key(at_newest, "stationcode", LATEST_ORDER, INFO_PAYLOAD))


LATEST_ORDER = ["ingest_time", "file_name"]
INFO_PAYLOAD = ["name", "coordonnees_geo", "code_insee_commune"]


def latest_snapshot(raw: DataFrame, payload: list[str] = INFO_PAYLOAD) -> DataFrame:
    """Per station code, the payload of its newest row (greatest ingest_time, then file_name)."""
    return latest_by_aggregate(raw, "stationcode", LATEST_ORDER, payload)


def _info_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("stationcode").alias("station_code"),
        F.col("name").alias("station_name"),
        F.col("coordonnees_geo").alias("geo_location"),
        F.col("code_insee_commune").alias("postal_code"),
        location_label(F.col("coordonnees_geo")).alias("location"),
    )


def station_info(raw: DataFrame, codes: DataFrame, latest_only: bool = True) -> DataFrame:
    """Station attributes of admitted stations.

    ``latest_only`` gives one row per station from its newest row, whatever
    that row's flags; otherwise one row per raw row, as the plain join would.
    Columns: ``station_code, station_name, geo_location, postal_code, location``.
    """
    if latest_only:
        rows = restrict(latest_snapshot(raw), codes)
    else:
        rows = restrict(raw, codes)
    return _info_columns(rows)


def station_status(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Availability rows of admitted stations, one per raw row.

    Columns: ``station_code, numbikesavailable, numdocksavailable, update_time``.
    """
    return conform_status(restrict(raw, codes))


def conform_status(raw: DataFrame) -> DataFrame:
    """Raw rows in the status shape: renamed and cast, nothing filtered."""
    return raw.select(
        F.col("stationcode").cast("string").alias("station_code"),
        F.col("numbikesavailable").cast("long").alias("numbikesavailable"),
        F.col("numdocksavailable").cast("long").alias("numdocksavailable"),
        F.col("ingest_time").alias("update_time"),
    )


def district_info(raw_districts: DataFrame) -> DataFrame:
    """District dimension: ``arrondissement_id, arrondissement_name, postal_code, surface_km2, geom``."""
    return raw_districts.select(
        F.col("c_ar").cast("long").alias("arrondissement_id"),
        F.col("l_aroff").alias("arrondissement_name"),
        F.col("c_arinsee").cast("long").alias("postal_code"),
        km2(F.col("surface")).alias("surface_km2"),
        F.col("geom"),
    )


def station_district(codes: DataFrame, info: DataFrame, districts: DataFrame) -> DataFrame:
    """Assign admitted stations to the districts that strictly contain their point.

    ``codes`` left-joined to ``info`` (so codes without attributes reach the
    join with a null point and drop out there), then the spatial join. Columns:
    ``station_code, station_name, location, arrondissement_id,
    arrondissement_name, geom, surface_km2``.
    """
    stations = codes.join(info.select("station_code", "station_name", "geo_location", "location"), "station_code", "left")
    pairs = spatial_join(stations, districts, point="geo_location", geom="geom")
    return pairs.select(
        "station_code",
        "station_name",
        "location",
        "arrondissement_id",
        "arrondissement_name",
        "geom",
        "surface_km2",
    )


def station_counts(pairs: DataFrame) -> DataFrame:
    """Distinct stations per district: ``arrondissement_id, station_count``."""
    return pairs.groupBy("arrondissement_id").agg(F.count_distinct("station_code").alias("station_count"))


def station_density(counts: DataFrame, districts: DataFrame) -> DataFrame:
    """Stations per km² for each district with stations, ordered by district id.

    Density is rounded to two decimals and null for a zero or null area.
    """
    return (
        counts.join(districts, "arrondissement_id", "inner")
        .select(
            "arrondissement_id",
            "arrondissement_name",
            "station_count",
            "surface_km2",
            safe_ratio(F.col("station_count"), F.col("surface_km2")).alias("station_density"),
            "geom",
        )
        .orderBy("arrondissement_id")
    )


STATUS_VALUES = ["numdocksavailable", "numbikesavailable"]


def status_grid(status: DataFrame, stations: DataFrame, grid: Grid) -> DataFrame:
    """Latest availability at or before each slot for each station of ``stations``.

    Columns: ``station_code, normalized_time, numdocksavailable,
    numbikesavailable, last_record_time``.
    """
    keys = stations.select("station_code").distinct()
    return asof_resample(keys, status, "station_code", "update_time", STATUS_VALUES, grid)


def status_hourly(status: DataFrame, pairs: DataFrame, grid: Grid, districts: DataFrame | None = None) -> DataFrame:
    """Gap-filled hourly availability of every station in a district.

    Station attributes are attached after the resample, and the district
    boundary last, from the district dimension (``arrondissement_id, geom``),
    so the wide polygon never travels through the window. Without
    ``districts`` the rows carry no ``geom`` (the stored hourly table).
    """
    return attach_station(status_grid(status, pairs, grid), pairs, districts)


def attach_station(slots: DataFrame, pairs: DataFrame, districts: DataFrame | None = None) -> DataFrame:
    """Hourly slots with the station's attributes, and the district boundary when ``districts`` is given."""
    attrs = pairs.select("station_code", "station_name", "arrondissement_id", "arrondissement_name", "location", "surface_km2")
    out = slots.join(attrs, "station_code", "inner")
    cols = [
        "station_code",
        "normalized_time",
        "numdocksavailable",
        "numbikesavailable",
        "last_record_time",
        "station_name",
        "arrondissement_name",
        "location",
    ]
    if districts is not None:
        out = out.join(districts.select("arrondissement_id", "geom"), "arrondissement_id", "inner")
        return out.select(*cols, "geom", "surface_km2")
    return out.select(*cols, "surface_km2")
