"""Named jobs over a data folder.

Each function takes ``(spark, data_dir)``, reads the input tables stored there
as ``<name>.parquet`` and returns the job's result as a DataFrame. Jobs that
store tables write them to a fresh folder under the session's shared
checkpoint folder and return what they read back.

The run parameters of a standard daily run are module constants: the as-of
instant of the daily build and the load instant of the hourly load.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline import streaming as streams
from dockline.functions import geo
from dockline.functions.scalar import (
    base_name,
    file_stem,
    instant,
    km2,
    location_label,
    safe_ratio,
    snapshot_name,
    ts_lit,
)
from dockline.functions.timegrid import Grid, day_grid, floor_to, trailing_grid, window_grid
from dockline.operators import relational as rel
from dockline.operators.asof import asof_resample
from dockline.operators.spatial import spatial_join
from dockline.plans import analytics as an
from dockline.plans import daily, ingest, maplayer, nearby, outlook, rebalancing
from dockline.plans import models as m
from dockline.plans import quality as qa
from dockline.plans import registry as reg
from dockline.schemas import RAW_COLUMNS, RAW_SCHEMA, STATUS_SCHEMA
from dockline.session import ensure_utc, run_folder
from dockline.sources import landing, tables
from dockline.sources.parquet import read_table, scan, table_path
from dockline.streaming.alerts import AlertStream

# The as-of instant of the daily build; its hourly grid runs from
# 2026-10-24 20:00 to 2026-10-25 20:00 UTC.
AS_OF = "2026-10-25 20:30:00"
# The instant of the hourly load.
NOW = "2026-10-25 21:00:00"
# The slot of the availability heatmap, and the day of the volatility question.
HEATMAP_AT = "2026-10-25 12:00:00"
VOLATILE_DAY = "2026-10-24"


class Inputs:
    """Lazy access to the input tables of one data folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = ensure_utc(spark)
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


class Build:
    """The chain of full-build models over one data folder, each built on demand."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: str = AS_OF):
        self.t = Inputs(spark, data_dir)
        self.as_of = as_of
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, make):
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    @property
    def raw(self) -> DataFrame:
        return self.t.station_snapshots

    @property
    def profile(self) -> DataFrame:
        return self._get("profile", lambda: m.station_profile(self.raw))

    @property
    def codes(self) -> DataFrame:
        return self._get("codes", lambda: m.codes_from_profile(self.profile))

    @property
    def info(self) -> DataFrame:
        return self._get("info", lambda: m.info_from_profile(self.raw, self.profile, self.codes))

    @property
    def status(self) -> DataFrame:
        return self._get("status", lambda: m.station_status(self.raw, self.codes))

    @property
    def districts(self) -> DataFrame:
        return self._get("districts", lambda: m.district_info(self.t.districts))

    @property
    def pairs(self) -> DataFrame:
        return self._get("pairs", lambda: m.station_district(self.codes, self.info, self.districts))

    @property
    def counts(self) -> DataFrame:
        return self._get("counts", lambda: m.station_counts(self.pairs))

    @property
    def density(self) -> DataFrame:
        return self._get("density", lambda: m.station_density(self.counts, self.districts))

    def hourly(self, with_geom: bool = True) -> DataFrame:
        grid = trailing_grid(self.as_of)
        return m.status_hourly(self.status, self.pairs, grid, self.districts if with_geom else None)


# ---------------------------------------------------------------- models


def station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted stations: installed, in the city and first seen after the cutoff (full build)."""
    return Build(spark, data_dir).codes


def station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per admitted station from its latest snapshot, with its map label."""
    return Build(spark, data_dir).info


def station_info_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station attributes with one row per raw row of an admitted station."""
    b = Build(spark, data_dir)
    return m.station_info(b.raw, b.codes, latest_only=False)


def district_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """District dimension with the area in km²."""
    return Build(spark, data_dir).districts


def station_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted stations paired with the districts their location lies within."""
    return Build(spark, data_dir).pairs


def district_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct admitted stations per district."""
    return Build(spark, data_dir).counts


def sort_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The density mart without its boundaries, ordered by district id."""
    return Build(spark, data_dir).density.drop("geom").orderBy("arrondissement_id")


def station_status_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled hourly availability over the last day for every station in a district."""
    return Build(spark, data_dir).hourly()


def cross_join_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station in a district paired with every slot of the daily grid."""
    b = Build(spark, data_dir)
    grid = trailing_grid(b.as_of)
    keys = b.pairs.select("station_code").distinct()
    return keys.select("station_code", F.explode(F.array(*[ts_lit(s) for s in grid.slots()])).alias("normalized_time"))


def span_grid(raw: DataFrame) -> Grid:
    """The hours from the first to the last load of the raw table; one hour, for no station, if it is empty."""
    bounds = raw.agg(F.min("ingest_time").alias("lo"), F.max("ingest_time").alias("hi")).first()
    lo, hi = (floor_to(bounds[k] or instant(AS_OF)) for k in ("lo", "hi"))
    return Grid(lo, int((hi - lo).total_seconds() // 3600) + 1)


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole availability history of admitted stations resampled onto an hourly grid."""
    b = Build(spark, data_dir)
    out = asof_resample(b.codes, b.status, "station_code", "update_time", m.STATUS_VALUES, span_grid(b.raw))
    return out.select("station_code", "normalized_time", "numbikesavailable", "numdocksavailable", "last_record_time")


def join_enrich_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability rows of stations in a district, with that district's attributes."""
    b = Build(spark, data_dir)
    dim = b.pairs.select("station_code", "arrondissement_id", "arrondissement_name", "surface_km2")
    return rel.enrich(b.status, dim, "station_code").select(
        "station_code", "update_time", "numbikesavailable", "arrondissement_id", "arrondissement_name", "surface_km2"
    )


def stations_without_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted stations lost by the spatial assignment, with the reason."""
    b = Build(spark, data_dir)
    lost = b.codes.join(b.pairs.select("station_code"), "station_code", "left_anti")
    located = lost.join(b.info.select("station_code", "geo_location"), "station_code", "left")
    return located.select(
        "station_code",
        F.when(F.col("geo_location").isNull(), F.lit("no_location")).otherwise(F.lit("outside")).alias("reason"),
    )


def join_station_info_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every admitted code with the name and label of its latest row; codes without rows keep nulls."""
    b = Build(spark, data_dir)
    return b.codes.join(b.info.select("station_code", "station_name", "location"), "station_code", "left")


def point_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude of each admitted station's latest location."""
    info = Build(spark, data_dir).info
    return info.select("station_code", geo.lon(F.col("geo_location")).alias("lon"), geo.lat(F.col("geo_location")).alias("lat"))


# ---------------------------------------------------------------- relational operators


def filter_installed_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of installed stations in the city (exact text)."""
    return rel.installed_in(Inputs(spark, data_dir).station_snapshots)


def group_having_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose earliest feed update, over all raw rows, is after the cutoff."""
    raw = Inputs(spark, data_dir).station_snapshots
    return rel.first_seen_after(raw, "stationcode", "duedate", m.CUTOFF, alias="first_duedate")


def count_distinct_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct stations per commune name."""
    raw = Inputs(spark, data_dir).station_snapshots
    return rel.distinct_count(raw, "nom_arrondissement_communes", "stationcode", "station_count").withColumnRenamed(
        "nom_arrondissement_communes", "commune"
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct source files of the raw table with the number of loads of each."""
    raw = Inputs(spark, data_dir).station_snapshots
    return raw.groupBy("file_name").agg(F.count_distinct("ingest_time").alias("loads"))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest raw row of every station code, all columns."""
    raw = Inputs(spark, data_dir).station_snapshots
    return rel.latest_per_key(raw, ["stationcode"], "ingest_time", [F.col("file_name").desc(), F.col("name").asc_nulls_last()])


def join_admitted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of admitted stations, whatever their own flags."""
    b = Build(spark, data_dir)
    return rel.restrict(b.raw, b.codes)


def anti_join_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted codes the stored admitted-codes table does not hold yet."""
    b = Build(spark, data_dir)
    return rel.new_keys(b.codes, b.t.known_stations, "station_code")


def project_rename_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows conformed to the status shape, unfiltered."""
    return m.conform_status(Inputs(spark, data_dir).station_snapshots)


def filter_high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows loaded strictly after the status table's latest update time."""
    t = Inputs(spark, data_dir)
    return rel.newer_than(t.station_snapshots, t.status_history)


def spatial_join_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (station, point) pairs of the raw table with the districts containing the point."""
    t = Inputs(spark, data_dir)
    points = t.station_snapshots.where(F.col("coordonnees_geo").isNotNull()).select("stationcode", "coordonnees_geo").distinct()
    pairs = spatial_join(points, t.districts.select("c_ar", "geom"), point="coordonnees_geo", geom="geom")
    return pairs.select("stationcode", F.col("coordonnees_geo.lon").alias("lon"), F.col("coordonnees_geo.lat").alias("lat"), "c_ar")


def point_within_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containment flag of every distinct raw point against every district.

    Every (point, district) pair is part of the answer, so this is a true cross
    product of the distinct points with the district set (broadcast: the
    district table is a fixed-size dimension whose size Spark checks).
    """
    t = Inputs(spark, data_dir)
    points = t.station_snapshots.where(F.col("coordonnees_geo").isNotNull()).select(
        F.col("coordonnees_geo.lon").alias("lon"), F.col("coordonnees_geo.lat").alias("lat")
    ).distinct()
    shapes = t.districts.select("c_ar", "geom", geo.bbox(F.col("geom")).alias("box"))
    point = F.struct(F.col("lon"), F.col("lat"))
    return points.crossJoin(shapes).select(
        "lon", "lat", "c_ar", geo.within_fast(point, F.col("geom"), F.col("box")).alias("within")
    )


def location_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map label 'lat,lon' for every distinct raw station point, null included."""
    raw = Inputs(spark, data_dir).station_snapshots
    pts = raw.select("coordonnees_geo").distinct()
    return pts.select(
        F.col("coordonnees_geo.lon").alias("lon"),
        F.col("coordonnees_geo.lat").alias("lat"),
        location_label(F.col("coordonnees_geo")).alias("location"),
    )


# ---------------------------------------------------------------- marts and functions


def district_station_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station density mart, stored (replacing any earlier content) and read back in id order."""
    b = Build(spark, data_dir)
    stored = tables.materialize(b.density, f"{run_folder(spark, 'district_station_density')}/mart")
    return stored.orderBy("arrondissement_id")


def area_km2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's area converted from m² to km²."""
    return Inputs(spark, data_dir).districts.select("c_ar", km2(F.col("surface")).alias("surface_km2"))


def safe_ratio_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station density of every district, zero-station and zero-area districts included."""
    b = Build(spark, data_dir)
    counts = b.counts.withColumnRenamed("arrondissement_id", "c_ar")
    d = b.t.districts.select("c_ar", "surface").join(counts, "c_ar", "left")
    n = F.coalesce(F.col("station_count"), F.lit(0)).cast("long")
    return d.select("c_ar", n.alias("station_count"), safe_ratio(n, km2(F.col("surface"))).alias("station_density"))


def backfill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every district's ISO region code, with the constant where it is missing."""
    return ingest.backfill(Inputs(spark, data_dir).districts, "iso_code", ingest.ISO_CODE).select("c_ar", "iso_code")


def snapshot_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot file name and stem, in Paris wall time, of every load instant of the raw table."""
    raw = Inputs(spark, data_dir).station_snapshots
    t = raw.select("ingest_time").distinct()
    name = snapshot_name(F.col("ingest_time"))
    return t.select("ingest_time", name.alias("file_name"), file_stem(name).alias("stem"))


# ---------------------------------------------------------------- dashboards


def station_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation, minimum and maximum of available bikes per station over the daily grid."""
    return an.fluctuation(Build(spark, data_dir).hourly(with_geom=False))


def station_volatility_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day volatility of available bikes per station on an hourly grid."""
    b = Build(spark, data_dir)
    end = floor_to(instant(b.as_of))
    grid = window_grid(end - timedelta(days=7), end)
    return an.volatility(b.status, b.pairs, grid)


def bike_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes at each station location at noon of the as-of day."""
    return an.heatmap(Build(spark, data_dir).hourly(with_geom=False), HEATMAP_AT)


def station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability over the daily grid for the station with the smallest code."""
    return an.station_trend(Build(spark, data_dir).hourly(with_geom=False))


def district_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total available bikes per district per hour."""
    return an.district_trend(Build(spark, data_dir).hourly(with_geom=False))


def district_bike_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available bikes and bikes per km² per district per hour."""
    return an.bike_density(Build(spark, data_dir).hourly(with_geom=False))


def top_volatile_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station with the most volatile bike availability on the day before the as-of day."""
    b = Build(spark, data_dir)
    return an.top_volatile(b.status, b.pairs, day_grid(VOLATILE_DAY))


def top_bike_density_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district with the highest mean parked-bike density over the past day."""
    b = Build(spark, data_dir)
    end = floor_to(instant(b.as_of))
    return an.top_bike_density(b.hourly(with_geom=False), end - timedelta(hours=24), end)


def top_station_density_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district with the highest station density."""
    return an.top_station_density(Build(spark, data_dir).density)


# ---------------------------------------------------------------- quality


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, file, load) combinations occurring more than once in the raw table."""
    raw = Inputs(spark, data_dir).station_snapshots
    return qa.duplicates(raw, ["stationcode", "file_name", "ingest_time"])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows missing a point, a bike count or a feed time."""
    raw = Inputs(spark, data_dir).station_snapshots
    return qa.nulls(raw, ["coordonnees_geo", "numbikesavailable", "duedate"])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five declared checks over full builds; one row per check with its failure count."""
    b = Build(spark, data_dir)
    return qa.run_checks(b.codes, b.status, b.info, b.districts)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest load instant of the raw table and its age at the as-of instant."""
    return qa.freshness(Inputs(spark, data_dir).station_snapshots, AS_OF)


def audit_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files flagged empty, unreadable or missing feed columns, from the landing listing."""
    return qa.audit_files(Inputs(spark, data_dir).landing_files)


def dedup_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw snapshots without reloads of a file and without exact repeated rows."""
    raw = Inputs(spark, data_dir).station_snapshots
    first = raw.groupBy("file_name").agg(F.min("ingest_time").alias("_first"))
    kept = raw.join(first, "file_name", "inner").where(F.col("ingest_time") == F.col("_first"))
    return kept.select(*RAW_COLUMNS).distinct()


# ---------------------------------------------------------------- registry


def registry_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the registry: the stored one is kept as it is, none is created over it."""
    path = f"{run_folder(spark, 'registry_create')}/file_registry"
    tables.write_version(Inputs(spark, data_dir).file_registry, path, 1)
    return reg.open_registry(spark, path)


def registry_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after registering every landed name it does not know yet."""
    t = Inputs(spark, data_dir)
    names = t.landing_files.select(base_name(F.col("path")).alias("file_name"))
    return reg.register(t.file_registry, names, NOW)


def registry_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names waiting to be loaded."""
    return reg.pending(Inputs(spark, data_dir).file_registry)


def registry_mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after marking the files of the pending batch PROCESSED."""
    t = Inputs(spark, data_dir)
    return reg.mark_processed(t.file_registry, t.pending_snapshots.select("file_name"), NOW)


def registry_mark_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after marking unreadable and incomplete landed files FAILED."""
    t = Inputs(spark, data_dir)
    return reg.mark_failed(t.file_registry, qa.load_errors(t.landing_files), NOW)


def registry_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after marking every file already in the raw table PROCESSED."""
    t = Inputs(spark, data_dir)
    return reg.reconcile(t.file_registry, t.station_snapshots, NOW)


# ---------------------------------------------------------------- sources and sinks


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw snapshot files as a typed table, read in place."""
    return scan(spark, table_path(data_dir, "station_snapshots"), RAW_SCHEMA)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district dimension stored as a table (replacing earlier content) and read back."""
    path = f"{run_folder(spark, 'materialize_table')}/district_info"
    dim = Build(spark, data_dir).districts
    return tables.materialize(dim, path)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw tables as named relations and count each through SQL."""
    t = Inputs(spark, data_dir)
    names = tables.register_views(
        {"raw_snapshots": t.station_snapshots, "raw_districts": t.districts, "file_registry": t.file_registry}
    )
    counts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows stamped with their file name and the load instant."""
    return ingest.add_lineage(Inputs(spark, data_dir).pending_snapshots, NOW)


def append_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after appending the landed batch with lineage (no deduplication).

    The batch is stored as its own folder and read together with the stored raw
    table.
    """
    t = Inputs(spark, data_dir)
    raw_path = f"{run_folder(spark, 'append_snapshots')}/raw_snapshots"
    batch = ingest.write_batch(ingest.add_lineage(t.pending_snapshots, NOW), raw_path, "appended")
    return ingest.append_snapshots(t.station_snapshots, batch)


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landed rows as one snapshot per file name; returns the manifest."""
    landing_dir = f"{run_folder(spark, 'land_snapshots')}/landing"
    return landing.land(Inputs(spark, data_dir).pending_snapshots, landing_dir)


def write_day_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the full status build partitioned by day; rows per stored day, read back."""
    path = f"{run_folder(spark, 'write_day_partitioned')}/station_status"
    tables.write_by_day(Build(spark, data_dir).status, path, "update_time")
    return tables.read_by_day(spark, path, STATUS_SCHEMA, keep_day=True).groupBy("day").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the status history, stored partitioned by day and read back."""
    path = f"{run_folder(spark, 'station_status')}/station_status"
    tables.write_by_day(Build(spark, data_dir).status, path, "update_time")
    return tables.read_by_day(spark, path, STATUS_SCHEMA)


# ---------------------------------------------------------------- incremental builds


def station_codes_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The admitted-codes table after an incremental run, written as a new version."""
    root = run_folder(spark, "station_codes_incremental")
    return daily.update_codes(spark, Build(spark, data_dir), f"{root}/known_stations", seed=True)


def station_status_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status table after appending rows newer than its high-water mark, merged by day."""
    root = run_folder(spark, "station_status_incremental")
    b = Build(spark, data_dir)
    codes = daily.update_codes(spark, b, f"{root}/known_stations", seed=True)
    return daily.update_status(spark, b, codes, f"{root}/station_status", root, seed=True)


def station_status_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly table after merging the last 25 slots, rewriting only touched days."""
    root = run_folder(spark, "station_status_hourly_upsert")
    b = Build(spark, data_dir)
    return daily.update_hourly(spark, b, b.pairs, f"{root}/station_status_hourly", root, seed=True)


def daily_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily build of every table, then the five declared checks."""
    return daily.daily_build(spark, Build(spark, data_dir), run_folder(spark, "daily_transform"))


# ---------------------------------------------------------------- loads


def hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly load at the load instant: the rows it appended to the raw table."""
    t = Inputs(spark, data_dir)
    root = run_folder(spark, "hourly_ingest")
    registry_path = f"{root}/file_registry"
    tables.write_version(t.file_registry, registry_path, 1)
    result = ingest.hourly_load(
        spark, registry_path, t.landing_files, t.pending_snapshots, t.station_snapshots, f"{root}/raw_snapshots", NOW
    )
    return result.rows


def bootstrap_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run on an empty system; the district table as loaded."""
    t = Inputs(spark, data_dir)
    return ingest.bootstrap(
        spark, run_folder(spark, "bootstrap_tables"), t.districts, t.landing_files, t.pending_snapshots, NOW
    )


# ---------------------------------------------------------------- geometry and map layer


def decode_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """District boundaries decoded from their binary (WKB) form."""
    return Inputs(spark, data_dir).districts.select("c_ar", geo.decode_wkb(F.col("geom_wkb")).alias("geom"))


def geometry_to_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district boundary as GeoJSON geometry text."""
    return Inputs(spark, data_dir).districts.select("c_ar", geo.to_geojson(F.col("geom")).alias("geojson"))


def geometry_from_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's GeoJSON text parsed back into nested polygons."""
    return Inputs(spark, data_dir).districts.select("c_ar", geo.from_geojson(F.col("geo_shape")).alias("geom"))


def district_centroid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label point and text of each district of the density mart."""
    return maplayer.centroid_labels(Build(spark, data_dir).density)


def geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One GeoJSON Feature per density-mart row, also written as GeoJSON lines."""
    density = Build(spark, data_dir).density
    props = ["arrondissement_id", "arrondissement_name", "station_count", "surface_km2", "station_density"]
    root = run_folder(spark, "geojson_features")
    feats = tables.materialize(maplayer.to_features(density, "geom", props, "arrondissement_id"), f"{root}/layer")
    maplayer.write_feature_lines(feats, f"{root}/features")
    return feats


def choropleth_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six equal-width colour classes of station density."""
    density = Build(spark, data_dir).density.select("arrondissement_id", "station_density")
    return maplayer.classify(tables.materialize(density, f"{run_folder(spark, 'choropleth')}/density"), "station_density")


def map_layer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map-ready density layer, stored once; its features are also written as lines and as one collection."""
    root = run_folder(spark, "map_layer_export")
    density = tables.materialize(Build(spark, data_dir).density, f"{root}/density")
    layer = tables.materialize(maplayer.map_layer(density), f"{root}/layer")
    maplayer.write_feature_lines(layer, f"{root}/features")
    maplayer.collection_lines(layer, "arrondissement_id").write.mode("overwrite").text(f"{root}/collection")
    return layer


# ---------------------------------------------------------------- streams


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability history of admitted stations maintained from the raw table read as a stream."""
    root = run_folder(spark, "stream_station_status")
    job = streams.StatusStream(spark, table_path(data_dir, "station_snapshots"), root)
    job.run()
    return job.result()


def stream_ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sink after every landed snapshot was appended once, by a file stream."""
    t = Inputs(spark, data_dir)
    root = run_folder(spark, "stream_ingest_snapshots")
    landing.land(t.pending_snapshots, f"{root}/landing")
    streams.ingest_stream(spark, f"{root}/landing", f"{root}/raw_sink", f"{root}/_checkpoint", t.landing_files)
    return streams.read_sink(spark, f"{root}/raw_sink")


# ---------------------------------------------------------------- operations


def station_empty_full_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each station spent empty (no bike) or full (no free dock) over the daily grid."""
    return an.empty_full_hours(Build(spark, data_dir).hourly(with_geom=False))


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours between the first and last load of the raw table with no load."""
    return qa.load_gaps(Inputs(spark, data_dir).station_snapshots)


def late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files first loaded an hour or more after the landing instant in their name."""
    return qa.late_loads(Inputs(spark, data_dir).station_snapshots)


def district_service_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district over the last seven days of hourly slots: hours empty or full and the worst station."""
    b = Build(spark, data_dir)
    end = floor_to(instant(b.as_of))
    return an.district_service_failures(b.status, b.pairs, window_grid(end - timedelta(days=7), end))


def station_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when, until when and how steadily is each station in the feed?"""
    return qa.station_lifecycle(Inputs(spark, data_dir).station_snapshots)


def registry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many files were pending, failed or late at each hourly load run?"""
    t = Inputs(spark, data_dir)
    return qa.registry_backlog(t.file_registry, t.station_snapshots, AS_OF)


def station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bikes were taken from and returned to each station on each day?"""
    b = Build(spark, data_dir)
    return an.station_turnover(b.raw, b.codes)


def typical_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bikes does each station usually have, and how often none, by weekday and hour?"""
    b = Build(spark, data_dir)
    return an.typical_week(asof_resample(b.codes, b.status, "station_code", "update_time", ["numbikesavailable"], span_grid(b.raw)))


def nearest_available_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where is the nearest other station with a bike, for riders who find theirs empty?"""
    b = Build(spark, data_dir)
    return nearby.nearest_available(nearby.located_stations(b.raw, b.codes, ["numbikesavailable"]))


def walk_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """In how many hours of the last week did no station within a short walk have a bike?"""
    b = Build(spark, data_dir)
    span = span_grid(b.raw)
    week = Grid(max(span.start, span.end - timedelta(hours=167)), min(span.count, 168))
    return nearby.walk_access(b.t.walk_areas, nearby.located_stations(b.raw, b.codes, []), b.status, week)


def bike_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bikes will each station have in the next 24 hours? The last day is held back, to compare."""
    b = Build(spark, data_dir)
    span = span_grid(b.raw)
    as_of = span.end - timedelta(hours=outlook.AHEAD)
    until = b.raw.where(F.col("ingest_time") <= ts_lit(as_of))
    every = until.select(F.col("stationcode").alias("station_code")).distinct()
    resample = lambda keys, status, grid: asof_resample(keys, status, "station_code", "update_time", ["numbikesavailable"], grid)
    history = resample(every, m.conform_status(until), Grid(span.start, max(span.count - outlook.AHEAD, 0)))
    ahead = outlook.forecast(tables.materialize(history, f"{run_folder(spark, 'bike_forecast')}/history"), as_of)
    hour = F.timestamp_seconds(F.unix_timestamp(ts_lit(as_of)) + 3600 * F.col("ahead"))
    actual = resample(b.codes, b.status, Grid(as_of + timedelta(hours=1), outlook.AHEAD)).withColumnRenamed("numbikesavailable", "actual_bikes")
    return ahead.withColumn("normalized_time", hour).join(actual, ["station_code", "normalized_time"]).select(
        "station_code", "normalized_time", "forecast_bikes", "actual_bikes"
    )


def station_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stations fill and empty at the same times of the day?"""
    b = Build(spark, data_dir)
    slots = asof_resample(b.codes, b.status, "station_code", "update_time", ["numbikesavailable", "numdocksavailable"], span_grid(b.raw))
    return outlook.rhythm_groups(tables.materialize(outlook.day_profiles(slots), f"{run_folder(spark, 'station_rhythms')}/profiles"))


def live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When was each station without bikes for 30 minutes or more, by the stream that alerts crews to it?"""
    job = AlertStream(spark, table_path(data_dir, "station_snapshots"), run_folder(spark, "live_alerts"))
    job.run()
    return job.result()


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which nearly full stations should send how many bikes to which nearly empty ones?"""
    b = Build(spark, data_dir)
    return rebalancing.plan(nearby.located_stations(b.raw, b.codes, ["numbikesavailable", "numdocksavailable"]))
