"""SQL (DuckDB dialect) stating what each named job returns.

Each constant is a standalone query over the input tables registered as views
under their table names (``station_snapshots``, ``districts``, ...), with the
session zone set to UTC. The tests run them in DuckDB and compare the result
with the Spark job row for row. They use different methods from the Spark
plans on purpose: window ranks instead of struct maxima, ``ASOF JOIN`` instead
of the resample, edges unnested into rows and grouped instead of higher-order
functions for containment.
"""

from __future__ import annotations

CUTOFF = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
AS_OF = "TIMESTAMPTZ '2026-10-25 20:30:00+00'"
NOW = "TIMESTAMPTZ '2026-10-25 21:00:00+00'"
GRID_START = "TIMESTAMPTZ '2026-10-24 20:00:00+00'"
GRID_END = "TIMESTAMPTZ '2026-10-25 20:00:00+00'"

FEED = (
    "stationcode, name, is_installed, capacity, numdocksavailable, numbikesavailable, mechanical, ebike, "
    "is_renting, is_returning, duedate, coordonnees_geo, nom_arrondissement_communes, code_insee_commune, "
    "station_opening_hours"
)
RAW = FEED + ", file_name, ingest_time"

_ADMITTED = f"""admitted AS (
  SELECT stationcode AS station_code FROM station_snapshots
  WHERE is_installed = 'OUI' AND nom_arrondissement_communes = 'Paris'
  GROUP BY stationcode
  HAVING min(duedate) > {CUTOFF}
)"""

_LATEST = """latest AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (
      PARTITION BY stationcode ORDER BY ingest_time DESC, file_name DESC, name ASC NULLS LAST) AS rn
    FROM station_snapshots s)
  WHERE rn = 1
)"""

# The newest row per station for its attributes; rows tied on (ingest_time,
# file_name) are broken by the greatest (name, point, commune code), nulls lowest.
_LATEST_INFO = """latest_info AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (
      PARTITION BY stationcode ORDER BY ingest_time DESC, file_name DESC, name DESC NULLS LAST,
        (coordonnees_geo IS NOT NULL) DESC, coordonnees_geo.lon DESC NULLS LAST, coordonnees_geo.lat DESC NULLS LAST,
        code_insee_commune DESC NULLS LAST) AS rn
    FROM station_snapshots s)
  WHERE rn = 1
)"""

_INFO = """info AS (
  SELECT l.stationcode AS station_code, l.name AS station_name, l.coordonnees_geo AS geo_location,
         l.code_insee_commune AS postal_code,
         CAST(l.coordonnees_geo.lat AS VARCHAR) || ',' || CAST(l.coordonnees_geo.lon AS VARCHAR) AS location
  FROM latest_info l JOIN admitted a ON a.station_code = l.stationcode
)"""

_DISTRICT_INFO = """dinfo AS (
  SELECT c_ar AS arrondissement_id, l_aroff AS arrondissement_name, c_arinsee AS postal_code,
         surface / 1000000.0 AS surface_km2, geom
  FROM districts
)"""

# Containment by even-odd ray casting over edges unnested into rows:
# a point is within a district when, for some part, it is strictly inside the
# shell (odd crossings, no edge touched) and strictly outside every hole.
_EDGES = """parts AS (
  SELECT c_ar, unnest(geom) AS part, generate_subscripts(geom, 1) AS pi FROM districts WHERE geom IS NOT NULL
), rings AS (
  SELECT c_ar, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM parts
), edges AS (
  SELECT c_ar, pi, ri, ring[k].lon AS x1, ring[k].lat AS y1, ring[k + 1].lon AS x2, ring[k + 1].lat AS y2
  FROM (SELECT c_ar, pi, ri, ring, unnest(generate_series(1, len(ring) - 1)) AS k FROM rings)
), ring_counts AS (
  SELECT c_ar, pi, count(DISTINCT ri) AS n_rings FROM edges GROUP BY c_ar, pi
)"""


def _within(points: str, key: str) -> str:
    """CTEs ``ring_pos, part_ok, inside`` giving (key..., c_ar) for points within districts.

    ``points`` is a CTE with the key columns (comma-separated names) and ``lon, lat``.
    """
    pkey = ", ".join(f"p.{k.strip()}" for k in key.split(","))
    return f"""ring_pos AS (
  SELECT {pkey}, e.c_ar, e.pi, e.ri,
    sum(CASE WHEN ((e.y1 > p.lat) <> (e.y2 > p.lat))
              AND ((e.y2 > e.y1 AND (e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) > 0)
                OR (e.y2 < e.y1 AND (e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) < 0))
             THEN 1 ELSE 0 END) AS crossings,
    bool_or((e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) = 0
            AND p.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS touches
  FROM {points} p CROSS JOIN edges e
  GROUP BY ALL
), part_ok AS (
  SELECT {key}, c_ar, pi
  FROM ring_pos
  GROUP BY ALL
  HAVING bool_and(NOT touches AND (CASE WHEN ri = 1 THEN crossings % 2 = 1 ELSE crossings % 2 = 0 END))
     AND bool_or(ri = 1)
), inside AS (
  SELECT DISTINCT {key}, c_ar FROM part_ok
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_STATION_POINTS = """spts AS (
  SELECT station_code, geo_location.lon AS lon, geo_location.lat AS lat FROM info
  WHERE geo_location IS NOT NULL AND geo_location.lon IS NOT NULL AND geo_location.lat IS NOT NULL
)"""

_PAIRS = """pairs AS (
  SELECT i.station_code, i.station_name, i.location, d.arrondissement_id, d.arrondissement_name, d.geom, d.surface_km2
  FROM inside w JOIN info i ON i.station_code = w.station_code JOIN dinfo d ON d.arrondissement_id = w.c_ar
)"""

_PAIR_CTES = (_ADMITTED, _LATEST_INFO, _INFO, _DISTRICT_INFO, _EDGES, _STATION_POINTS, _within("spts", "station_code"), _PAIRS)

_STATUS = """status AS (
  SELECT s.stationcode AS station_code, s.numbikesavailable, s.numdocksavailable, s.ingest_time AS update_time
  FROM station_snapshots s JOIN admitted a ON a.station_code = s.stationcode
)"""

# One status row per (station, update_time) for the as-of match: ties are
# broken by the greatest (docks, bikes), nulls lowest.
_STATUS_ONE = """status_one AS (
  SELECT station_code, numbikesavailable, numdocksavailable, update_time FROM (
    SELECT *, row_number() OVER (PARTITION BY station_code, update_time
      ORDER BY numdocksavailable DESC NULLS LAST, numbikesavailable DESC NULLS LAST) AS rn
    FROM status)
  WHERE rn = 1
)"""

_DENSITY = """counts AS (
  SELECT arrondissement_id, count(DISTINCT station_code) AS station_count FROM pairs GROUP BY arrondissement_id
), density AS (
  SELECT c.arrondissement_id, d.arrondissement_name, c.station_count, d.surface_km2,
         round(c.station_count / nullif(d.surface_km2, 0), 2) AS station_density, d.geom
  FROM counts c JOIN dinfo d USING (arrondissement_id)
)"""


def _grid(start: str, end: str, name: str = "slots") -> str:
    return f"""{name} AS (
  SELECT unnest(generate_series({start}, {end}, INTERVAL 1 HOUR)) AS normalized_time
)"""


_HOURLY = """grid AS (
  SELECT p.station_code, s.normalized_time FROM (SELECT DISTINCT station_code FROM pairs) p CROSS JOIN slots s
), filled AS (
  SELECT g.station_code, g.normalized_time, st.numdocksavailable, st.numbikesavailable, st.update_time AS last_record_time
  FROM grid g ASOF LEFT JOIN status_one st
    ON g.station_code = st.station_code AND g.normalized_time >= st.update_time
), hourly AS (
  SELECT f.station_code, f.normalized_time, f.numdocksavailable, f.numbikesavailable, f.last_record_time,
         p.station_name, p.arrondissement_name, p.location, p.geom, p.surface_km2
  FROM filled f JOIN pairs p USING (station_code)
)"""

_HOURLY_CTES = _PAIR_CTES + (_STATUS, _STATUS_ONE, _grid(GRID_START, GRID_END), _HOURLY)

STATION_CODES = _with(_ADMITTED) + "SELECT station_code FROM admitted"

STATION_INFO = _with(_ADMITTED, _LATEST_INFO, _INFO) + "SELECT * FROM info"

STATION_INFO_ALL_ROWS = (
    _with(_ADMITTED)
    + """SELECT s.stationcode AS station_code, s.name AS station_name, s.coordonnees_geo AS geo_location,
       s.code_insee_commune AS postal_code,
       CAST(s.coordonnees_geo.lat AS VARCHAR) || ',' || CAST(s.coordonnees_geo.lon AS VARCHAR) AS location
FROM station_snapshots s JOIN admitted a ON a.station_code = s.stationcode"""
)

STATION_STATUS = _with(_ADMITTED, _STATUS) + "SELECT * FROM status"

DISTRICT_INFO = _with(_DISTRICT_INFO) + "SELECT * FROM dinfo"

STATION_DISTRICT = _with(*_PAIR_CTES) + "SELECT * FROM pairs"

DISTRICT_STATION_COUNTS = (
    _with(*_PAIR_CTES)
    + "SELECT arrondissement_id, count(DISTINCT station_code) AS station_count FROM pairs GROUP BY arrondissement_id"
)

DISTRICT_STATION_DENSITY = _with(*_PAIR_CTES, _DENSITY) + "SELECT * FROM density ORDER BY arrondissement_id"

SORT_BY_DISTRICT = (
    _with(*_PAIR_CTES, _DENSITY)
    + "SELECT arrondissement_id, arrondissement_name, station_count, surface_km2, station_density FROM density "
    "ORDER BY arrondissement_id"
)

STATION_STATUS_HOURLY = _with(*_HOURLY_CTES) + "SELECT * FROM hourly"

CROSS_JOIN_TIME_GRID = (
    _with(*_PAIR_CTES, _grid(GRID_START, GRID_END))
    + "SELECT p.station_code, s.normalized_time FROM (SELECT DISTINCT station_code FROM pairs) p CROSS JOIN slots s"
)

ASOF_JOIN = (
    _with(
        _ADMITTED,
        _STATUS,
        _STATUS_ONE,
        """bounds AS (
  SELECT date_trunc('hour', min(ingest_time)) AS lo, date_trunc('hour', max(ingest_time)) AS hi FROM station_snapshots
), slots AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS normalized_time FROM bounds
), grid AS (
  SELECT a.station_code, s.normalized_time FROM admitted a CROSS JOIN slots s
)""",
    )
    + """SELECT g.station_code, g.normalized_time, st.numbikesavailable, st.numdocksavailable,
       st.update_time AS last_record_time
FROM grid g ASOF LEFT JOIN status_one st ON g.station_code = st.station_code AND g.normalized_time >= st.update_time"""
)

JOIN_ENRICH_DIMENSION = (
    _with(*_PAIR_CTES, _STATUS)
    + """SELECT s.station_code, s.update_time, s.numbikesavailable, p.arrondissement_id, p.arrondissement_name, p.surface_km2
FROM status s JOIN pairs p USING (station_code)"""
)

STATIONS_WITHOUT_DISTRICT = (
    _with(*_PAIR_CTES)
    + """SELECT a.station_code, CASE WHEN i.geo_location IS NULL THEN 'no_location' ELSE 'outside' END AS reason
FROM admitted a LEFT JOIN info i USING (station_code)
WHERE a.station_code NOT IN (SELECT station_code FROM pairs)"""
)

JOIN_STATION_INFO_LEFT = (
    _with(_ADMITTED, _LATEST_INFO, _INFO)
    + "SELECT a.station_code, i.station_name, i.location FROM admitted a LEFT JOIN info i USING (station_code)"
)

POINT_COORDINATES = (
    _with(_ADMITTED, _LATEST_INFO, _INFO)
    + "SELECT station_code, geo_location.lon AS lon, geo_location.lat AS lat FROM info"
)

FILTER_INSTALLED_IN_CITY = (
    f"SELECT {RAW} FROM station_snapshots WHERE is_installed = 'OUI' AND nom_arrondissement_communes = 'Paris'"
)

GROUP_HAVING_MIN = f"""SELECT stationcode, min(duedate) AS first_duedate FROM station_snapshots
GROUP BY stationcode HAVING min(duedate) > {CUTOFF}"""

COUNT_DISTINCT_BY_GROUP = """SELECT nom_arrondissement_communes AS commune, count(DISTINCT stationcode) AS station_count
FROM station_snapshots GROUP BY nom_arrondissement_communes"""

DISTINCT_KEYS = "SELECT file_name, count(DISTINCT ingest_time) AS loads FROM station_snapshots GROUP BY file_name"

LATEST_PER_KEY = _with(_LATEST) + f"SELECT {RAW} FROM latest"

JOIN_ADMITTED_STATIONS = (
    _with(_ADMITTED) + f"SELECT {RAW} FROM station_snapshots WHERE stationcode IN (SELECT station_code FROM admitted)"
)

ANTI_JOIN_NEW_KEYS = (
    _with(_ADMITTED)
    + """SELECT station_code FROM admitted a
WHERE NOT EXISTS (SELECT 1 FROM known_stations k WHERE k.station_code IS NOT DISTINCT FROM a.station_code)"""
)

PROJECT_RENAME_CAST = """SELECT CAST(stationcode AS VARCHAR) AS station_code, CAST(numbikesavailable AS BIGINT) AS numbikesavailable,
       CAST(numdocksavailable AS BIGINT) AS numdocksavailable, ingest_time AS update_time
FROM station_snapshots"""

FILTER_HIGH_WATERMARK = f"""SELECT {RAW} FROM station_snapshots
WHERE (SELECT max(update_time) FROM status_history) IS NULL
   OR ingest_time > (SELECT max(update_time) FROM status_history)"""

SPATIAL_JOIN_WITHIN = (
    _with(
        _EDGES,
        """pts AS (
  SELECT DISTINCT stationcode, coordonnees_geo.lon AS lon, coordonnees_geo.lat AS lat FROM station_snapshots
  WHERE coordonnees_geo IS NOT NULL AND coordonnees_geo.lon IS NOT NULL AND coordonnees_geo.lat IS NOT NULL
)""",
        _within("pts", "stationcode, lon, lat"),
    )
    + "SELECT stationcode, lon, lat, c_ar FROM inside"
)

POINT_WITHIN_POLYGON = (
    _with(
        _EDGES,
        """pts AS (
  SELECT DISTINCT coordonnees_geo.lon AS lon, coordonnees_geo.lat AS lat FROM station_snapshots
  WHERE coordonnees_geo IS NOT NULL
)""",
        _within("pts", "lon, lat"),
    )
    + """SELECT p.lon, p.lat, d.c_ar, (w.c_ar IS NOT NULL) AS within
FROM pts p CROSS JOIN districts d
LEFT JOIN inside w ON w.lon IS NOT DISTINCT FROM p.lon AND w.lat IS NOT DISTINCT FROM p.lat AND w.c_ar = d.c_ar"""
)

LOCATION_LABEL = """SELECT DISTINCT coordonnees_geo.lon AS lon, coordonnees_geo.lat AS lat,
       CAST(coordonnees_geo.lat AS VARCHAR) || ',' || CAST(coordonnees_geo.lon AS VARCHAR) AS location
FROM station_snapshots"""

# ---------------------------------------------------------------- marts and functions

AREA_KM2 = "SELECT c_ar, surface / 1000000.0 AS surface_km2 FROM districts"

SAFE_RATIO = (
    _with(*_PAIR_CTES)
    + """, counts AS (
  SELECT arrondissement_id, count(DISTINCT station_code) AS station_count FROM pairs GROUP BY arrondissement_id
)
SELECT d.c_ar, coalesce(c.station_count, 0) AS station_count,
       round(coalesce(c.station_count, 0) / nullif(d.surface / 1000000.0, 0), 2) AS station_density
FROM districts d LEFT JOIN counts c ON c.arrondissement_id = d.c_ar"""
)

BACKFILL_CONSTANT = "SELECT c_ar, coalesce(iso_code, 'FR-75') AS iso_code FROM districts"

SNAPSHOT_FILE_NAME = """SELECT ingest_time,
       'snapshot_' || strftime(timezone('Europe/Paris', ingest_time), '%Y%m%d%H%M%S') || '.parquet' AS file_name,
       'snapshot_' || strftime(timezone('Europe/Paris', ingest_time), '%Y%m%d%H%M%S') AS stem
FROM (SELECT DISTINCT ingest_time FROM station_snapshots)"""

# ---------------------------------------------------------------- dashboards

_HOURLY_VALUES = _with(*_HOURLY_CTES)

STATION_FLUCTUATION = (
    _HOURLY_VALUES
    + """SELECT station_code, stddev_samp(numbikesavailable) AS bikes_stddev, min(numbikesavailable) AS bikes_min,
       max(numbikesavailable) AS bikes_max
FROM hourly GROUP BY station_code"""
)


def _slot_stats(start: str, end: str, select: str) -> str:
    """CTEs up to ``filled`` (bikes per station and slot over the grid), then ``select``."""
    return (
        _with(
            *_PAIR_CTES,
            _STATUS,
            _STATUS_ONE,
            _grid(start, end),
            """grid AS (
  SELECT p.station_code, s.normalized_time FROM (SELECT DISTINCT station_code FROM pairs) p CROSS JOIN slots s
), filled AS (
  SELECT g.station_code, g.normalized_time, st.numbikesavailable
  FROM grid g ASOF LEFT JOIN status_one st ON g.station_code = st.station_code AND g.normalized_time >= st.update_time
)""",
        )
        + select
    )


STATION_VOLATILITY_7D = _slot_stats(
    "TIMESTAMPTZ '2026-10-18 21:00:00+00'",
    GRID_END,
    """SELECT station_code, stddev_samp(numbikesavailable) AS volatility_7d, count(numbikesavailable) AS slots_with_data
FROM filled GROUP BY station_code""",
)

TOP_VOLATILE_STATIONS = _slot_stats(
    "TIMESTAMPTZ '2026-10-24 00:00:00+00'",
    "TIMESTAMPTZ '2026-10-24 23:00:00+00'",
    """SELECT station_code, volatility FROM (
  SELECT station_code, stddev_samp(numbikesavailable) AS volatility FROM filled GROUP BY station_code)
WHERE volatility IS NOT NULL ORDER BY volatility DESC, station_code LIMIT 1""",
)

BIKE_HEATMAP = (
    _HOURLY_VALUES
    + "SELECT station_code, location, numbikesavailable FROM hourly "
    "WHERE normalized_time = TIMESTAMPTZ '2026-10-25 12:00:00+00'"
)

STATION_TREND = (
    _HOURLY_VALUES
    + """SELECT normalized_time, numbikesavailable, numdocksavailable FROM hourly
WHERE station_code = (SELECT min(station_code) FROM pairs) ORDER BY normalized_time"""
)

DISTRICT_TREND = (
    _HOURLY_VALUES
    + """SELECT arrondissement_name, normalized_time, sum(numbikesavailable) AS total_bikes
FROM hourly GROUP BY arrondissement_name, normalized_time"""
)

DISTRICT_BIKE_DENSITY = (
    _HOURLY_VALUES
    + """SELECT arrondissement_name, surface_km2, normalized_time, total_bikes,
       round(total_bikes / nullif(surface_km2, 0), 2) AS bike_density
FROM (SELECT arrondissement_name, surface_km2, normalized_time, sum(numbikesavailable) AS total_bikes
      FROM hourly GROUP BY arrondissement_name, surface_km2, normalized_time)"""
)

TOP_BIKE_DENSITY_DISTRICTS = (
    _HOURLY_VALUES
    + f"""SELECT arrondissement_name, mean_bike_density FROM (
  SELECT arrondissement_name, avg(bikes / nullif(surface_km2, 0)) AS mean_bike_density FROM (
    SELECT arrondissement_name, normalized_time, sum(numbikesavailable) AS bikes, max(surface_km2) AS surface_km2
    FROM hourly WHERE normalized_time > {GRID_START} AND normalized_time <= {GRID_END}
    GROUP BY arrondissement_name, normalized_time)
  GROUP BY arrondissement_name)
WHERE mean_bike_density IS NOT NULL ORDER BY mean_bike_density DESC, arrondissement_name LIMIT 1"""
)

TOP_STATION_DENSITY_DISTRICTS = (
    _with(*_PAIR_CTES, _DENSITY)
    + """SELECT arrondissement_id, arrondissement_name, station_density FROM density
WHERE station_density IS NOT NULL ORDER BY station_density DESC, arrondissement_id LIMIT 1"""
)

# ---------------------------------------------------------------- quality

CHECK_UNIQUE = """SELECT stationcode, file_name, ingest_time, count(*) AS occurrences FROM station_snapshots
WHERE stationcode IS NOT NULL AND file_name IS NOT NULL AND ingest_time IS NOT NULL
GROUP BY stationcode, file_name, ingest_time HAVING count(*) > 1"""

CHECK_NOT_NULL = f"""SELECT {RAW} FROM station_snapshots
WHERE coordonnees_geo IS NULL OR numbikesavailable IS NULL OR duedate IS NULL"""


def _check_counts(codes: str, status: str, info: str, dims: str) -> str:
    return f"""SELECT 'unique_station_code' AS check_name,
       (SELECT count(*) FROM (SELECT station_code FROM {codes} WHERE station_code IS NOT NULL
                              GROUP BY station_code HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'not_null_station_code', (SELECT count(*) FROM {codes} WHERE station_code IS NULL)
UNION ALL SELECT 'not_null_update_time', (SELECT count(*) FROM {status} WHERE update_time IS NULL)
UNION ALL SELECT 'not_null_info_station_code', (SELECT count(*) FROM {info} WHERE station_code IS NULL)
UNION ALL SELECT 'not_null_arrondissement_id', (SELECT count(*) FROM {dims} WHERE arrondissement_id IS NULL)"""


QUALITY_REPORT = _with(_ADMITTED, _LATEST_INFO, _INFO, _STATUS, _DISTRICT_INFO) + _check_counts(
    "admitted", "status", "info", "dinfo"
)

SOURCE_FRESHNESS = f"""SELECT max(ingest_time) AS newest_ingest_time,
       CAST(floor((epoch_us({AS_OF}) - epoch_us(max(ingest_time))) / 1000000.0) AS BIGINT) AS age_seconds
FROM station_snapshots"""

_FEED_LIST = "[" + ", ".join(f"'{c.strip()}'" for c in FEED.split(",")) + "]"

_AUDIT = f"""audit AS (
  SELECT regexp_extract(path, '[^/]+$') AS file_name, footer_columns, footer_rows,
         CASE WHEN footer_columns IS NULL THEN NULL
              ELSE list_filter({_FEED_LIST}, lambda c: NOT list_contains(footer_columns, c)) END AS missing_columns
  FROM landing_files
)"""

AUDIT_LANDING_FILES = (
    _with(_AUDIT)
    + """SELECT file_name,
       CASE WHEN footer_columns IS NULL THEN 'unreadable'
            WHEN len(missing_columns) > 0 THEN 'missing_columns'
            WHEN footer_rows = 0 THEN 'empty' END AS problem,
       missing_columns
FROM audit"""
)

DEDUP_SNAPSHOTS = f"""SELECT DISTINCT {RAW} FROM station_snapshots s
WHERE ingest_time = (SELECT min(t.ingest_time) FROM station_snapshots t WHERE t.file_name = s.file_name)"""

# ---------------------------------------------------------------- registry

REGISTRY_COLUMNS = "file_name, process_status, ingestion_timestamp, last_updated, error_message"

REGISTRY_CREATE = f"SELECT {REGISTRY_COLUMNS} FROM file_registry"

_REGISTERED = f"""registered AS (
  SELECT {REGISTRY_COLUMNS} FROM file_registry
  UNION ALL
  SELECT DISTINCT regexp_extract(path, '[^/]+$') AS file_name, 'PENDING', {NOW}, {NOW}, ''
  FROM landing_files
  WHERE regexp_extract(path, '[^/]+$') NOT IN (SELECT file_name FROM file_registry WHERE file_name IS NOT NULL)
)"""

REGISTRY_REGISTER = _with(_REGISTERED) + "SELECT * FROM registered"

REGISTRY_PENDING = "SELECT DISTINCT file_name FROM file_registry WHERE process_status = 'PENDING'"


def _mark(hit: str, status: str, error: str = "error_message") -> str:
    return f"""SELECT file_name,
       CASE WHEN {hit} THEN '{status}' ELSE process_status END AS process_status,
       ingestion_timestamp,
       CASE WHEN {hit} THEN {NOW} ELSE last_updated END AS last_updated,
       CASE WHEN {hit} THEN {error} ELSE error_message END AS error_message"""


REGISTRY_MARK_PROCESSED = (
    _mark("file_name IN (SELECT file_name FROM pending_snapshots)", "PROCESSED") + "\nFROM file_registry"
)

_ERRORS = f"""errors AS (
  SELECT file_name, any_value(CASE WHEN footer_columns IS NULL THEN 'unreadable file'
                                   ELSE 'missing columns: ' || array_to_string(missing_columns, ', ') END) AS err
  FROM audit WHERE footer_columns IS NULL OR len(missing_columns) > 0
  GROUP BY file_name
)"""

REGISTRY_MARK_FAILED = (
    _with(_AUDIT, _ERRORS)
    + _mark("e.file_name IS NOT NULL", "FAILED", "e.err").replace("SELECT file_name", "SELECT r.file_name")
    + "\nFROM file_registry r LEFT JOIN errors e ON e.file_name = r.file_name"
)

REGISTRY_RECONCILE = (
    _mark(
        "file_name IN (SELECT DISTINCT regexp_extract(file_name, '[^/]+$') FROM station_snapshots)", "PROCESSED"
    )
    + "\nFROM file_registry"
)

# ---------------------------------------------------------------- sources and sinks

SCAN_PARQUET = f"SELECT {RAW} FROM station_snapshots"

MATERIALIZE_TABLE = DISTRICT_INFO

REGISTER_VIEWS = """SELECT 'raw_snapshots' AS view_name, count(*) AS row_count FROM station_snapshots
UNION ALL SELECT 'raw_districts', count(*) FROM districts
UNION ALL SELECT 'file_registry', count(*) FROM file_registry"""

ADD_LINEAGE = f"SELECT {FEED}, coalesce(file_name, 'manual_load.parquet') AS file_name, {NOW} AS ingest_time FROM pending_snapshots"

APPEND_SNAPSHOTS = f"""SELECT {RAW} FROM station_snapshots
UNION ALL SELECT {FEED}, file_name, {NOW} FROM pending_snapshots"""

LAND_SNAPSHOTS = "SELECT file_name, count(*) AS row_count FROM pending_snapshots GROUP BY file_name"

WRITE_DAY_PARTITIONED = (
    _with(_ADMITTED, _STATUS) + "SELECT CAST(update_time AS DATE) AS day, count(*) AS row_count FROM status GROUP BY 1"
)

# ---------------------------------------------------------------- incremental builds

_CODES_INCREMENTAL = """codes AS (
  SELECT station_code FROM known_stations
  UNION ALL
  SELECT station_code FROM admitted a
  WHERE NOT EXISTS (SELECT 1 FROM known_stations k WHERE k.station_code IS NOT DISTINCT FROM a.station_code)
)"""

STATION_CODES_INCREMENTAL = _with(_ADMITTED, _CODES_INCREMENTAL) + "SELECT station_code FROM codes"

_STATUS_MERGED = """fresh AS (
  SELECT DISTINCT s.stationcode AS station_code, s.numbikesavailable, s.numdocksavailable, s.ingest_time AS update_time
  FROM station_snapshots s JOIN codes c ON c.station_code = s.stationcode
  WHERE (SELECT max(update_time) FROM status_history) IS NULL
     OR s.ingest_time > (SELECT max(update_time) FROM status_history)
), merged AS (
  SELECT h.station_code, h.numbikesavailable, h.numdocksavailable, h.update_time FROM status_history h
  WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.station_code = h.station_code AND f.update_time = h.update_time)
  UNION ALL SELECT * FROM fresh
)"""

STATION_STATUS_INCREMENTAL = _with(_ADMITTED, _CODES_INCREMENTAL, _STATUS_MERGED) + "SELECT * FROM merged"

MERGE_UPSERT = (
    _with(
        _ADMITTED,
        _STATUS,
        """fresh AS (SELECT DISTINCT * FROM status)""",
    )
    + """SELECT h.station_code, h.numbikesavailable, h.numdocksavailable, h.update_time FROM status_history h
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.station_code = h.station_code AND f.update_time = h.update_time)
UNION ALL SELECT station_code, numbikesavailable, numdocksavailable, update_time FROM fresh"""
)

_HOURLY_NO_GEOM = """SELECT station_code, normalized_time, numdocksavailable, numbikesavailable, last_record_time,
       station_name, arrondissement_name, location, surface_km2"""

STATION_STATUS_HOURLY_UPSERT = (
    _with(*_HOURLY_CTES)
    + f"""{_HOURLY_NO_GEOM} FROM hourly_history h
WHERE NOT EXISTS (SELECT 1 FROM hourly n WHERE n.station_code = h.station_code AND n.normalized_time = h.normalized_time)
UNION ALL {_HOURLY_NO_GEOM} FROM hourly"""
)

DAILY_TRANSFORM = _with(
    _ADMITTED, _CODES_INCREMENTAL, _STATUS_MERGED, _LATEST_INFO,
    """info AS (
  SELECT l.stationcode AS station_code FROM latest_info l JOIN codes c ON c.station_code = l.stationcode
)""",
    _DISTRICT_INFO,
) + _check_counts("codes", "merged", "info", "dinfo")

# ---------------------------------------------------------------- loads

HOURLY_INGEST = (
    _with(
        _AUDIT,
        _REGISTERED,
        """bad AS (
  SELECT DISTINCT file_name FROM audit WHERE footer_columns IS NULL OR len(missing_columns) > 0
), loadable AS (
  SELECT r.file_name, min(r.ingestion_timestamp) AS ingest_time FROM registered r
  WHERE r.file_name IN (SELECT file_name FROM registered WHERE process_status = 'PENDING')
    AND r.file_name IN (SELECT file_name FROM audit)
    AND r.file_name NOT IN (SELECT file_name FROM bad)
    AND r.file_name NOT IN (SELECT DISTINCT file_name FROM station_snapshots)
  GROUP BY r.file_name
)""",
    )
    + f"SELECT {FEED}, p.file_name, l.ingest_time FROM pending_snapshots p JOIN loadable l USING (file_name)"
)

BOOTSTRAP_TABLES = """SELECT c_ar, c_arinsee, l_ar, l_aroff, n_sq_ar, surface, perimetre, geom, geom_wkb, geo_shape,
       coalesce(iso_code, 'FR-75') AS iso_code
FROM districts"""

STREAM_STATION_STATUS = STATION_STATUS

STREAM_INGEST_SNAPSHOTS = f"""SELECT {FEED}, p.file_name, l.modification_time AS ingest_time
FROM pending_snapshots p JOIN landing_files l ON l.path LIKE '%/' || p.file_name"""

# ---------------------------------------------------------------- geometry and map layer

# The stored shapes agree with their binary and GeoJSON forms; where the other
# form is missing, the decoded shape is null.
DECODE_GEOMETRY = "SELECT c_ar, CASE WHEN geom_wkb IS NULL THEN NULL ELSE geom END AS geom FROM districts"

GEOMETRY_FROM_GEOJSON = "SELECT c_ar, CASE WHEN geo_shape IS NULL THEN NULL ELSE geom END AS geom FROM districts"

_CENTROIDS = """moments AS (
  SELECT c_ar, pi, ri,
         sum(x1 * y2 - x2 * y1) AS a2,
         sum((x1 + x2) * (x1 * y2 - x2 * y1)) AS cx6,
         sum((y1 + y2) * (x1 * y2 - x2 * y1)) AS cy6
  FROM edges GROUP BY c_ar, pi, ri
), signed AS (
  SELECT c_ar, (CASE WHEN ri = 1 THEN 1 ELSE -1 END) * sign(a2) AS s, a2, cx6, cy6 FROM moments
), centroids AS (
  SELECT c_ar, sum(s * cx6) / (3 * sum(s * a2)) AS centroid_lon, sum(s * cy6) / (3 * sum(s * a2)) AS centroid_lat
  FROM signed GROUP BY c_ar
)"""

DISTRICT_CENTROID_LABELS = (
    _with(*_PAIR_CTES, _DENSITY, _CENTROIDS)
    + """SELECT d.arrondissement_id, c.centroid_lon, c.centroid_lat,
       d.arrondissement_name || ': ' || coalesce(CAST(d.station_density AS VARCHAR), 'nan') || ' st/km²' AS label
FROM density d LEFT JOIN centroids c ON c.c_ar = d.arrondissement_id"""
)

CHOROPLETH_CLASSES = (
    _with(*_PAIR_CTES, _DENSITY)
    + """, bounds AS (SELECT min(station_density) AS lo, max(station_density) AS hi FROM density)
SELECT arrondissement_id, station_density,
       CAST(CASE WHEN station_density IS NULL THEN NULL
                 WHEN hi = lo THEN 1
                 ELSE least(1 + floor(6 * (station_density - lo) / (hi - lo)), 6) END AS INTEGER) AS density_class
FROM density, bounds"""
)

# ---------------------------------------------------------------- operations

STATION_EMPTY_FULL_HOURS = (
    _HOURLY_VALUES
    + """SELECT station_code, count(numbikesavailable) AS slots_with_data,
       count(*) FILTER (WHERE numbikesavailable = 0) AS empty_hours,
       count(*) FILTER (WHERE numdocksavailable = 0) AS full_hours
FROM hourly GROUP BY station_code"""
)

LOAD_GAPS = """WITH bounds AS (
  SELECT date_trunc('hour', min(ingest_time)) AS lo, date_trunc('hour', max(ingest_time)) AS hi FROM station_snapshots
), hours AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds WHERE lo IS NOT NULL
)
SELECT hour FROM hours
WHERE hour NOT IN (SELECT DISTINCT date_trunc('hour', ingest_time) FROM station_snapshots)"""

LATE_LOADS = r"""WITH firsts AS (
  SELECT file_name, min(ingest_time) AS first_ingest_time FROM station_snapshots GROUP BY file_name
), named AS (
  SELECT file_name, first_ingest_time,
         timezone('Europe/Paris', strptime(nullif(regexp_extract(file_name, '(\d{14})\.parquet$', 1), ''), '%Y%m%d%H%M%S')) AS named_time
  FROM firsts
)
SELECT file_name, named_time, first_ingest_time,
       (epoch_us(first_ingest_time) - epoch_us(named_time)) / 60000000.0 AS lag_minutes
FROM named
WHERE (epoch_us(first_ingest_time) - epoch_us(named_time)) / 60000000.0 >= 60"""

DISTRICT_SERVICE_FAILURES = _slot_stats(
    "TIMESTAMPTZ '2026-10-18 21:00:00+00'",
    GRID_END,
    """, docks AS (
  SELECT g.station_code, g.normalized_time, st.numdocksavailable
  FROM grid g ASOF LEFT JOIN status_one st ON g.station_code = st.station_code AND g.normalized_time >= st.update_time
), per_station AS (
  SELECT f.station_code, count(f.numbikesavailable) AS hours,
         count(*) FILTER (WHERE f.numbikesavailable = 0) AS empty_hours,
         count(*) FILTER (WHERE d.numdocksavailable = 0) AS full_hours,
         count(*) FILTER (WHERE f.numbikesavailable = 0 OR d.numdocksavailable = 0) AS failing
  FROM filled f JOIN docks d USING (station_code, normalized_time)
  WHERE f.numbikesavailable IS NOT NULL
  GROUP BY f.station_code
), ranked AS (
  SELECT s.*, p.arrondissement_id, p.arrondissement_name,
         row_number() OVER (PARTITION BY p.arrondissement_id ORDER BY s.failing DESC, s.station_code) AS rn
  FROM per_station s JOIN pairs p USING (station_code)
)
SELECT arrondissement_id, arrondissement_name, sum(hours) AS station_hours, sum(empty_hours) AS empty_hours,
       sum(full_hours) AS full_hours,
       round(sum(failing) / nullif(sum(hours), 0), 4) AS failure_share,
       max(CASE WHEN rn = 1 THEN station_code END) AS worst_station
FROM ranked GROUP BY arrondissement_id, arrondissement_name""",
)


STATION_LIFECYCLE = """WITH kept AS (
  SELECT stationcode, ingest_time, date_trunc('hour', ingest_time) AS hour FROM station_snapshots
  QUALIFY ingest_time = min(ingest_time) OVER (PARTITION BY file_name)
), hours AS (SELECT DISTINCT hour FROM kept),
spans AS (
  SELECT stationcode, min(ingest_time) AS first_load, max(ingest_time) AS last_load, count(DISTINCT hour) AS present
  FROM kept GROUP BY stationcode
)
SELECT stationcode AS station_code, first_load, last_load,
       (SELECT count(*) FROM hours WHERE hour BETWEEN date_trunc('hour', first_load) AND last_load) - present AS missing_hours,
       (SELECT count(*) FROM hours WHERE hour > last_load) AS hours_since_last
FROM spans"""

REGISTRY_BACKLOG = f"""WITH loads AS (
  SELECT file_name, min(ingest_time) AS loaded FROM station_snapshots GROUP BY file_name
), names AS (
  SELECT r.file_name, min(ingestion_timestamp) AS registered, any_value(loaded) AS loaded,
         CASE WHEN any_value(loaded) IS NULL AND NOT bool_or(process_status = 'PENDING')
              THEN coalesce(min(last_updated), min(ingestion_timestamp)) END AS closed,
         bool_or(process_status = 'FAILED') AS failed
  FROM file_registry r LEFT JOIN loads l ON l.file_name = r.file_name GROUP BY r.file_name
), hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(registered)), {GRID_END}, INTERVAL 1 HOUR)) AS run_hour FROM names
)
SELECT run_hour,
       count(*) FILTER (WHERE registered < run_hour + INTERVAL 1 HOUR
                          AND coalesce(loaded, closed, TIMESTAMPTZ '9999-01-01 00:00:00+00') >= run_hour + INTERVAL 1 HOUR) AS pending_files,
       count(*) FILTER (WHERE failed AND date_trunc('hour', closed) = run_hour) AS failed_files,
       count(*) FILTER (WHERE date_trunc('hour', loaded) = run_hour AND loaded >= registered + INTERVAL 1 HOUR) AS late_files
FROM hours CROSS JOIN names GROUP BY run_hour"""

STATION_TURNOVER = (
    _with(_ADMITTED)
    + """, updates AS (
  SELECT stationcode AS station_code, duedate, numbikesavailable AS bikes
  FROM station_snapshots SEMI JOIN admitted ON station_code = stationcode
  WHERE duedate IS NOT NULL AND numbikesavailable IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stationcode, duedate ORDER BY file_name DESC, numbikesavailable DESC) = 1
), changes AS (
  SELECT station_code, duedate, bikes - lag(bikes) OVER (PARTITION BY station_code ORDER BY duedate) AS change FROM updates
)
SELECT station_code, CAST(duedate AS DATE) AS day, CAST(sum(greatest(-change, 0)) AS BIGINT) AS bikes_taken,
       CAST(sum(greatest(change, 0)) AS BIGINT) AS bikes_returned
FROM changes WHERE change IS NOT NULL GROUP BY ALL"""
)

TYPICAL_WEEK = f"""WITH bikes AS (
  SELECT stationcode, ingest_time, max(numbikesavailable) AS bikes FROM station_snapshots GROUP BY ALL
), slots AS (
  SELECT station_code, timezone('Europe/Paris', normalized_time) AS local, bikes
  FROM ({ASOF_JOIN}) JOIN bikes ON stationcode = station_code AND ingest_time = last_record_time
  WHERE bikes IS NOT NULL
)
SELECT station_code, CAST(isodow(local) AS INTEGER) AS weekday, CAST(hour(local) AS INTEGER) AS hour,
       avg(bikes) AS mean_bikes, avg(CAST(bikes = 0 AS INTEGER)) AS empty_share, count(*) AS slots
FROM slots GROUP BY ALL"""

# ---------------------------------------------------------------- riders

NEAREST_AVAILABLE_STATION = (
    _with(
        _ADMITTED,
        """latest AS (
  SELECT stationcode AS station_code, numbikesavailable, coordonnees_geo.lon AS lon, coordonnees_geo.lat AS lat
  FROM station_snapshots WHERE stationcode IN (SELECT station_code FROM admitted)
  QUALIFY row_number() OVER (PARTITION BY stationcode ORDER BY ingest_time DESC, file_name DESC, numbikesavailable DESC NULLS LAST,
                             coordonnees_geo.lon DESC NULLS LAST, coordonnees_geo.lat DESC NULLS LAST) = 1
), located AS (SELECT * FROM latest WHERE lon IS NOT NULL AND lat IS NOT NULL),
pairs AS (
  SELECT a.station_code, 2 * 6371008.8 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS distance_m
  FROM located a JOIN located b ON a.station_code <> b.station_code AND b.numbikesavailable >= 1
)""",
    )
    + """SELECT station_code, any_value(numbikesavailable) AS numbikesavailable, round(min(distance_m), 3) AS distance_m
FROM located LEFT JOIN pairs USING (station_code) GROUP BY station_code"""
)

# ---------------------------------------------------------------- crews

LIVE_ALERTS = (
    _with(
        _ADMITTED,
        """seen AS (
  SELECT stationcode AS station_code, duedate, numbikesavailable <= 0 AS empty FROM station_snapshots
  WHERE stationcode IN (SELECT station_code FROM admitted) AND duedate IS NOT NULL AND numbikesavailable IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stationcode, duedate ORDER BY file_name DESC, numbikesavailable DESC) = 1
), runs AS (
  SELECT *, lead(duedate) OVER (PARTITION BY station_code ORDER BY duedate) AS following,
         row_number() OVER (PARTITION BY station_code ORDER BY duedate)
         - row_number() OVER (PARTITION BY station_code, empty ORDER BY duedate) AS run
  FROM seen
), spells AS (
  SELECT *, min(duedate) OVER (PARTITION BY station_code, run) AS empty_since FROM runs WHERE empty
)""",
    )
    + """SELECT station_code, empty_since, min(duedate) FILTER (duedate >= empty_since + INTERVAL 30 MINUTE) AS alert_time,
       arg_max_null(following, duedate) AS ended_at
FROM spells GROUP BY station_code, empty_since HAVING alert_time IS NOT NULL"""
)
