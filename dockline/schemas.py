"""Declared schemas of the stored tables.

Every table is read with its declared schema, so a file that lacks a column
reads it as null and an extra column is ignored; the landing audit catches both
before a load reads the files.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
# parts -> rings -> vertices; ring 0 of each part is its shell, the others are holes
MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

# The 15 columns of a landed snapshot file, in feed order.
FEED_COLUMNS = [
    "stationcode",
    "name",
    "is_installed",
    "capacity",
    "numdocksavailable",
    "numbikesavailable",
    "mechanical",
    "ebike",
    "is_renting",
    "is_returning",
    "duedate",
    "coordonnees_geo",
    "nom_arrondissement_communes",
    "code_insee_commune",
    "station_opening_hours",
]

_FEED_TYPES = {
    "stationcode": T.StringType(),
    "name": T.StringType(),
    "is_installed": T.StringType(),
    "capacity": T.LongType(),
    "numdocksavailable": T.LongType(),
    "numbikesavailable": T.LongType(),
    "mechanical": T.LongType(),
    "ebike": T.LongType(),
    "is_renting": T.StringType(),
    "is_returning": T.StringType(),
    "duedate": T.TimestampType(),
    "coordonnees_geo": POINT,
    "nom_arrondissement_communes": T.StringType(),
    "code_insee_commune": T.StringType(),
    "station_opening_hours": T.StringType(),
}

FEED_SCHEMA = T.StructType([T.StructField(c, _FEED_TYPES[c]) for c in FEED_COLUMNS])
LINEAGE_COLUMNS = ["file_name", "ingest_time"]
RAW_COLUMNS = FEED_COLUMNS + LINEAGE_COLUMNS
RAW_SCHEMA = T.StructType(
    FEED_SCHEMA.fields
    + [T.StructField("file_name", T.StringType()), T.StructField("ingest_time", T.TimestampType())]
)
# A landed file as read back with its name: the feed columns plus file_name.
LANDED_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("file_name", T.StringType())])

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("process_status", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("last_updated", T.TimestampType()),
        T.StructField("error_message", T.StringType()),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("footer_columns", T.ArrayType(T.StringType())),
        T.StructField("footer_rows", T.LongType()),
    ]
)

DISTRICT_SCHEMA = T.StructType(
    [
        T.StructField("c_ar", T.LongType()),
        T.StructField("c_arinsee", T.LongType()),
        T.StructField("l_ar", T.StringType()),
        T.StructField("l_aroff", T.StringType()),
        T.StructField("n_sq_ar", T.LongType()),
        T.StructField("surface", T.DoubleType()),
        T.StructField("perimetre", T.DoubleType()),
        T.StructField("geom", MULTIPOLYGON),
        T.StructField("geom_wkb", T.BinaryType()),
        T.StructField("geo_shape", T.StringType()),
        T.StructField("iso_code", T.StringType()),
    ]
)

CODES_SCHEMA = T.StructType([T.StructField("station_code", T.StringType())])

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("station_code", T.StringType()),
        T.StructField("numbikesavailable", T.LongType()),
        T.StructField("numdocksavailable", T.LongType()),
        T.StructField("update_time", T.TimestampType()),
    ]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("station_code", T.StringType()),
        T.StructField("normalized_time", T.TimestampType()),
        T.StructField("numdocksavailable", T.LongType()),
        T.StructField("numbikesavailable", T.LongType()),
        T.StructField("last_record_time", T.TimestampType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("arrondissement_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("surface_km2", T.DoubleType()),
    ]
)

WALK_AREA_SCHEMA = T.StructType(
    [T.StructField("area_id", T.LongType()), T.StructField("residents", T.LongType()), T.StructField("geom", MULTIPOLYGON)]
)

# Declared schema of every input table, by table name.
TABLE_SCHEMAS = {
    "station_snapshots": RAW_SCHEMA,
    "pending_snapshots": LANDED_SCHEMA,
    "file_registry": REGISTRY_SCHEMA,
    "landing_files": LISTING_SCHEMA,
    "districts": DISTRICT_SCHEMA,
    "known_stations": CODES_SCHEMA,
    "status_history": STATUS_SCHEMA,
    "hourly_history": HOURLY_SCHEMA,
    "walk_areas": WALK_AREA_SCHEMA,
}
