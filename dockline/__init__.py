"""Spark jobs for a docked bike-share network.

The package loads hourly station snapshots, tracks landed files in a registry,
assigns stations to districts by point-in-polygon, resamples availability onto
an hourly grid with an as-of join, and builds the density and availability
marts, dashboard queries, quality checks and map layer on top.

Layout:

- ``functions``: column expressions (time grid, ratios, labels, geometry).
- ``operators``: reusable DataFrame operators (filters, joins, as-of resample,
  spatial join, keyed merge).
- ``sources``: reading and writing tables (Parquet scans, day-partitioned and
  versioned tables, the landing area).
- ``plans``: the models, registry, ingestion, analytics, quality and map jobs.
- ``streaming``: the Structured Streaming variants of the hourly load.
- ``queries``: one function per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
