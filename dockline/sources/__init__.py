"""Reading and writing tables: Parquet scans, replaced, day-partitioned and versioned tables, the landing area."""
