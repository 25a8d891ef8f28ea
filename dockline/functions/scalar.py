"""Scalar column functions: units, ratios, labels and file names."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(value: str | datetime) -> datetime:
    """An aware UTC datetime from ``'YYYY-MM-DD HH:MM:SS'`` text or a datetime.

    Naive values are taken as UTC, never as the machine's local time.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(value: str | datetime) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(instant(value))


def km2(surface: Column | str) -> Column:
    """Square metres to square kilometres, by true division and unrounded."""
    return F.col(surface) / F.lit(1_000_000.0) if isinstance(surface, str) else surface / F.lit(1_000_000.0)


def safe_ratio(a: Column, b: Column, scale: int = 2) -> Column:
    """``a / b`` rounded half away from zero; null when ``b`` is zero or null."""
    return F.round(F.try_divide(a.cast("double"), b.cast("double")), scale)


def location_label(point: Column | str) -> Column:
    """``'<lat>,<lon>'``, latitude first, each as the shortest round-trip decimal.

    Null for a null point or a null coordinate (concat, not concat_ws, so a
    missing part is not silently skipped).
    """
    p = F.col(point) if isinstance(point, str) else point
    return F.concat(p["lat"].cast("string"), F.lit(","), p["lon"].cast("string"))


def snapshot_name(ts: Column, prefix: str = "snapshot", tz: str = "Europe/Paris") -> Column:
    """``<prefix>_<yyyyMMddHHmmss>.parquet`` of an instant in a zone's wall time.

    Fractions of a second are dropped. In a zone with summer time two instants
    an hour apart in the autumn change share a name.
    """
    wall = F.from_utc_timestamp(ts, tz)
    return F.concat(F.lit(f"{prefix}_"), F.date_format(wall, "yyyyMMddHHmmss"), F.lit(".parquet"))


def file_stem(name: Column) -> Column:
    """A snapshot file name without its ``.parquet`` suffix."""
    return F.regexp_replace(name, r"\.parquet$", "")


def base_name(path: Column) -> Column:
    """The last segment of a path or URI."""
    return F.element_at(F.split(path, "/"), -1)


def shortest_text(x: Column) -> Column:
    """A double as its shortest decimal text ('40.0', '1.33'); 'nan' for null."""
    return F.coalesce(x.cast("string"), F.lit("nan"))
