"""Backward as-of resampling onto a regular grid.

For every key and every slot, take the observation with the greatest time at
or before the slot, with no lookback limit. Slots before a key's first
observation keep null values.

Plan, per key, with no inequality join and no pair enumeration:

1. Each observation maps to the first slot it can fill (slot 0 for anything
   older than the grid; nothing for observations after the last slot).
2. The newest observation per key and slot is kept: for slot 0 (the whole
   history before the grid) by a hash aggregate of the greatest time and a
   semi join back, for the other slots by ``max(struct(time, values))`` per
   (key, slot). Both combine on the map side, so a key holding a third of
   all rows still shuffles at most one row per slot per map task.
3. The grid is generated per key with ``explode(sequence())`` and unioned with
   the reduced observations; a running ``last(..., ignorenulls)`` over
   ``partitionBy(key).orderBy(slot, side)`` carries the latest observation
   forward. Each window partition holds at most two rows per slot.

The carried value is a struct, so a null measure in the chosen observation
stays null instead of being filled from an older row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions.timegrid import Grid, slot_index, slot_time


def latest_per_slot(obs: DataFrame, key: str, ts: str, values: Sequence[str], grid: Grid) -> DataFrame:
    """Newest observation per (key, first slot it fills): ``key, _slot, _obs``.

    Observations at or before the first slot all fill slot 0; for a short grid
    over a long history that is almost every row. Those rows are reduced in two
    hash phases (greatest time per key, then a semi join back on it, whose
    per-key side is small), so the bulk of the history is never sorted. Rows
    inside the grid go through a per-(key, slot) struct maximum.
    """
    rows = obs.where(F.col(ts).isNotNull())
    return newest_at_or_before(rows, key, ts, values, grid.start).unionByName(within_grid(rows, key, ts, values, grid))


def asof_resample(
    keys: DataFrame,
    obs: DataFrame,
    key: str,
    ts: str,
    values: Sequence[str],
    grid: Grid,
    slot_col: str = "normalized_time",
    ts_out: str = "last_record_time",
) -> DataFrame:
    """One row per (key of ``keys``, slot): the values and time of the latest
    observation at or before the slot, or nulls when there is none.

    ``keys`` must hold each key once. Output columns: ``key, slot_col, *values, ts_out``.
    """
    return fill_grid(keys, latest_per_slot(obs, key, ts, values, grid), key, values, grid, slot_col, ts_out)


def fill_grid(
    keys: DataFrame,
    reduced: DataFrame,
    key: str,
    values: Sequence[str],
    grid: Grid,
    slot_col: str = "normalized_time",
    ts_out: str = "last_record_time",
) -> DataFrame:
    """Carry reduced observations (``key, _slot, _obs`` as from :func:`latest_per_slot`) over the grid."""
    obs_type = reduced.schema["_obs"].dataType
    slots = (
        keys.select(key)
        .select(key, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(grid.count - 1).cast("long"))).alias("_slot"))
        .select(key, "_slot", F.lit(None).cast(obs_type).alias("_obs"), F.lit(1).alias("_side"))
    )
    stream = reduced.select(key, "_slot", "_obs", F.lit(0).alias("_side")).unionByName(slots)
    w = Window.partitionBy(key).orderBy("_slot", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = stream.select(key, "_slot", "_side", F.last("_obs", ignorenulls=True).over(w).alias("_obs")).where(
        F.col("_side") == 1
    )
    return filled.select(
        key,
        slot_time(F.col("_slot"), grid).alias(slot_col),
        *[F.col("_obs")[v].alias(v) for v in values],
        F.col("_obs")["_ts"].alias(ts_out),
    )


def newest_at_or_before(obs: DataFrame, key: str, ts: str, values: Sequence[str], start) -> DataFrame:
    """Per key, the newest observation at or before ``start``: ``key, _slot (0), _obs``.

    Two hash phases (greatest time per key, then a semi join back on it, with the
    times broadcast), then a struct maximum over the few rows at that time.
    """
    before = obs.where(F.col(ts).isNotNull() & (F.col(ts) <= F.lit(start)))
    newest = before.groupBy(key).agg(F.max(ts).alias("_newest")).withColumnRenamed(key, "_key")
    at_newest = before.join(F.broadcast(newest), (before[key] == newest["_key"]) & (before[ts] == newest["_newest"]), "left_semi")
    payload = F.struct(F.col(ts).alias("_ts"), *[F.col(v) for v in values])
    return at_newest.groupBy(key).agg(F.max(payload).alias("_obs")).select(key, F.lit(0).cast("long").alias("_slot"), "_obs")


def within_grid(obs: DataFrame, key: str, ts: str, values: Sequence[str], grid: Grid) -> DataFrame:
    """Per (key, slot >= 1), the newest observation after the first slot that fills it."""
    payload = F.struct(F.col(ts).alias("_ts"), *[F.col(v) for v in values])
    return (
        obs.where(F.col(ts) > F.lit(grid.start))
        .select(key, slot_index(F.col(ts), grid).alias("_slot"), payload.alias("_obs"))
        .where(F.col("_slot") < F.lit(grid.count))
        .groupBy(key, "_slot")
        .agg(F.max("_obs").alias("_obs"))
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_ts: str,
    right_ts: str,
    values: Sequence[str],
) -> DataFrame:
    """General left backward as-of join for irregular left times.

    Every left row gets the values of the right row with the same ``by`` and
    the greatest ``right_ts <= left_ts``. Both sides are unioned and sorted
    once per key; there is no inequality join. Left rows sort after right rows
    at equal times. A key whose rows are too many for one task should be
    resampled with :func:`asof_resample`, which reduces the right side first.
    """
    l_cols = left.columns
    left_type = left.select(F.struct(*l_cols).alias("_l")).schema["_l"].dataType
    r = right.select(
        F.col(by),
        F.col(right_ts).alias("_t"),
        F.lit(0).alias("_side"),
        F.struct(F.col(right_ts).alias("_ts"), *[F.col(v) for v in values]).alias("_obs"),
        F.lit(None).cast(left_type).alias("_left"),
    )
    obs_type = r.schema["_obs"].dataType
    lrows = left.select(
        F.col(by),
        F.col(left_ts).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(obs_type).alias("_obs"),
        F.struct(*l_cols).alias("_left"),
    )
    w = Window.partitionBy(by).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = (
        r.unionByName(lrows)
        .select("_left", "_side", F.last("_obs", ignorenulls=True).over(w).alias("_obs"))
        .where(F.col("_side") == 1)
    )
    return matched.select(
        *[F.col("_left")[c].alias(c) for c in l_cols],
        *[F.col("_obs")[v].alias(v) for v in values],
        F.col("_obs")["_ts"].alias(right_ts),
    )
