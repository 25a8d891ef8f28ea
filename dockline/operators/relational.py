"""Filters, aggregates and joins shared by the models.

Per-key "latest row" and "first time" questions are answered with
aggregates rather than windows: aggregates combine partially on the map side,
so a key that holds a large share of the rows (a workshop code listed once per
repair bay in every file) is reduced to one row per map task before the
shuffle. Tables with one row per station are broadcast to the rows they select,
so the raw table itself is neither shuffled nor sorted, however its rows are
spread over the stations.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions.scalar import ts_lit

INSTALLED = "OUI"


def installed_in(raw: DataFrame, city: str = "Paris") -> DataFrame:
    """Rows of installed stations in the city: exact, case-sensitive text; nulls drop out."""
    return raw.where((F.col("is_installed") == INSTALLED) & (F.col("nom_arrondissement_communes") == city))


def qualifying_duedate(city: str = "Paris") -> Column:
    """``duedate`` of a row that counts towards admission, null otherwise."""
    return F.when(
        (F.col("is_installed") == INSTALLED) & (F.col("nom_arrondissement_communes") == city), F.col("duedate")
    )


def first_seen_after(df: DataFrame, key: str, ts_col: str, cutoff: str | datetime, alias: str = "first_seen") -> DataFrame:
    """Groups whose smallest non-null ``ts_col`` is strictly after the cutoff.

    A group with only null times has a null minimum and is dropped.
    """
    return df.groupBy(key).agg(F.min(ts_col).alias(alias)).where(F.col(alias) > ts_lit(cutoff))


def newer_than(source: DataFrame, target: DataFrame, src_ts: str = "ingest_time", tgt_ts: str = "update_time") -> DataFrame:
    """Source rows strictly newer than the target's global high-water mark.

    The mark is one scalar (a global ``max``), computed first and applied as a
    literal so the filter reaches the source scan. An empty target has a null
    mark and then every row is new.
    """
    mark = target.agg(F.max(tgt_ts).alias("_mark")).first()["_mark"]
    return source if mark is None else source.where(F.col(src_ts) > F.lit(mark))


def restrict(raw: DataFrame, codes: DataFrame, raw_key: str = "stationcode", code_key: str = "station_code") -> DataFrame:
    """Raw rows whose station is admitted (a semi join: codes are unique)."""
    return raw.join(F.broadcast(codes.select(F.col(code_key).alias(raw_key))), raw_key, "left_semi")


def new_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Source keys absent from the target, with null equal to null.

    A null in the target thus keeps a null source key out (instead of the
    all-or-nothing behaviour of ``NOT IN``), and never re-inserts it.
    """
    t = target.select(F.col(key).alias("_t"))
    return source.join(t, source[key].eqNullSafe(t["_t"]), "left_anti")


def distinct_count(df: DataFrame, by: str | Sequence[str], column: str, alias: str = "n") -> DataFrame:
    """Exact number of distinct non-null values per group (nulls group together)."""
    return df.groupBy(by).agg(F.count_distinct(column).alias(alias))


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(column).distinct()


def latest_by_aggregate(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key: the payload of the row greatest in ``order`` (lexicographic).

    Two phases, both without sorting the input: a hash aggregate finds each
    key's greatest first ordering column (a fixed-width value, so it combines
    on the map side), a semi join with these broadcast values keeps the rows at
    them, and only those few rows go through the struct maximum. Rows still tied
    are broken by the payload itself, so the result is deterministic.
    """
    first = order[0]
    newest = df.groupBy(key).agg(F.max(first).alias("_newest")).withColumnRenamed(key, "_key")
    at_newest = df.join(
        F.broadcast(newest), (df[key] == newest["_key"]) & df[first].eqNullSafe(newest["_newest"]), "left_semi"
    )
    return greatest_by_key(at_newest, key, order, payload)


def greatest_by_key(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """:func:`latest_by_aggregate` for few rows: a struct maximum over all of them."""
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(c) for c in payload]
    best = df.groupBy(key).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(key, *[F.col("_best")[c].alias(c) for c in payload])


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: str, ties: Sequence[Column]) -> DataFrame:
    """The row with the greatest ``newest`` per key, the first of several under ``ties``, with every column kept.

    A hash aggregate finds each key's greatest value and a semi join with these
    broadcast values keeps the rows that have it, so only those are shuffled and
    sorted with all their columns.
    """
    greatest = df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(newest).alias("_newest"))
    same = df[newest].eqNullSafe(greatest["_newest"])
    for k in keys:
        same = same & df[k].eqNullSafe(greatest[f"_{k}"])
    w = Window.partitionBy(*keys).orderBy(*ties)
    return df.join(F.broadcast(greatest), same, "left_semi").withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k(df: DataFrame, score: str, tie: str, k: int = 1) -> DataFrame:
    """The k rows with the highest non-null score, ties by ascending ``tie``."""
    return df.where(F.col(score).isNotNull()).orderBy(F.col(score).desc(), F.col(tie).asc()).limit(k)


def enrich(facts: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Attach dimension attributes; Spark broadcasts the dimension when its measured size allows."""
    return facts.join(dim, on, how)
