"""Shards of near-equal bytes by histogram sort.

Every row gets a 60-bit sort key. The driver learns where to cut the key range
by counting exact bytes and rows per cell of it: first over the whole range,
then again only inside the cells where a cut is still too coarse, until every
cut is within tolerance. Rows are exchanged once, when their place is known.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockline.llm.common import read_documents, stored

#: Bits of the key that each counting pass resolves; 60 in all.
PASSES = (12, 8, 8, 8, 8, 8, 8)
#: Cells with more rows than this (and than a 1,024th of all rows) are split, so that no task sorts more.
CELL_ROWS = 1000


def sort_key(group: Column, row: Column) -> Column:
    """36 bits of the group, 12 of the row, 12 of its position.

    Rows of a group lie side by side in random group order. A cut goes through a
    group only where the group outweighs the tolerance; rows that are equal in
    both columns can still be dealt to different sides.
    """
    bits = lambda c, n: F.shiftrightunsigned(F.xxhash64(c), 64 - n)
    place = bits(F.monotonically_increasing_id(), 12)
    return F.shiftleft(bits(group, 36), 24) + F.shiftleft(bits(row, 12), 12) + place


def shard_by_bytes(
    df: DataFrame, size: Column, group: Column, row: Column, n_shards: int, tolerance: float = 0.01
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shards are contiguous ranges of the sort key and differ in bytes by about
    ``tolerance`` of a shard or half a row, whichever is more. A null size counts
    as 0; nulls in ``group`` and ``row`` are values like any other. Existing
    columns named shard or slot are replaced. An empty table gives no rows.
    """
    spark = df.sparkSession
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("shard", "slot")]
    rows = stored(
        df.select(
            F.struct(*kept).alias("row"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("bytes"),
            sort_key(group, row).alias("key"),
        ),
        "shards",
    )
    cells, opened = _count_cells(rows, n_shards, tolerance)
    places = _places(cells, n_shards)
    table = spark.createDataFrame(places, "cell long, shard int, first_slot long")
    in_cell = Window.partitionBy("cell").orderBy("key")
    return (
        rows.withColumn("cell", _cell_of(opened))
        .join(table, "cell")
        .withColumn("slot", F.col("first_slot") + F.row_number().over(in_cell) - 1)
        .select("row.*", "shard", "slot")
    )


def _count_cells(rows: DataFrame, n_shards: int, tolerance: float):
    """Cells of the key range as {first key: (rows, bytes)}, and per pass the cells it split.

    A pass brings at most 2**8 counts per split cell to the driver, and splits at
    most one cell for each cut and 1,024 crowded ones.
    """
    cells: dict[int, tuple[int, int]] = {}
    opened: list[tuple[int, list[int]]] = []
    shift, inside = 60, rows
    for bits in PASSES:
        low = shift - bits
        found = (
            inside.groupBy(F.shiftleft(F.shiftright("key", low), low).alias("cell"))
            .agg(F.count("*").alias("n"), F.sum("bytes").alias("b"))
            .collect()
        )
        for cell in opened[-1][1] if opened else []:
            del cells[cell]
        cells |= {r.cell: (r.n, r.b) for r in found}
        shift = low
        coarse = _coarse({r.cell for r in found}, cells, n_shards, tolerance)
        if not coarse or not low:
            break
        opened.append((low, coarse))
        inside = rows.where(F.shiftleft(F.shiftright("key", low), low).isin(coarse))
    return cells, opened


def _coarse(fresh: set[int], cells: dict[int, tuple[int, int]], n_shards: int, tolerance: float) -> list[int]:
    """The newest cells that hold a cut farther from its target than allowed, or too many rows."""
    order = sorted(cells)
    ends = list(accumulate(cells[c][1] for c in order))
    total, n = (ends[-1] if ends else 0), sum(x[0] for x in cells.values())
    out = {c for c in fresh if cells[c][0] > max(CELL_ROWS, n / 1024)}
    for i in range(1, n_shards):
        at = bisect_right(ends, target := total * i / n_shards)
        if at < len(order) and order[at] in fresh and cells[order[at]][0] > 1:
            start = ends[at] - cells[order[at]][1]
            if min(target - start, ends[at] - target) > tolerance * total / n_shards:
                out.add(order[at])
    return sorted(out)


def _places(cells: dict[int, tuple[int, int]], n_shards: int) -> list[tuple[int, int, int]]:
    """Shard and first slot of every cell; a cell goes to the shard that its middle byte falls in."""
    total = sum(x[1] for x in cells.values()) or 1
    out, before, shard, slot = [], 0, 0, 0
    for cell in sorted(cells):
        n, size = cells[cell]
        at = min(n_shards - 1, int((before + size / 2) * n_shards / total))
        slot = 0 if at != shard else slot
        shard = at
        out.append((cell, shard, slot))
        before, slot = before + size, slot + n
    return out


def _cell_of(opened: list[tuple[int, list[int]]]) -> Column:
    """First key of the cell that a row's key lies in."""
    shift = 60 - PASSES[0]
    cell = F.shiftleft(F.shiftright("key", shift), shift)
    for (low, coarse), bits in zip(opened, PASSES[1:], strict=False):
        at = F.shiftleft(F.shiftright("key", low), low)
        finer = F.shiftleft(F.shiftright("key", low - bits), low - bits)
        cell = F.when(at.isin(coarse), finer).otherwise(cell)
    return cell


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of 24 equally heavy shards does each document go to, and at which place?

    Copies of a text stay in one shard unless they outweigh the tolerance. A
    document weighs its UTF-8 bytes (none without a text) and 8 for its length.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    out = shard_by_bytes(docs, F.col("size"), F.col("text_hash"), F.col("doc_id"), 24)
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
