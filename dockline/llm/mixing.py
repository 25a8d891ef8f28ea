"""Mixing sources to target weights by entropy balancing.

Each document gets the rate closest to 1 (in relative entropy) under which its
source gives its target number of words and no rate exceeds a cap. The solution
is exponentially tilted: rate = min(cap, exp(tilt of the source * words)). The
tilts solve a convex dual problem by Newton steps, whose sums Spark computes
over all documents. Rates are then rounded into whole copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.common import WORD, read_documents, stored

#: A document is taken at most this often.
MOST = 3
#: Documents that are rounded together.
ROUNDED = 20_000


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: float = MOST) -> dict[str | None, float]:
    """Share the sum of all sizes by weight, but give no source more than ``most`` times its size.

    What exceeds that is shared anew by weight among the others until none is above.
    """
    out: dict[str | None, float] = {s: 0.0 for s in sizes}
    left, rest = float(sum(sizes.values())), {s for s in sizes if sizes[s]}
    while rest:
        share = left / sum(weights[s] for s in rest)
        full = {s for s in rest if weights[s] * share > most * sizes[s]}
        for s in full or rest:
            out[s] = float(most * sizes[s]) if full else weights[s] * share
            left -= out[s] if full else 0
        rest = rest - full if full else set()
    return out


def solve_tilts(sizes: DataFrame, target: dict[int, float], most: float = MOST, tolerance: float = 1e-4) -> dict[int, float]:
    """The tilt of each source, by Newton steps kept inside a shrinking bracket.

    ``sizes`` has a row (source, words, docs) for each distinct size. Every step
    brings two sums for each source to the driver.
    """
    spark, top = sizes.sparkSession, math.log(most)
    low = {s: -math.inf for s in target}
    high = {s: top for s in target}  # at this tilt each document with a word is at the cap
    tilt = {s: 0.0 for s in target}
    open_ = set(target)
    while open_:
        now = spark.createDataFrame([(s, tilt[s]) for s in sorted(open_)], "source_no int, tilt double")
        power = F.col("tilt") * F.col("words")
        tokens = F.col("docs") * F.col("words") * F.exp(F.least(power, F.lit(top)))
        sums = (
            sizes.join(now, "source_no")
            .groupBy("source_no")
            .agg(F.sum(tokens).alias("taken"), F.sum(F.when(power < top, tokens * F.col("words")).otherwise(0.0)).alias("slope"))
            .collect()
        )
        for r in sums:
            s, over = r.source_no, r.taken - target[r.source_no]
            if abs(over) <= tolerance * target[s] or high[s] - low[s] < 1e-12:
                open_.discard(s)
                continue
            low[s], high[s] = (low[s], tilt[s]) if over > 0 else (tilt[s], high[s])
            step = tilt[s] - over / r.slope if r.slope else math.nan
            if not low[s] < step < high[s]:
                step = (low[s] + high[s]) / 2 if low[s] > -math.inf else min(2 * tilt[s], -1e-6)
            tilt[s] = step
        open_ &= {r.source_no for r in sums}
    return tilt


def _round(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole copies of each document, so that the words taken follow the sum of the rates.

    Within a part long documents come first; each is rounded to the side that
    keeps the sum nearer, and the short ones at the end make up for what is left.
    """
    part, owed = None, 0.0
    for b in batches:
        words, rate, parts = b["words"].to_numpy(), b["rate"].to_numpy(), b["part"].to_numpy()
        floor = np.floor(rate + 1e-9)
        copies = floor.astype("int32")
        for i in np.flatnonzero(rate - floor > 1e-9):
            if parts[i] != part:
                part, owed = parts[i], 0.0
            owed += words[i] * (rate[i] - floor[i])
            if owed >= words[i] / 2:
                copies[i] += 1
                owed -= words[i]
        yield b[["id", "mark", "source_no", "words"]].assign(copies=copies)


def mix(
    docs: DataFrame, weight_of=lambda rank: 1 + rank % 3, doc_id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """How often to take each document so that sources reach their target weights.

    Returns one row for each input row: ``id, mark (hash of the text), words, copies,
    source, source_words, target``. ``weight_of`` gives a source's weight from its rank by name (null is
    a source of its own, the last). Weights are set for each source by hand or
    rule, so there are few enough for the driver. A document without words is
    taken once; repeated rows are mixed each for itself. Ties go by id and text,
    so reruns agree. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = stored(
        docs.select(
            F.col(f"`{doc_id}`").alias("id"),
            F.col(f"`{source}`").alias("source"),
            F.coalesce(F.regexp_count(f"`{text}`", F.lit(WORD)), F.lit(0)).cast("long").alias("words"),
            F.xxhash64(f"`{text}`").alias("mark"),
        ),
        "mix",
    )
    found = rows.groupBy("source").agg(F.sum("words").alias("words"), F.count("*").alias("docs")).collect()
    order = sorted(found, key=lambda r: (r.source is None, (r.source or "").encode("utf-32-be")))
    size = {r.source: r.words for r in order}
    goal = targets(size, {r.source: weight_of(i) for i, r in enumerate(order)})
    number = {r.source: i for i, r in enumerate(order)}
    names = spark.createDataFrame(
        [(i, s, size[s], goal[s], 1 + r.docs // ROUNDED) for (s, i), r in zip(number.items(), order, strict=True)],
        "source_no int, source string, source_words long, target double, parts long",
    )
    known = rows.join(names.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    sizes = stored(known.where("words > 0").groupBy("source_no", "words").agg(F.count("*").alias("docs")), "mix-sizes")
    tilt = solve_tilts(sizes, {number[s]: x for s, x in goal.items() if x > 0})
    tilts = spark.createDataFrame([(i, tilt.get(i, 0.0)) for i in number.values()], "source_no int, tilt double")
    rated = known.join(tilts, "source_no").select(
        "id",
        "mark",
        "source_no",
        "words",
        F.exp(F.least(F.col("tilt") * F.col("words"), F.lit(math.log(MOST)))).alias("rate"),
        F.xxhash64("source_no", F.pmod(F.xxhash64("id", "mark"), "parts")).alias("part"),
    )
    kind = docs.schema[doc_id].dataType.simpleString()
    copies = (
        rated.repartition("part")
        .sortWithinPartitions("part", F.desc("words"), "id", "mark")
        .mapInPandas(_round, f"id {kind}, mark long, source_no int, words long, copies int")
    )
    return copies.join(names.drop("parts"), "source_no").drop("source_no")


def repeat_documents(docs: DataFrame, mixed: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of a mix, each as often as ``mix`` takes it, with their own columns.

    Of rows that are equal in id and text, each is taken as often as the most taken one.
    """
    times = mixed.groupBy("id", "mark").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = F.col(f"row.`{doc_id}`").eqNullSafe(F.col("id")) & (F.xxhash64(F.col(f"row.`{text}`")) == F.col("mark"))
    return rows.join(times, same).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document does the mix take, with sources weighing 1, 2, 3 in turn?"""
    mixed = mix(read_documents(spark, data_dir))
    return mixed.select(
        F.col("id").alias("doc_id"),
        F.col("words").alias("size"),
        F.col("source_words").alias("source_size"),
        "target",
        (F.col("words") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )
