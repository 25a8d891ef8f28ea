"""Near-duplicate documents by bottom-k sketches.

One hash function orders all word shingles; a document's sketch is its k least
values. Similar documents share most of their sketches, so inverted lists of
the values find them. Lists are made for the rarest part of each sketch only, at
80 per cent the rarest half: documents that share half their values still meet,
while a passage that many documents quote brings together just those that
consist of little else.

Sketches only propose. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.common import read_documents, stored
from dockline.llm.links import bitmaps_allow, link_lists, rarest_shared

#: Values in a sketch.
K = 32
#: Per cent of the union that two sets must share.
SIMILAR = 80
#: Share of the links at the threshold that sketches may miss.
MISSED = 1e-4
#: Longs in a set's bitmap.
BITMAP = 16
STEP = np.uint64(0x9E3779B97F4A7C15)


def least_shared(similar: int) -> int:
    """How many of K sketch values two documents must share to be compared: half, or fewer if ``similar`` is low.

    Each value of a joint sketch is in both sets with the probability of their similarity.
    """
    p = similar / 100
    fewer = lambda n: sum(comb(K, i) * p**i * (1 - p) ** (K - i) for i in range(n))
    least = max(n for n in range(K // 2 + 1) if fewer(n) <= MISSED)
    if not least:
        raise ValueError(f"sketches of {K} values can't find documents that share only {similar} per cent")
    return least


class WordHashes(dict):
    """Hashes of words, remembered as most recur."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 60_000:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """The distinct hashed runs of ``size`` words in ascending order; A-Z count as a-z.

    A text with fewer words has one run of them all, a text without words none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.int64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ runs >> np.uint64(29)) * STEP + h[i : i + len(runs)]
    runs = (runs ^ runs >> np.uint64(32)) * STEP
    return np.unique((runs ^ runs >> np.uint64(29)).view(np.int64))


def bitmap(values: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * BITMAP, bool)
    bits[values & (64 * BITMAP - 1)] = True
    return np.packbits(bits).view(np.int64)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def describe(s: np.ndarray) -> tuple[int, bytes, np.ndarray, np.ndarray]:
        return len(s), xxhash.xxh3_128_digest(s.tobytes()), s[:K].copy(), bitmap(s)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for b in batches:
            found = [describe(shingles(t, size, hashes)) for t in b["text"]]  # one full set at a time
            yield pd.DataFrame(found, b.index, ["n", "same", "sketch", "bits"]).assign(id=b["id"])

    return docs.mapInPandas(sketch, f"n long, same binary, sketch array<long>, bits array<long>, id {dict(docs.dtypes)['id']}")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for b in batches:
            for at in range(0, len(b), 200):
                part = b[at : at + 200]
                yield pd.DataFrame({"id": part["id"], "shingles": [shingles(t, size, hashes) for t in part["text"]]})

    return docs.mapInPandas(full, f"id {dict(docs.dtypes)['id']}, shingles array<long>")


def _likely(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """Pairs whose sizes allow the similarity and whose joint sketch shares enough values."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}"))
    union = F.slice(F.array_sort(F.array_union("s_a", "s_b")), 1, K)
    both = F.size(F.array_intersect(union, F.array_intersect("s_a", "s_b")))
    sizes = 100 * F.least("n_a", "n_b") >= similar * F.greatest("n_a", "n_b")
    return pairs.join(side("a"), "a").join(side("b"), "b").where(sizes & (K * both >= least_shared(similar) * F.size(union))).select("a", "b")


def _confirmed(pairs: DataFrame, full: DataFrame, similar: int) -> DataFrame:
    side = lambda x: full.select(F.col("id").alias(x), F.col("shingles").alias(f"s_{x}"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    union = F.size("s_a") + F.size("s_b") - both
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= similar * union).select("a", "b")


def link_all(docs: DataFrame, sets: DataFrame, size: int, similar: int) -> DataFrame:
    """``node, component`` of all documents that have a link."""
    lists = stored(rarest_shared(sets.select("id", F.col("sketch").alias("values")), K - least_shared(similar), K), "lists")
    needed = lists.select(F.col("id").alias("needed")).distinct()
    full = stored(_full_sets(docs.join(needed, F.col("id") == F.col("needed"), "left_semi"), size), "shingles")
    traits = sets.select("id", "n", *[F.col("bits")[i].alias(f"bits{i}") for i in range(BITMAP)])
    return link_lists(lists, traits, bitmaps_allow(BITMAP, similar), lambda pairs: _confirmed(_likely(pairs, sets, similar), full, similar))


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, similar: int = SIMILAR) -> DataFrame:
    """Return ``id, n_shingles, component_id, kept`` for each input row.

    Documents are linked if their sets of ``size``-word shingles share ``similar``
    per cent of their union or more. A component's id is its smallest document
    id, and that document stays. Texts without words and rows without an id are
    linked with nothing. Rows that share an id are one document, linked where any
    of its texts is.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    known = stored(_sketches(rows, size), "sketches")
    real = known.where("n > 0 and id is not null")
    sets = stored(real.groupBy("same").agg(F.min(F.struct("id", "n", "sketch", "bits")).alias("x")).select("same", "x.*"), "sets")
    found = link_all(rows, sets, size, similar)
    groups = sets.join(found, F.col("id") == F.col("node"), "left").select("same", F.coalesce("component", "id").alias("component_id"))
    out = known.join(groups, "same", "left")
    component = F.when(F.col("n") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return out.select("id", F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The input's rows without those that are linked, directly or not, to a row with a smaller id."""
    stay = near_copies(docs, doc_id, text).where("kept").select(F.col("id").alias("stay_id")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(stay, F.col(f"row.`{doc_id}`").eqNullSafe(F.col("stay_id")), "left_semi").select("row.*")


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents nearly repeat others, by their runs of four words, and which one stays?"""
    return near_copies(read_documents(spark, data_dir), size=4).withColumnRenamed("id", "doc_id")
