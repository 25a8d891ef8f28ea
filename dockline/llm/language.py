"""Language identification by rank-order profiles.

A profile lists a language's most frequent letter groups in order. A document's
own list is compared with each profile by how far out of place its entries are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.common import read_documents

#: Entries of a profile.
RANKS = 400
#: Labelled documents that a language's profile is made from, about; the sample is drawn by Spark.
SAMPLE = 2000
UNKNOWN = "und"
SPACE = 32


def letter_table() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_groups(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of one to three letters within words, word ends included, and their counts.

    A group is a number: 21 bits for each code point.
    """
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    c = np.where(letters[c], c, SPACE)
    gap = c == SPACE
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    keep[0] = True
    c, gap = c[keep], gap[keep]
    two = c[:-1] << 21 | c[1:]
    three = (two[:-1] << 21 | c[2:])[~gap[1:-1]]
    return np.unique(np.concatenate([c[~gap], two, three]), return_counts=True)


def ranked(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent groups, ties in order of their numbers."""
    return groups[np.argsort(-counts, kind="stable")[:RANKS]]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """One profile for each language of the rows that have a language and a text.

    About ``sample`` documents of each language count; there are as many
    languages as people label, so their profiles fit the driver.
    """
    rows = labelled.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for b in batches:
            for name, texts in b.groupby("lang")["text"]:
                g, n = letter_groups("\n".join(texts), letters)
                yield pd.DataFrame({"lang": name, "letters": g, "n": n})

    some = rows.sampleBy("lang", {k: min(1.0, sample / n) for k, n in sizes.items()}, seed=7)
    counts = some.mapInPandas(count, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n"))
    best = counts.groupBy("lang").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "letters"))), 1, RANKS).alias("top")
    )
    return {r["lang"]: np.array([x["letters"] for x in r["top"]], np.int64) for r in best.collect() if r["top"]}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (replacing columns of these names).

    The score is how much farther the second language is than the first, from 0
    (a tie; the first by name wins) to 1. Null texts and texts without a letter
    are ``und`` with score 0, and so is every text if no language was learned.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[k] for k in names])) if names else np.zeros(0, np.int64)
    place = np.full((len(known) + 1, len(names)), RANKS, np.int32)  # the last row is for unknown groups
    for j, k in enumerate(names):
        place[np.searchsorted(known, profiles[k]), j] = np.arange(len(profiles[k]))

    def predict(text: str | None, letters: np.ndarray) -> tuple[str, float]:
        groups, counts = letter_groups(text or "", letters)
        if not names or not len(groups) or (groups == SPACE << 21 | SPACE).all():
            return UNKNOWN, 0.0
        own = ranked(groups, counts)
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        ranks = place[np.where(known[at] == own, at, len(known))]
        far = np.where(ranks == RANKS, RANKS, np.abs(ranks - np.arange(len(own))[:, None])).sum(0)
        first, second = np.argsort(far, kind="stable")[:2] if len(names) > 1 else (0, 0)
        return names[first], float(1 - far[first] / far[second]) if far[second] and len(names) > 1 else float(len(names) == 1)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for texts in batches:
            yield pd.DataFrame([predict(t, letters) for t in texts], columns=["lang_pred", "score"])

    once = predicted.asNondeterministic()  # a filter on the result would run the function again otherwise
    same = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in same]).alias("row"), once(F.col(f"`{text}`")).alias("said"))
    return rows.select("row.*", "said.*")


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, by the checksum of their id, that no profile is made from."""
    return F.coalesce(F.crc32(F.col(f"`{doc_id}`").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is each document written in?"""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~held_out()))
    return identify(docs.drop("lang"), profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
