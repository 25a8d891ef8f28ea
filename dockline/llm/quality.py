"""Quality rules with thresholds that follow the data.

A mean word length or a share of repeated lines that is odd in one source is
normal in another. Each rule's limits therefore come from quantile sketches of
its figure per language and source. Sketches merge, so a source with few
documents borrows its language's limits, and a rare language those of all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockline.llm.common import read_documents, stored

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_doubled"]
#: Figures that the rules judge, with the least distance from the quartiles that counts as odd.
FIGURES = {
    "word_length": ("word_chars / n_words", 2.0),
    "symbols": ("n_symbols / n_words", 0.3),
    "dup_lines": ("n_dup_lines / n_words", 0.05),
    "doubled": ("n_doubled / n_words", 0.2),
}
#: A figure is odd beyond this many interquartile ranges from the quartiles.
REACH = 6.0
#: Sketches of fewer documents are not trusted.
LEAST_DOCS = 100


def count_text(text: str) -> tuple[int, ...]:
    """Words, code points in them, symbols, repeated lines, words in repeated 8-word windows, words equal to the one before."""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    blank = sum(map(text.count, " \t\n\x0b\x0c\r"))
    lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
    symbols, doubled = sum(map(text.count, "#*$%&|<>")), sum(map(bytes.__eq__, words, words[1:]))
    return len(words), len(text) - blank, symbols, len(lines) - len(set(lines)), repeated_words(words), doubled


def repeated_words(words: list[bytes]) -> int:
    """Number of words covered by windows that stand at two places or more.

    Windows are numbered exactly by doubling: words, then pairs, fours and eights.
    """
    if len(words) <= WINDOW:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    if len(seen) == len(words):
        return 0
    step = 1
    while step < WINDOW:
        pairs = ids[:-step] * (ids.max() + 1) + ids[step:]
        _, ids, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if counts.max() == 1:
            return 0
        step *= 2
    again = np.flatnonzero(counts[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    rows = [count_text(t) if t else (0,) * 6 for t in texts]
    return pd.DataFrame(rows, columns=COUNTS)


def limits(rows: DataFrame, by: tuple[str, str]) -> DataFrame:
    """Lower and upper limit of every figure for each pair of ``by``, from merged sketches."""
    sketches = rows.groupBy(*by).agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(k).alias(k) for k in FIGURES])
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in FIGURES]]
    pack = lambda name: F.struct("n", *FIGURES).alias(name)
    one = sketches.select(*by, pack("own"))
    lang = sketches.groupBy(by[0]).agg(*merged).select(F.col(by[0]).alias("lang_"), pack("lang_all"))
    every = sketches.agg(*merged).select(pack("every"))
    trusted = lambda c: F.when(F.col(f"{c}.n") >= LEAST_DOCS, F.col(c))
    chosen = (
        one.join(lang, F.col(by[0]).eqNullSafe(F.col("lang_")))
        .join(every)  # one row
        .select(*by, F.coalesce(trusted("own"), trusted("lang_all"), F.col("every")).alias("s"))
    )
    out = []
    for k, (_, slack) in FIGURES.items():
        low, high = (F.kll_sketch_get_quantile_double(f"s.{k}", F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(REACH * (high - low), F.lit(slack))
        out += [(low - reach).alias(f"{k}_low"), (high + reach).alias(f"{k}_high")]
    return chosen.select(*by, *out)


def judge(docs: DataFrame, base_failed: Column, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Return ``id``, the counts of each text, ``base_failed`` and ``kept``, one row for each input row.

    Rows that fail the base rule neither shape the limits nor stay. A null
    language or source is a group like any other. Null and empty texts have
    counts of 0. Repeated rows are judged alike.
    """
    columns = {"id": doc_id, "lang": lang, "source": source, "text": text}
    counted = docs.select(*[F.col(f"`{c}`").alias(k) for k, c in columns.items()]).withColumn("counts", text_counts("text"))
    rows = stored(counted.select("id", "lang", "source", "counts.*").withColumn("base_failed", base_failed), "quality")
    good = rows.where("not base_failed").withColumns({k: F.expr(x) for k, (x, _) in FIGURES.items()})
    bounds = limits(good, ("lang", "source"))
    bounds = bounds.withColumnsRenamed({"lang": "lang_", "source": "source_"})
    same = F.col("lang").eqNullSafe(F.col("lang_")) & F.col("source").eqNullSafe(F.col("source_"))
    fine = F.lit(True)
    for k, (figure, _) in FIGURES.items():
        fine &= F.expr(f"try_divide({figure.replace(' / ', ', ')})").between(F.col(f"{k}_low"), F.col(f"{k}_high"))
    kept = ~F.col("base_failed") & F.coalesce(fine, F.lit(False))
    return rows.join(bounds, same, "left").withColumn("kept", kept).select("id", *rows.columns[3:], "kept")


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like the rest of their language and source?"""
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return judge(read_documents(spark, data_dir), failed).withColumnRenamed("id", "doc_id")
