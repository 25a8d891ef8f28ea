"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next one's ``docs``. All but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm import exact_dedup, language, mixing, near_dedup, packing
from dockline.llm.common import read_documents, stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter; fill in languages that aren't given, if any document has one to learn from."""
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    said = language.identify(rows, profiles).where(F.col("lang_pred") != language.UNKNOWN)
    known = {"lang": F.coalesce("row.lang", "lang_pred")}
    return said.select(*[known.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each text."""
    return exact_dedup.distinct_documents(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each group that shares most of its five-word runs."""
    return near_dedup.without_near_copies(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights."""
    return mixing.repeat_documents(docs, mixing.mix(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack(docs, packing.read_vocabulary()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", known_language),
    ("exact dedup", distinct_texts),
    ("near-copy dedup", one_of_near_copies),
    ("source mixing", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole documents table; returns the pieces of the packed sequences."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
