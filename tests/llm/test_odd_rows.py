"""Every operator over nulls, empty and very long texts, repeated rows, clashing column names and an empty table."""

import os

import pytest
from pyspark.sql import functions as F

from dockline.llm import exact_dedup, language, line_templates, mixing, near_dedup, packing, quality, secrets, sharding

SCHEMA = "doc_id long, text string, lang string, source string, row string, slot int, n long, copies int, score double, `a.b` int"
LONG = " ".join(f"word{i % 977}x{i}" for i in range(30_000))


@pytest.fixture(scope="module")
def docs(spark):
    plain = "The same words stand here twice, and they are more than a dozen in one line."
    texts = [plain, plain, plain, None, "", "  \n\t ", "x", LONG, LONG + " more", "é" * 5000, None]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, "r", 1, 2, 3, 0.5, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, plain, None, None, None, None, None, None, None, None)], SCHEMA)


OPERATORS = {
    "shards": lambda d: sharding.shard_by_bytes(d, F.length("text"), F.col("text"), F.col("doc_id"), 3),
    "quality": lambda d: quality.judge(d, F.expr("n_words < 5")),
    "lines": line_templates.drop_recurring_lines,
    "mix": mixing.mix,
    "secrets": secrets.find_secrets,
    "language": lambda d: language.identify(d, language.learn_profiles(d)),
    "copies": exact_dedup.find_copies,
    "packing": lambda d: packing.pack(d, packing.read_vocabulary()).where("start = 0"),
    "near copies": near_dedup.near_copies,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_row(docs, name):
    assert OPERATORS[name](docs).count() == docs.count()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_filters_keep_the_columns_and_one_of_each(docs):
    distinct = exact_dedup.distinct_documents(docs)
    assert distinct.columns == docs.columns
    # the plain text, nothing (null and empty), one space, x, two long texts, accents
    assert sorted(r.doc_id for r in distinct.collect()) == [0, 3, 5, 6, 7, 8, 9]
    near = near_dedup.without_near_copies(distinct)
    assert near.columns == docs.columns and sorted(r.doc_id for r in near.collect()) == [0, 3, 5, 6, 7, 9]
    assert mixing.repeat_documents(near, mixing.mix(near)).columns == docs.columns


def test_vocabulary_is_given():
    assert os.environ["TOKENIZER_DIR"]
