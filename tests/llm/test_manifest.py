"""Hash trees: every leaf leads to the root, changed ones don't, and odd rows have their place."""

import hashlib

import pytest
from pyspark.sql import functions as F

from dockline.llm import manifest
from dockline.llm.places import with_places

SCHEMA = "doc_id long, text string, source string, root string, n int, `a.b` int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 7 else None, "long " * 200_000 if i == 3 else f"t{i}", None if i == 5 else "hot" if i % 3 else "cold", "r", 1, 2) for i in range(50)]
    return spark.createDataFrame([*rows, rows[9]], SCHEMA).withColumn("leaf", manifest.record_digest(F.col("doc_id"), F.col("text")))


@pytest.mark.parametrize("fanout", [2, 3, 7])
def test_every_leaf_leads_to_the_root(docs, fanout):
    out = manifest.with_proofs(docs, fanout=fanout)
    assert out.columns == ["doc_id", "text", "source", "n", "a.b", "leaf", "subroot", "root", "path"]
    ends = out.select("root", manifest.fold(F.col("leaf"), F.col("path")).alias("own"), manifest.fold(F.sha2("leaf", 256), F.col("path")).alias("changed")).collect()
    assert len(ends) == 51 and len({r.root for r in ends}) == 1
    assert all(r.own == r.root != r.changed for r in ends)


def test_digest_tells_fields_apart(spark):
    row = spark.sql("SELECT 'é' AS a, '' AS b, CAST(NULL AS STRING) AS c, 12 AS d")
    got = row.select(manifest.record_digest(*map(F.col, "abcd"))).first()[0]
    assert got == hashlib.sha256("2:é0:-2:12".encode()).hexdigest()


def test_one_row_and_none(docs):
    one = manifest.with_proofs(docs.where("doc_id = 4")).first()
    assert one.leaf == one.subroot == one.root and one.path == []
    assert manifest.with_proofs(docs.limit(0)).count() == 0


def test_places_are_gapless(spark):
    rows = spark.range(5000).selectExpr("IF(id % 10 = 0, 'a', 'b') AS g", "id * 7919 % 5003 AS k")
    out = with_places(rows, "g", "k").toPandas().sort_values(["g", "k"])
    assert all(p["place"].tolist() == list(range(len(p))) and set(p["n"]) == {len(p)} for _, p in out.groupby("g"))
