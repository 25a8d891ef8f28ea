"""All stages in a row, over odd rows and columns whose names clash with the stages' own."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from dockline.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, `a.b` int, row string, id int, copies int, words array<string>"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choices("the house that we saw when they were with us is what you think of now".split(), k=n))
    texts = [say(60) for _ in range(40)]
    texts += [texts[3], texts[4] + " again", None, "", " \n", "12 - 34", "日本", say(9000), texts[0].replace(" ", "\n")]
    extra = (0.25, 7, "r", 1, 9, ["w"])
    found = [(i, t, "en" if i % 3 else None, None if i == 11 else f"s{i % 2}", 1, *extra) for i, t in enumerate(texts)]
    return [*found, found[5]]


def test_all_stages(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, SCHEMA)
    columns, ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
        path = f"{tmp_path}/{len(ids)}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        ids.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
        assert all(tuple(r)[5:] == rows[0][5:] for r in docs.collect())
    no_letter, copies, near = {42, 43, 44, 45}, {40, 48}, {41}
    assert ids[0] == sorted([r[0] for r in rows if r[0] not in no_letter])
    assert ids[1] == [i for i in range(49) if i not in no_letter | copies]
    assert ids[2] == [i for i in range(49) if i not in no_letter | copies | near]
    assert set(ids[3]) <= set(ids[2])
    encode = packing.Encoder(packing.read_vocabulary()).encode
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    for text, n in {(r[1], ids[3].count(r[0])) for r in rows if r[0] in (46, 47)}:
        whole = np.append(encode(text), np.uint32(0)).astype("<u4")
        for start in range(0, len(whole), 1024):
            mark = zlib.crc32(whole[start : start + 1024].tobytes())
            assert sum(p.ids_crc32 == mark and p.start == start for p in pieces) == n


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
