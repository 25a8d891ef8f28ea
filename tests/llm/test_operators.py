"""Operators against brute-force versions and hand-worked cases."""

import itertools
import json
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dockline.llm import article_text, exact_dedup, language, line_templates, mixing, near_dedup, packing, quality, secrets, sharding
from dockline.llm.links import components
from dockline.llm.page_blocks import blocks
from dockline.llm.sample_pages import sample_page


def test_shards_are_even_with_a_hot_group(spark):
    rows = [(i, 1, 100) if i < 3000 else (i, i, 50 + i % 100) for i in range(9000)]
    docs = spark.createDataFrame(rows, "id long, text_hash long, size long")
    out = sharding.shard_by_bytes(docs, F.col("size"), F.col("text_hash"), F.col("id"), 7).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 0.03 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in out.groupby("shard")["slot"])


def test_repeated_words_by_brute_force():
    rng = random.Random(5)
    for n in (0, 7, 8, 9, 40, 300):
        words = [rng.choice([b"a", b"b"]) for _ in range(n)]
        windows = [tuple(words[i : i + 8]) for i in range(n - 7)]
        count = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
        assert quality.repeated_words(words) == len(covered)


def test_template_lines_leave_all_but_the_first_document(spark):
    line = "Posted on day {} by the editors of this page under the usual terms of use and reuse."
    own = "Only document number one has this line which is as long as the others are here."
    docs = spark.createDataFrame([(i, f"{own if i == 1 else 'Short.'}\n{line.format(i)}") for i in range(4)], "doc_id long, text string")
    out = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert [out[i].n_dropped for i in range(4)] == [0, 1, 1, 1]
    assert out[1].text == own and out[0].text.endswith(line.format(0))


def test_short_lines_recur_whole(spark):
    every = "All rights reserved.\n\nPage {} of 9\n12"
    docs = spark.createDataFrame([(i, every.format(i) + ("\nShare" if i else "") + ("\nRead more" if i < 9 else "")) for i in range(12)], "doc_id long, text string")
    out = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert out[0] == every.format(0) + "\nRead more" and out[1] == "\n12\nShare\nRead more"
    assert all(out[i] == "\n12" + ("\nRead more" if i < 9 else "") for i in range(2, 12))


def test_targets_are_shared_and_capped():
    got = mixing.targets({"a": 100, "b": 10, "c": 90}, {"a": 1, "b": 2, "c": 3})
    assert got["b"] == 30 and got["a"] == pytest.approx(42.5) and got["c"] == pytest.approx(127.5)


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, "w " * rng.randint(1, 200), f"s{i % 3}") for i in range(600)], "doc_id long, text string, source string")
    out = mixing.mix(docs).toPandas()
    taken = (out["words"] * out["copies"]).groupby(out["source"]).sum()
    assert (abs(taken / out.groupby("source")["target"].max() - 1) < 0.01).all() and out["copies"].max() <= 3
    assert sorted(map(tuple, mixing.mix(docs).toPandas().values.tolist())) == sorted(map(tuple, out.values.tolist()))


def test_weak_parts_count_only_together(spark):
    # made-up credentials
    key, secret = "AKIA" + "ABCD1234EFGH5678", "aB3/" * 10
    far = " word" * 200
    texts = [f"{key} {secret}", f"{key}{far} {secret}", f"user = alice password: hunter2222 at postgres://db.example.com/x", "user = alice", "see https://example.com/page"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = [k for k, *_ in secrets.STRONG + secrets.WEAK]
    found = {r.id: [kinds[x.kind] for x in r["all"]] for r in secrets.find_secrets(docs).collect()}
    assert found == {0: ["access", "key40"], 1: ["access"], 2: ["account", "assign", "endpoint"], 3: [], 4: []}


def test_weak_parts_meet_the_ends_of_long_ones(spark):
    # made-up credentials
    token, link = "token=" + "aB3." * 175, "https://db.example.com/" + "x/" * 500
    key = "AKIA" + "ABCD1234EFGH5678"
    texts = [f"{token} user=alice", f"{token}{' ' * 301}user=alice", f"{link} {key} password=hunter2222", f"user=alice {'-' * 250} {token}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = [k for k, *_ in secrets.STRONG + secrets.WEAK]
    found = {r.id: [kinds[x.kind] for x in r["all"]] for r in secrets.find_secrets(docs).collect()}
    assert found == {0: ["assign", "account"], 1: ["assign"], 2: ["endpoint", "access", "assign"], 3: ["account", "assign"]}


def test_language_on_held_out_sentences(spark):
    said = {"en": "the house that we saw when they were with us and this is what we think of it", "de": "das haus das wir sahen als sie bei uns waren und das ist was wir davon denken"}
    rows = [(k, " ".join(random.Random(i).sample(t.split(), 12))) for k, t in said.items() for i in range(30)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "lang string, text string"))
    asked = spark.createDataFrame([("they think that the house is with us",), ("wir denken das haus ist bei uns",), ("12 - 34",)], "text string")
    assert [r.lang_pred for r in language.identify(asked, profiles).collect()] == ["en", "de", "und"]


def test_documents_stay_if_no_language_is_given(spark):
    rows = [(0, "the house", None, "s"), (1, "12 - 34", None, "s"), (2, None, None, "s"), (3, "日本", None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(map(tuple, corpus_pipeline.known_language(spark, docs, "").collect())) == [rows[0], rows[3]]


def test_white_space_runs_of_stored_bytes_become_one_space():
    rng = random.Random(5)
    for _ in range(500):
        text = "".join(rng.choices(" \t\n\x0b\x0c\r\x1c\xa0\u2028aé", k=rng.randrange(60)))
        assert exact_dedup.one_space(text.encode()) == re.sub(r"[\x20\x09-\x0D]+", " ", text).encode()
    assert exact_dedup.one_space(None) == b""


def test_trie_holds_every_text_once():
    rng, trie, want = random.Random(3), exact_dedup.Node(), {}
    for i in range(3000):
        key = bytes(rng.choices(b"ab", k=rng.randint(0, 9)))
        trie.add(key, [i, 1, 1])
        first, n = want.get(key, (i, 0))
        want[key] = first, n + 1
    assert {k: (e[0], e[2]) for k, e in trie.texts()} == want


def test_tokens_are_those_of_the_tokenizer_file():
    import os

    file = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder, rng = packing.Encoder(packing.read_vocabulary()), random.Random(4)
    texts = ["", " ", "a  b", "a \n b", "\n\n a", "it 's <|endoftext|>", "a  b", "x" * 5000, " " * 3000]
    texts += ["".join(rng.choices(["a", "Zé", " ", " ", "\n", "\t", "'s", "12", "#", " ", "日本"], k=30)) for _ in range(2000)]
    assert all(encoder.encode(t).tolist() == file.encode(t, add_special_tokens=False).ids for t in texts)


def test_added_tokens_take_in_what_the_file_says():
    file, rng = json.loads(packing.read_vocabulary()), random.Random(8)
    plain = {"single_word": False, "lstrip": False, "rstrip": False, "normalized": False, "special": True}
    file["added_tokens"] += [{**plain, "id": 50257, "content": "<l>", "lstrip": True}, {**plain, "id": 50258, "content": "<r>", "rstrip": True}]
    file["added_tokens"] += [{**plain, "id": 50259, "content": "<l><r>"}, {**plain, "id": 50260, "content": "qzqz", "single_word": True}]
    asked, encoder = Tokenizer.from_str(json.dumps(file)), packing.Encoder(json.dumps(file))
    texts = ["".join(rng.choices(["a", " ", " ", "\n", "<l>", "<r>", "qzqz", "<|endoftext|>", "."], k=12)) for _ in range(2000)]
    assert all(encoder.encode(t).tolist() == asked.encode(t, add_special_tokens=False).ids for t in texts)


def test_best_fit_takes_the_tightest_room():
    sequence, offset = packing.best_fit(np.array([6, 7, 3, 4, 10]), 10)
    assert sequence.tolist() == [2, 1, 1, 2, 0] and offset.tolist() == [0, 0, 7, 6, 0]


def test_near_copies_by_brute_force(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randint(0, 400)}" for _ in range(80)]
        for _ in range(12):
            words = base[:]
            for _ in range(rng.randint(0, 5)):
                at = rng.randrange(len(words))
                words[at : at + 1] = rng.choice([[], ["new"], [f"v{rng.random()}"]])
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.id: (r.n_shingles, r.component_id) for r in near_dedup.near_copies(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_copies_that_share_half(spark):
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    texts = [" ".join(words(f"p{i // 2}x", 104) + words(f"q{i}x", 46)) for i in range(160)]  # 100 of 192 runs are shared
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.id: r.component_id for r in near_dedup.near_copies(docs, similar=50).collect()} == {i: i // 2 * 2 for i in range(160)}
    with pytest.raises(ValueError):
        near_dedup.near_copies(docs, similar=20)


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("(id * 37) % 201 AS a", "((id + 1) * 37) % 201 AS b")
    out = components(chain).collect()
    assert len(out) == 200 and {r.component for r in out} == {0}


def test_articles_of_unseen_pages(spark):
    weights, rng = article_text.train(), random.Random(77)
    pages = [sample_page(rng) for _ in range(200)]
    want = ["\n".join(b.text for b in blocks(h) if b.text in texts) for h, texts in pages]
    frame = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(pages)] + [(900, None), (901, "")], "id long, html string")
    got = {r.id: r.text for r in article_text.extract_text(frame, weights).collect()}
    assert got[900] == got[901] == ""
    assert sum(got[i] == w for i, w in enumerate(want)) >= 195


def test_blocks_of_broken_markup():
    page = "<body><article><p>One &amp; <b>two<br>three<p>Four</article><script>var t='</p>'</script><footer>&copy; me"
    assert [(b.text, b.path[-1]) for b in blocks(page)] == [("One & two three", "p"), ("Four", "p"), ("© me", "footer")]
