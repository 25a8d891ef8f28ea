"""Runs against a brute-force search, and over odd rows."""

import random

import numpy as np

from dockline.llm import repetitions


def brute_force(w: list[int]) -> set[tuple[int, int, int]]:
    found = set()
    for start in range(len(w)):
        for p in range(1, (len(w) - start) // 2 + 1):
            end = start + p
            while end < len(w) and w[end] == w[end - p]:
                end += 1
            part = w[start:end]
            whole = end - start >= 2 * p and (not start or w[start - 1] != w[start - 1 + p])
            if whole and not any(part[q:] == part[:-q] for q in range(1, p)):
                found.add((start, end - start, p))
    return found


def test_runs_by_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        w = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 40))]
        if rng.random() < 0.3:
            w = (w[: rng.randint(1, 6)] * 9)[: len(w)]
        found = repetitions.find_runs(np.unique(w, return_inverse=True)[1])
        assert set(map(tuple, found.tolist())) == brute_force(w)


def test_lyndon_words_are_the_longest():
    rng = random.Random(2)
    for _ in range(300):
        w = [rng.randrange(3) for _ in range(rng.randint(1, 25))]
        smallest = lambda x: all(x < x[i:] for i in range(1, len(x)))
        want = [max(n for n in range(1, len(w) - i + 1) if smallest(w[i : i + n])) for i in range(len(w))]
        assert repetitions.lyndon_lengths(np.unique(w, return_inverse=True)[1]).tolist() == want


def test_odd_rows(spark):
    song = "row your boat now " * 5
    texts = [None, "", " \n", "one", song, song, "start " + song + "end", "la " * 300_000, "x" * 100_000]
    rows = [(i if i != 5 else 4, t, "r", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, song, None, None)], "doc_id long, text string, runs string, `a.b` int")
    found = repetitions.collapse_repetitions(docs).collect()
    got = [(r.id, [tuple(x) for x in r.runs], r.text) for r in found]
    once = "row your boat now"
    assert got == [
        *[(i, [], "") for i in range(3)],
        (3, [], "one"),
        *[(4, [(0, 20, 4)], once)] * 2,
        (6, [(1, 20, 4)], f"start {once} end"),
        (7, [(0, 300_000, 1)], "la"),
        (8, [], "x" * 100_000),
        (None, [(0, 20, 4)], once),
    ]
    assert repetitions.collapse_repetitions(docs, least=30).where("size(runs) > 0").count() == 1
    assert repetitions.collapse_repetitions(docs.limit(0)).count() == 0
