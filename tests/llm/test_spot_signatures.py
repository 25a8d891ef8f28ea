"""Near copies by their fingerprints against all pairs, in large and small groups, and over odd rows."""

import itertools
import random

from pyspark.sql import functions as F

from dockline.llm import spot_signatures


def test_near_copies_by_brute_force(spark):
    rng = random.Random(4)
    sets = []
    for _ in range(10):
        base = rng.sample(range(4000), rng.choice([5, 30, 60]))
        for _ in range(rng.choice([3, 60])):
            gone = set(rng.sample(base, rng.randint(0, len(base) // 5)))
            sets.append(sorted({x for x in base if x not in gone} | set(rng.sample(range(4000), rng.randint(0, 3)))))
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        x, y = set(sets[a]), set(sets[b])
        if 100 * len(x & y) >= 80 * len(x | y) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    prints = spark.createDataFrame(list(enumerate(sets)), "id long, spots array<int>")
    assert {r.id: r.component_id for r in spot_signatures.near_copies(prints).collect()} == dict(enumerate(root))


def test_odd_rows(spark):
    tale = "The old house is near a river and the people are happy. "
    texts = [None, "", "...", "one", tale, tale.upper(), tale + "An end.", "the red cat " * 100_000, tale]
    rows = [(i if i != 8 else None, t) for i, t in enumerate(texts)]
    prints = spark.createDataFrame([*rows, rows[4]], "id long, text string").select("id", spot_signatures.signatures(F.col("text")).alias("spots"))
    found = sorted(((r.id, r.component_id) for r in spot_signatures.near_copies(prints).collect()), key=str)
    assert found == [(0, 0), (1, 0), (2, 2), (3, 3), (4, 4), (4, 4), (5, 4), (6, 4), (7, 7), (None, None)]
    assert spot_signatures.near_copies(prints.limit(0)).count() == 0
    assert prints.select(F.min(F.size("spots"))).first()[0] == 1
