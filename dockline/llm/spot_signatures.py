"""Fingerprints of documents by spot signatures.

An article or a form of "to be" marks a spot in natural text; the next content
words are what is said there. Menus and tables have few such spots, so a
fingerprint (the set of all spots) is about what a document tells.

Fingerprints are compared by Jaccard similarity. Only sets of nearly the same
length can be similar, so a search for near copies partitions them by length.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.common import stored
from dockline.llm.links import bitmaps_allow, link_lists, rarest_shared

#: Words that mark a spot, in English, German, French and Spanish.
ANCHORS = """
    the a an is are was were be
    der die das ein eine ist sind war
    le la les un une est sont
    el los las una es son
""".split()
#: Further words that say little; chains pass over them, as over anchors.
COMMON = """
    and as at by for from in it of on or that this to with
    auf dem den des für im in mit nicht sich und von zu
    au avec dans de des du en et par pas pour que qui sur
    al con de del en lo no para por que se su y
""".split()
#: Content words in a chain, and how many words after its anchor they are looked for.
CHAIN, REACH = 2, 8
#: Per cent of the union that two near copies share.
SIMILAR = 80
#: Longs in the bitmap of a set, a power of two.
BITMAP = 8


def signatures(text: Column) -> Column:
    """The distinct hashed chains of a text, in ascending order.

    A word is a run of letters and digits, in lower case. A text without a whole
    chain has one signature, the hash of all its words; so has a null text.
    """
    content = lambda w: ~w.isin(ANCHORS + COMMON) & (w != "")

    def spots(words: Column) -> Column:
        spot = lambda w, i: F.when(w.isin(ANCHORS), F.concat(F.array(w), F.filter(F.slice(words, i + 2, REACH), content)))
        whole = F.filter(F.transform(words, spot), lambda c: F.size(c) > CHAIN)
        found = F.array_sort(F.array_distinct(F.transform(whole, lambda c: F.hash(*[c[k] for k in range(CHAIN + 1)]))))
        return F.when(F.size(found) > 0, found).otherwise(F.array(F.hash(words)))

    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array(words), spots)[0]  # the outer array keeps words from being split anew for each spot


def written(spots: Column) -> Column:
    """A fingerprint as text: eight hex digits for each signature."""
    return F.array_join(F.transform(spots, lambda h: F.right(F.concat(F.lit("0000000"), F.hex(h)), F.lit(8))), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints, from 0 to 1."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def bitmap_word(spots: Column, word: int) -> Column:
    """One long of a set's bitmap, in which each signature sets a bit of one of the longs."""
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63))
    here = lambda h: F.shiftright(h, 6).bitwiseAND(BITMAP - 1) == word
    return F.aggregate(F.filter(spots, here), F.lit(0).cast("long"), lambda bits, h: bits.bitwiseOR(bit(h)))


def near_copies(prints: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """Return ``id, component_id`` for each row ``id, spots``.

    Documents are linked if their fingerprints share ``similar`` per cent of their
    union or more; a component's id is its smallest document id. Rows without an
    id are linked with nothing. Equal fingerprints are compared once. An empty
    table gives no rows.

    A partition spans lengths up to which two sets can be similar. Each set is in
    its own partition and the next, and within them in the lists of its rarest
    signatures.
    """
    marked = prints.select("id", "spots", F.xxhash64("spots").alias("same"))
    sets = stored(marked.where("id is not null").groupBy("same").agg(F.min(F.struct("id", "spots")).alias("x")).select("same", "x.id", F.col("x.spots").alias("values")), "spots")
    lengths = sets.select("id", F.size("values").alias("n"))
    part = F.floor(F.log("n") / log(100 / similar))
    lists = (
        rarest_shared(sets, 100 - similar, 100)
        .join(lengths, "id")
        .select(F.explode(F.array(part, part + 1)).alias("part"), "value", "id", "own")
        .select(F.xxhash64("part", "value").alias("value"), "id", "own")
    )
    lists = stored(lists, "lists")
    compared = stored(sets.join(lists.select("id").distinct(), "id", "left_semi").select("id", "values"), "compared")
    traits = compared.select("id", F.size("values").alias("n"), *[bitmap_word(F.col("values"), i).alias(f"bits{i}") for i in range(BITMAP)])
    close = lambda n, m: 100 * F.least(n, m) >= similar * F.greatest(n, m)
    side = lambda x: compared.select(F.col("id").alias(x), F.col("values").alias(f"s_{x}"))

    def confirm(pairs: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("s_a", "s_b"))
        linked = 100 * both >= similar * (F.size("s_a") + F.size("s_b") - both)
        return pairs.join(side("a"), "a").join(side("b"), "b").where(close(F.size("s_a"), F.size("s_b")) & linked).select("a", "b")

    could = close(F.col("n"), F.col("n_")) & bitmaps_allow(BITMAP, similar)
    found = link_lists(lists, traits, could, confirm)
    groups = sets.join(found, F.col("id") == F.col("node"), "left").select("same", F.coalesce("component", "id").alias("component_id"))
    return marked.join(groups, "same", "left").select("id", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
