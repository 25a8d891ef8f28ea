"""Linking similar documents through lists of what they share, and the components that links make.

Neither links nor components are gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.common import stored


def _to_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Point each link's far end at the least node that its near end knows."""
    return links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for each node of the links ``a, b``.

    Alternates two steps that each point nodes at smaller ones: first a node's
    larger neighbours, then its smaller ones and itself. Links become stars in
    about log(nodes) turns; each turn is written to shared storage.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = _to_least(both.where("b > a"), least).where("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _to_least(large, down).unionAll(down.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        now = stored(small, "links")


def rarest_shared(sets: DataFrame, lacking: int, of: int) -> DataFrame:
    """Entries ``value, id, own`` of inverted lists: the rarest values of each set ``id, values``.

    Two sets that lack at most ``lacking`` in ``of`` of each other's values have one
    in common among these. ``own`` counts the values that no other set has. They
    are the rarest, and need no list.
    """
    values = sets.select("id", F.explode("values").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1")
    met = values.join(shared, "value").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("docs", "value"))).alias("met"))
    own = F.col("size") - F.size("met")
    taken = F.greatest(F.floor(F.col("size") * lacking / of).cast("int") + 1 - own, F.lit(0))
    return (
        met.join(sets.select("id", F.size("values").alias("size")), "id")
        .select("id", own.alias("own"), F.explode(F.slice("met", 1, taken)).alias("x"))
        .select("x.value", "id", "own")
    )


def _pair(x: Column, y: Column) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _with_hubs(lists: DataFrame) -> DataFrame:
    """Pair every document with the one of each list that has the least of its own."""
    hub = lists.groupBy("value").agg(F.min(F.struct("own", "id")).alias("hub"))
    return lists.join(hub, "value").where(F.col("id") != F.col("hub.id")).select(*_pair(F.col("id"), F.col("hub.id"))).distinct()


def _across(lists: DataFrame, found: DataFrame, traits: DataFrame, could: Column) -> DataFrame:
    """Pairs of a list that aren't connected yet, unless their traits rule them out.

    Lists within one component need nothing more. In the others, documents
    outside the largest component meet the whole list. A pair that meets in
    several lists is made in one of them only.
    """
    entries = lists.join(found, F.col("id") == F.col("node"), "left").select("value", "id", F.coalesce("component", "id").alias("component"))
    parts = entries.groupBy("value", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("value").agg(F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("main")).where("parts > 1")
    entries = stored(entries.join(main.select("value", F.col("main.component").alias("main")), "value"), "entries")
    own_lists = entries.groupBy("id").agg(F.collect_list("value").alias("lists"))
    entries = stored(entries.join(own_lists, "id").join(traits, "id"), "entries")
    outside = entries.where("component <> main").select("value", *[F.col(c).alias(f"{c}_") for c in entries.columns if c != "value"])
    once = (F.col("component") == F.col("main")) | (F.col("id") < F.col("id_"))
    first = F.array_min(F.array_intersect("lists", "lists_")) == F.col("value")
    pairs = entries.join(outside, "value").where((F.col("component") != F.col("component_")) & once & could & first)
    return pairs.select(*_pair(F.col("id"), F.col("id_")))


def bitmaps_allow(words: int, similar: int) -> Column:
    """Whether two sets can share ``similar`` per cent of their union, by their sizes ``n`` and bitmaps ``bits0, bits1, ...``.

    Each bit in which two bitmaps differ stands for a value or more that only one set has.
    """
    apart = sum((F.bit_count(F.col(f"bits{i}").bitwiseXOR(F.col(f"bits{i}_"))) for i in range(words)), F.lit(0))
    return (100 + similar) * apart <= (100 - similar) * (F.col("n") + F.col("n_"))


def link_lists(lists: DataFrame, traits: DataFrame, could: Column, confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, component`` of all documents that have a link.

    Documents can be similar only if they share a list. First each list's
    documents are compared with one of them, which joins most groups; then pairs
    that are still apart, if ``could`` holds. That condition names columns of
    ``traits`` (which has an ``id``), and the other document's with ``_`` after them.
    ``confirm`` leaves the true links of pairs ``a, b``.
    """
    first = stored(confirm(_with_hubs(lists)), "found")
    return components(first.unionAll(confirm(_across(lists, components(first), traits, could))))
