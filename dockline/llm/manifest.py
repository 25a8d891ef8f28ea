"""A hash tree over a dataset, to prove later that a row belongs to it unchanged.

Each row's digest is a leaf. Per group, every few consecutive nodes are hashed
into their parent until one is left; the groups' last nodes grow together alike
into the root. A parent's children stand in columns, one for each slot: all of
them joined give its own digest, all but one give that child's siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.common import stored
from dockline.llm.places import with_places

FANOUT = 3
PATH = "array<struct<before:string,after:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each as its length in UTF-8 bytes, a colon and the value; ``-`` for null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All siblings along a path, from leaf to root and left to right, as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _tree(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Trees over leaves ``tag, place, n, node`` (a struct that has a ``digest``).

    Returns ``tag, node, root, path`` for each leaf, and ``tag, root`` for each tree.
    """
    slots = [F.col(f"slot{i}") for i in range(fanout)]
    digest = lambda s: F.coalesce(s["digest"], F.lit(""))
    own = F.sha2(F.concat(*map(digest, slots)), 256)
    none = F.array().cast(PATH)
    lone = leaves.where("n = 1").select("tag", "node", F.col("node.digest").alias("root"), none.alias("path"))
    most, now, levels = leaves.agg(F.max("n")).first()[0] or 0, leaves, []
    while most > 1:
        in_slot = [F.first(F.when(F.col("place") % fanout == i, F.col("node")), ignorenulls=True).alias(f"slot{i}") for i in range(fanout)]
        parent = F.expr(f"place div {fanout}").alias("place"), F.expr(f"(n + {fanout - 1}) div {fanout}").alias("n")
        levels.append(stored(now.where("n > 1").groupBy("tag", *parent).agg(*in_slot), "tree-level"))
        now = levels[-1].select("tag", "place", "n", F.struct(own.alias("digest")).alias("node"))
        most = (most + fanout - 1) // fanout
    roots, below = lone.select("tag", "root"), None
    for families in reversed(levels):
        roots = roots.unionAll(families.where("n = 1").select("tag", own.alias("root")))
        above = below.drop("node") if below else families.limit(0).select("tag", "place", F.lit("").alias("root"), none.alias("path"))
        known = families.join(above, ["tag", "place"], "left")
        step = lambda i: F.struct(F.concat(F.lit(""), *map(digest, slots[:i])).alias("before"), F.concat(F.lit(""), *map(digest, slots[i + 1 :])).alias("after"))
        children = [
            F.struct((F.col("place") * fanout + i).alias("place"), s.alias("node"), F.concat(F.array(step(i)), F.coalesce("path", none)).alias("path"))
            for i, s in enumerate(slots)
        ]
        below = known.select("tag", F.coalesce("root", own).alias("root"), F.inline(F.filter(F.array(*children), lambda c: c["node"].isNotNull())))
    return (lone.unionByName(below.drop("place")) if below else lone), roots


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "source", key: str = "doc_id", fanout: int = FANOUT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to each row, replacing columns of these names.

    ``leaf`` is the row's digest. Leaves stand in order of ``key``, nulls first
    and ties by digest; groups in bytewise order of their text, null first. ``path``
    holds, from the leaf to the root, the siblings before and after each node.
    A group of one row has its leaf as subroot, a single group its subroot as
    root. Repeated rows are leaves each for itself. All columns are shuffled, so
    leave texts out. An empty table gives no rows.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("subroot", "root", "path")]
    tagged = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tag"),
        F.col(f"`{key}`").alias("key"),
        F.col(f"`{leaf}`").alias("digest"),
        F.struct(*kept).alias("row"),
    )
    node = lambda df, *columns: df.select("tag", "place", "n", F.struct("digest", *columns).alias("node"))
    inner, subroots = _tree(node(with_places(tagged, "tag", "key", "digest"), "row"), fanout)
    tops = subroots.select(F.lit("").alias("tag"), F.col("tag").alias("group"), F.col("root").alias("digest"))
    outer, _ = _tree(node(with_places(tops, "tag", "group"), "group"), fanout)
    outer = outer.select(F.col("node.group").alias("tag"), F.col("root").alias("top"), F.col("path").alias("rest"))
    return inner.join(outer, "tag").select(
        "node.row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "rest").alias("path")
    )
