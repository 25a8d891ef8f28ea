"""Exact dedup with radix tries.

Texts go to owners by length and content hash. An owner inserts the full bytes
into compressed tries and so compares texts in full, whatever the hash says.
The node where a text ends stores the smallest id, how many rows have it, and
the number of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockline.llm.common import read_documents, stored

#: Turns every ASCII white space into a space.
SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)
#: Bytes of text that a task gathers to merge copies before the exchange.
GATHERED = 32 << 20


def one_space(text: bytes | str | None) -> bytes:
    """UTF-8 bytes with each run of ASCII white space turned into one space; none for a null text."""
    raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
    raw = raw.translate(SPACES)
    while b"  " in raw:  # each turn halves the runs
        raw = raw.replace(b"  ", b" ")
    return raw


class Node:
    """A node of a radix trie: the bytes on the edge to it, its children by first byte, and what ends here."""

    __slots__ = ("label", "children", "end")

    def __init__(self, label: bytes = b"", end: list | None = None):
        self.label, self.children, self.end = label, {}, end

    def add(self, key: bytes, end: list) -> None:
        """Insert a whole key, or merge with the equal one: ``end`` is [smallest id, rows with it, copies]."""
        node = self
        while key:
            child = node.children.get(key[0])
            if child is None:
                node.children[key[0]] = Node(key, end)
                return
            if not key.startswith(child.label):
                shared = commonprefix([key, child.label])
                fork = node.children[key[0]] = Node(shared)
                child.label = child.label[len(shared) :]
                fork.children[child.label[0]] = child
                child = fork
            node, key = child, key[len(child.label) :]
        if node.end:
            first, other = sorted((node.end, end), key=lambda e: (e[0] is None, e[0]))
            end = [first[0], first[1] + (other[1] if other[0] == first[0] else 0), first[2] + other[2]]
        node.end = end

    def texts(self) -> Iterator[tuple[bytes, list]]:
        todo = [(b"", self)]
        while todo:
            before, node = todo.pop()
            here = before + node.label
            if node.end:
                yield here, node.end
            todo += [(here, c) for c in node.children.values()]


def _rows(tries: Iterable[tuple[tuple[int, int], Node]], schema: pa.Schema, with_text: bool) -> pa.RecordBatch:
    out = [(n, h, text if with_text else hashlib.sha256(text).digest(), *end) for (n, h), trie in tries for text, end in trie.texts()]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)


def owners(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``digest, keep_id, times, group_size`` for each distinct text.

    ``times`` is the number of rows that have both the text and its smallest id.

    Tasks first merge the copies that they read themselves, so an owner gets a
    text from each of them at most once, however many copies there are. Owners
    read their part sorted by length and hash, with Spark spilling the sort; a
    trie is complete, and is written out and freed, as soon as the next begins.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    id_type = docs.select(F.col(f"`{doc_id}`")).limit(0).toArrow().schema[0].type
    schemas = [
        pa.schema([("n_bytes", pa.int64()), ("hash", pa.int64()), (name, pa.binary()), ("keep_id", id_type), ("times", pa.int64()), ("group_size", pa.int64())])
        for name in ("body", "digest")
    ]

    def merge_read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries, held = {}, 0
        for b in batches:
            for i, t in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                body = one_space(t.as_py())
                at = len(body), xxhash.xxh3_64_intdigest(body) - (1 << 63)
                tries.setdefault(at, Node()).add(body, [i, 1, 1])
                held += len(body)
                if held > GATHERED:
                    yield _rows(tries.items(), schemas[0], True)
                    tries, held = {}, 0
        if tries:
            yield _rows(tries.items(), schemas[0], True)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, trie, done = None, Node(), []
        for b in batches:
            for n, h, body, *end in zip(*[c.to_pylist() if j != 2 else c for j, c in enumerate(b.columns)], strict=True):
                if (n, h) != at:
                    done += [(at, trie)] if at else []
                    at, trie = (n, h), Node()
                trie.add(body.as_py(), end)
            if done:
                yield _rows(done, schemas[1], False)
                done = []
        if at:
            yield _rows([(at, trie)], schemas[1], False)

    columns = lambda name: f"n_bytes long, hash long, {name} binary, keep_id {kind}, times long, group_size long"
    return (
        docs.select(F.col(f"`{doc_id}`"), F.col(f"`{text}`").cast("binary"))
        .mapInArrow(merge_read, columns("body"))
        .repartition("n_bytes", "hash")
        .sortWithinPartitions("n_bytes", "hash")
        .mapInArrow(own, columns("digest"))
        .select("digest", "keep_id", "times", "group_size")
    )


@F.pandas_udf(T.BinaryType())
def text_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of each text as the owners see it."""
    return texts.map(lambda t: hashlib.sha256(one_space(t)).digest())


text_digest = text_digest.asNondeterministic()  # a join on the result would run the function twice otherwise


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``id, digest, keep_id, group_size, kept`` for each input row.

    Of equal texts, the row with the smallest id stays. Rows without an id stay
    only if their whole group has none. Rows repeated with the same id and text
    are all marked alike; ``distinct_documents`` leaves one of them.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), text_digest(F.col(f"`{text}`").cast("binary")).alias("digest"))
    return rows.join(owners(docs, doc_id, text), "digest").withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))


def distinct_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The input's rows without those whose text another row with a smaller id has; columns as they are.

    Of rows repeated with the same id and text, any one stays.
    """
    kept = stored(owners(docs, doc_id, text), "owners")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(f"`{doc_id}`").alias("id"),
        text_digest(F.col(f"`{text}`").cast("binary")).alias("mark"),
    )
    rows = rows.join(kept, (F.col("mark") == F.col("digest")) & F.col("id").eqNullSafe(F.col("keep_id")))
    if not kept.where("times > 1").isEmpty():
        again = rows.where("times > 1").dropDuplicates(["id", "digest"])
        rows = rows.where("times = 1").unionAll(again)
    return rows.select("row.*")


def copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which one stays?"""
    found = find_copies(read_documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
