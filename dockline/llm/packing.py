"""Packing documents into training sequences, best fit decreasing.

Documents longer than a sequence are first cut into full ones. What is left of
each goes, longest first, into the open sequence that it fills best. A segment
tree over remaining room finds that sequence.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.common import read_documents, stored

LENGTH = 1024
END = 0
#: Pieces that are packed together.
PACKED = 100_000
#: How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANKS = re.compile(r"\s*")


class Encoder:
    """Text to token ids by a byte-level BPE file."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        model = file["model"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
        rest = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        ids = [model["vocab"][m] for m in merged]
        if ids != sorted(ids):
            raise ValueError("the ids of the vocabulary aren't in the order of its merges")
        ranks = {bytes(byte[c] for c in t): model["vocab"][t] for t in [*byte, *merged]}
        self.tokens = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.added = {t["content"]: t for t in file["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        whole = lambda t: rf"(?<!\w){re.escape(t)}(?!\w)" if self.added[t]["single_word"] else re.escape(t)
        self.find_added = re.compile("|".join(map(whole, longest_first)) or "(?!)").finditer

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; the file's added tokens are one id each, and what stands between them is encoded for itself."""
        ids, at = [], 0
        for m in self.find_added(text):
            token, before = self.added[m[0]], text[at : m.start()]
            ids += [self.encode_plain(before.rstrip() if token["lstrip"] else before), np.array([token["id"]], "<u4")]
            at = BLANKS.match(text, m.end()).end() if token["rstrip"] else m.end()
        return np.concatenate([*ids, self.encode_plain(text[at:])]) if ids else self.encode_plain(text)

    def encode_plain(self, text: str) -> np.ndarray:
        """Ids of a text without added tokens."""
        return self.tokens.encode_to_numpy(text, disallowed_special=())


class Rooms:
    """Open sequences by remaining room, in a segment tree of their numbers."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, n: int) -> None:
        at = room + self.size
        while at:
            self.count[at] += n
            at >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least ``least``, and that room; None if there is none."""
        at = least + self.size
        while not self.count[at]:
            while at & 1:  # a right child: nothing further right below its parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.size
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, used = Rooms(length), 0
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        found = rooms.take(n)
        at, room = found or (used, length)
        used += not found
        sequence[i], offset[i] = at, length - room
        if room > n:
            rooms.put(room - n, at)
    return sequence, offset


def pack(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Where each piece of each document goes.

    Returns ``id, start, length, ids_crc32, doc_tokens, sequence_id, offset``, one
    row for each piece. ``vocabulary`` is the content of a tokenizer file; each
    document ends with id 0. Null and empty texts are that id alone. The file's
    added tokens count as such where a text has them. Repeated rows are packed
    each for itself. An empty table gives no rows.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(vocabulary).encode
        for b in batches:
            row, out = [], []
            for r, t in enumerate(b.column(1)):  # one text at a time: a batch of them can be large
                ids = np.append(encode(t.as_py() or ""), np.uint32(END)).astype("<u4")
                starts = range(0, len(ids), length)
                row += [r] * len(starts)
                out += [(s, min(length, len(ids) - s), zlib.crc32(ids[s : s + length].tobytes()), len(ids)) for s in starts]
            columns = np.array(out, np.int64).reshape(-1, 4).T
            names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(row, pa.int64())), *map(pa.array, columns)], names)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if pieces := list(batches):
            every = pd.concat(pieces, ignore_index=True)
            sequence, offset = best_fit(every["length"].to_numpy(), length)
            yield every.assign(sequence_id=(TaskContext.get().partitionId() << 33) + 2 * sequence, offset=offset)

    shape = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    pieces = stored(rows.mapInArrow(cut, shape), "pieces")
    full = pieces.where(F.col("length") == length)
    rest = pieces.where(F.col("length") < length)
    packed = rest.repartition(1 + rest.count() // PACKED).mapInPandas(fill, f"{shape}, sequence_id long, offset long")
    alone = full.withColumns({"sequence_id": 2 * F.monotonically_increasing_id() + 1, "offset": F.lit(0).cast("long")})
    return packed.unionAll(alone)


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file, read once by the driver; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which training sequence, and where in it, does each piece of each document lie?"""
    return pack(read_documents(spark, data_dir), read_vocabulary()).withColumnRenamed("id", "doc_id")
