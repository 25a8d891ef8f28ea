"""Runs: stretches of text that repeat one passage back to back.

A run repeats its first ``period`` words at least once more. The passages that
runs are made of are Lyndon words, so the longest Lyndon word at each place,
under the order of words and under its reverse, leads to all runs: extend each
as far as the text goes on alike.

The Lyndon words come from the first phase of a grouping suffix sorter, which
groups suffixes by them and never needs the sorted suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in a run, at least.
LEAST = 12
#: Words that are searched at once; a longer text is searched alone.
SEARCHED = 100_000
STEP = np.uint64(0x9E3779B97F4A7C15)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(word: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place.

    Suffixes start out grouped by their first word. From the highest group to the
    lowest, each occurrence of a group's Lyndon word is appended to the lower
    one that stands before it, and what has grown alike forms a new group right
    above the one that it leaves.
    """
    n = len(word)
    order = np.argsort(word, kind="stable")
    new = np.diff(word[order], prepend=-1) != 0
    members = [part.tolist() for part in np.split(order, np.flatnonzero(new)[1:])]
    group = np.empty(n, np.int64)
    group[order] = np.cumsum(new) - 1
    group = group.tolist()
    length = [1] * len(members)
    lower, upper = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    left, right = list(range(-1, n)), list(range(1, n + 2))  # places whose group is still to come
    at = len(members) - 1
    while at >= 0:
        before, times, last = [], [], -1
        for i in members[at]:
            if group[i] == at:
                p, r = left[i], right[i]
                left[r], right[p] = p, r
                if p < 0:
                    continue
                if p == last:
                    times[-1] += 1
                else:
                    before.append(p)
                    times.append(1)
                    last = p
        grown: dict[tuple[int, int], list[int]] = {}
        for p, k in zip(before, times, strict=True):
            grown.setdefault((k, group[p]), []).append(p)
        for k, old in sorted(grown, reverse=True) if len(grown) > 1 else grown:
            made, above = len(members), upper[old]
            members.append(grown[k, old])
            length.append(length[old] + k * length[at])
            lower.append(old)
            upper.append(above)
            lower[above] = upper[old] = made
            for p in grown[k, old]:
                group[p] = made
        at = lower[at]
    return np.array(length, np.int64)[group]


class Alike:
    """How far a text goes on alike from two places, by numbering its blocks of 1, 2, 4, ... words."""

    def __init__(self, word: np.ndarray):
        self.n, self.blocks, size = len(word), [word.astype(np.int32)], 1
        while 2 * size <= self.n:
            last = self.blocks[-1].astype(np.int64)
            kinds, block = np.unique(last[:-size] * self.n + last[size:], return_inverse=True)
            if len(kinds) == len(block):  # no longer block recurs
                break
            self.blocks.append(block.astype(np.int32))
            size *= 2

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, where ``a < b``."""
        far = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.blocks))):
            fits = np.flatnonzero(b + far + (1 << k) <= self.n)
            same = self.blocks[k][a[fits] + far[fits]] == self.blocks[k][b[fits] + far[fits]]
            far[fits[same]] += 1 << k
        return far

    def back(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words before ``a`` and ``b``, where ``a < b``."""
        far = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.blocks))):
            fits = np.flatnonzero(a - far - (1 << k) >= 0)
            same = self.blocks[k][a[fits] - far[fits] - (1 << k)] == self.blocks[k][b[fits] - far[fits] - (1 << k)]
            far[fits[same]] += 1 << k
        return far


def find_runs(word: np.ndarray) -> np.ndarray:
    """All runs of a text, given as numbers from 0 to its length: rows of start, length and period."""
    n = len(word)
    if not n:
        return np.zeros((0, 3), np.int64)
    root = np.concatenate([lyndon_lengths(word), lyndon_lengths(word.max() - word)])
    place = np.tile(np.arange(n), 2)
    inside = place + root < n
    place, root = place[inside], root[inside]
    alike = Alike(word)
    back, ahead = alike.back(place, place + root), alike.ahead(place, place + root)
    run = back + ahead >= root
    return np.unique(np.stack([place - back, root + back + ahead, root], 1)[run], axis=0)


def recurring(word: np.ndarray, text_no: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a stretch of ``least // 2`` words that recurs in the same text.

    All words of a run of ``least`` words do.
    """
    size = max(1, least // 2)
    found = np.zeros(len(word), bool)
    if len(word) < size:
        return found
    n = len(word) - size + 1
    mark = text_no[:n].astype(np.uint64)
    for i in range(size):
        mark = (mark ^ mark >> np.uint64(29)) * STEP + word[i : i + n].astype(np.uint64)
    order = np.argsort(mark)
    twin = mark[order[1:]] == mark[order[:-1]]
    starts = np.union1d(order[1:][twin], order[:-1][twin])
    for i in range(size):
        found[starts + i] = True
    return found


def runs_of_texts(texts: list[list[bytes]], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``least`` words or more: the number of the text, and rows of start, length and period.

    All texts are searched as one, with a word of its own after each stretch.
    """
    numbers: dict[bytes, int] = {}
    word = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in (*t, None)), np.int64)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    word[ends] = len(numbers) + np.arange(len(texts))
    text_no = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    at = np.flatnonzero(recurring(word, text_no, least))
    if not len(at):
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    gaps = np.flatnonzero(np.diff(at) > 1) + 1
    parted = np.insert(word[at], gaps, word.max() + 1 + np.arange(len(gaps)))
    origin = np.insert(at, gaps, -1)
    found = find_runs(np.unique(parted, return_inverse=True)[1])
    found = found[found[:, 1] >= least]
    start = origin[found[:, 0]]
    number = text_no[start]
    found[:, 0] = start - np.concatenate([[0], ends + 1])[number]
    order = np.lexsort((found[:, 2], found[:, 0], number))
    return number[order], found[order]


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that a run repeats."""
    if len(runs):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, np.cumsum(edge) == 0)
    return b" ".join(words)


def collapse_repetitions(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """Return ``id, runs, text`` for each input row.

    ``runs`` lists each run of ``least`` words or more as (start, length, period),
    counted in words from 0, by start and then period. ``text`` is the row's words
    joined by single spaces, with each run cut to its first period. Null, empty
    and blank texts have no runs and an empty text. Repeated rows are searched each
    for itself; an empty table gives no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            first, texts, n = 0, [], 0
            for t in b.column(1):
                texts.append((t.as_py() or b"").split())
                n += len(texts[-1])
                if n >= SEARCHED or first + len(texts) == len(b):
                    yield answer(b.column(0).slice(first, len(texts)), texts)
                    first, texts, n = first + len(texts), [], 0

    def answer(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        number, runs = runs_of_texts(texts, least)
        edges = np.searchsorted(number, np.arange(len(texts) + 1))
        listed = pa.ListArray.from_arrays(
            pa.array(edges, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], fields=list(RUN))
        )
        short = [without_repeats(t, runs[a:z]) for t, a, z in zip(texts, edges[:-1], edges[1:], strict=True)]
        return pa.RecordBatch.from_arrays([ids, listed, pa.array(short, pa.binary())], ["id", "runs", "text"])

    kind = docs.select(F.col(f"`{doc_id}`")).schema[0].dataType.simpleString()
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("binary").alias("text"))
    found = rows.mapInArrow(search, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, text binary")
    return found.withColumn("text", F.col("text").cast("string"))
