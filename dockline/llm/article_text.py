"""The main text of web pages, by a recurrent block labeller.

A page is a sequence of text blocks. Each becomes a vector of hashed tags and
names above it and of its hashed words. A bidirectional LSTM in numpy reads the
sequence both ways, so that each block is judged in the context of the page.

There are two labellers: one for pages that name the container of their main
text, and one for all others, where words and order have to tell what is what.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.page_blocks import Block, blocks
from dockline.llm.sample_pages import MAIN_NAMES, sample_page

PATH, WORDS, FIGURES, HIDDEN = 512, 64, 3, 16
#: Slots for words on pages without telling names.
PLAIN_WORDS = 512
TELLING = {"article", "main", *(f".{w}" for name in MAIN_NAMES for w in name.split("-"))}
#: Pages and passes of the training; it takes some seconds.
PAGES, EPOCHS, BATCH = 1600, 5, 32
Weights = dict[str, np.ndarray]


class Slots(dict):
    """Hashed position of a word or path entry."""

    def __init__(self, size: int):
        super().__init__()
        self.slots = size

    def __missing__(self, x: str) -> int:
        if len(self) >= 60_000:
            self.clear()
        at = self[x] = zlib.crc32(x.encode("utf-8", "surrogatepass")) % self.slots
        return at


def vectors(page: list[Block], paths: Slots, words: Slots) -> np.ndarray:
    """One row for each block: tags and names above it, its share of words in each slot, length and links."""
    x = np.zeros((len(page), PATH + words.slots + FIGURES), np.float32)
    for row, b in zip(x, page, strict=True):
        row[[paths[p] for p in b.path]] = 1
        slots = [words[w] for w in b.text.lower().split(" ")]
        row[PATH:-FIGURES] = np.bincount(slots, minlength=words.slots) / (2 * len(slots))
        row[-FIGURES:] = np.log1p(len(slots)) / 4, min(1, b.linked / len(b.text)), 1
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def run_lstm(gates: np.ndarray, recurrent: np.ndarray, real: np.ndarray):
    """Read gates (time, page, 4 * HIDDEN); where ``real`` is 0 the state stays. Returns states and what training needs."""
    t, n, _ = gates.shape
    h = c = np.zeros((n, HIDDEN), np.float32)
    out, kept = np.zeros((t, n, HIDDEN), np.float32), []
    for k in range(t):
        z = gates[k] + h @ recurrent
        i, f, o = np.split(sigmoid(z[:, : 3 * HIDDEN]), 3, 1)
        g = np.tanh(z[:, 3 * HIDDEN :])
        new = f * c + i * g
        kept.append((h, c, i, f, o, g, np.tanh(new)))
        m = real[k][:, None]
        c, h = m * new + (1 - m) * c, m * o * kept[-1][-1] + (1 - m) * h
        out[k] = h
    return out, kept


def lstm_gradient(grad: np.ndarray, kept: list, recurrent: np.ndarray, real: np.ndarray):
    """Gradients of the gates and of the recurrent weights, from those of the states."""
    gates, weights = np.zeros((*grad.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(recurrent)
    dh = dc = np.zeros(grad.shape[1:], np.float32)
    for k in reversed(range(len(grad))):
        h, c, i, f, o, g, t = kept[k]
        m, dh = real[k][:, None], dh + grad[k]
        new = m * (dc + dh * o * (1 - t * t))
        dz = np.concatenate([new * g * i * (1 - i), new * c * f * (1 - f), m * dh * t * o * (1 - o), new * i * (1 - g * g)], 1)
        gates[k], weights = dz, weights + h.T @ dz
        dh, dc = dz @ recurrent.T + (1 - m) * dh, new * f + (1 - m) * dc
    return gates, weights


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as (time, page, values), and which entries are real."""
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    real = np.zeros(x.shape[:2], np.float32)
    for j, p in enumerate(pages):
        x[: len(p), j], real[: len(p), j] = p, 1
    return x, real


def forward(w: Weights, x: np.ndarray, real: np.ndarray):
    ahead, kept_a = run_lstm(x @ w["in_a"], w["rec_a"], real)
    back, kept_b = run_lstm((x @ w["in_b"])[::-1], w["rec_b"], real[::-1])
    states = np.concatenate([ahead, back[::-1]], 2)
    return sigmoid((states @ w["out"])[..., 0] + w["bias"]), states, kept_a, kept_b


def train(seed: int = 1, pages: int = PAGES, epochs: int = EPOCHS, plain: bool = False) -> Weights:
    """Fit the labeller to made-up pages by Adam; the same seed gives the same weights."""
    rng, draw = random.Random(seed), np.random.default_rng(seed)
    paths, words, data = Slots(PATH), Slots(PLAIN_WORDS if plain else WORDS), []
    for _ in range(pages):
        html, texts = sample_page(rng, plain)
        page = blocks(html)
        data.append((vectors(page, paths, words), np.array([[b.text in texts] for b in page], np.float32)))
    size = PATH + words.slots + FIGURES
    new = lambda *shape: (draw.standard_normal(shape) * 0.1).astype(np.float32)
    w = {"in_a": new(size, 4 * HIDDEN), "in_b": new(size, 4 * HIDDEN), "rec_a": new(HIDDEN, 4 * HIDDEN), "rec_b": new(HIDDEN, 4 * HIDDEN), "out": new(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}
    mean, square, step, steps = {k: 0 * v for k, v in w.items()}, {k: 0 * v for k, v in w.items()}, 0, epochs * pages // BATCH
    for _ in range(epochs):
        order = sorted(draw.permutation(len(data)), key=lambda i: len(data[i][0]) // 8)
        for at in draw.permutation(range(0, len(order), BATCH)):
            some = [data[i] for i in order[at : at + BATCH]]
            (x, real), (y, _) = padded([s[0] for s in some]), padded([s[1] for s in some])
            said, states, kept_a, kept_b = forward(w, x, real)
            off = ((said - y[..., 0]) * real / real.sum())[..., None]
            d = off @ w["out"].T
            gate_a, rec_a = lstm_gradient(d[..., :HIDDEN], kept_a, w["rec_a"], real)
            gate_b, rec_b = lstm_gradient(d[::-1, :, HIDDEN:], kept_b, w["rec_b"], real[::-1])
            flat = x.reshape(-1, size).T
            grads = {"in_a": flat @ gate_a.reshape(-1, 4 * HIDDEN), "in_b": flat @ gate_b[::-1].reshape(-1, 4 * HIDDEN), "rec_a": rec_a, "rec_b": rec_b}
            grads |= {"out": states.reshape(-1, 2 * HIDDEN).T @ off.reshape(-1, 1), "bias": off.sum(keepdims=True).reshape(1)}
            step += 1
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                rate = 0.02 * (1 - step / (steps + 1))
                w[k] = w[k] - (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return w


def label(w: Weights, pages: list[np.ndarray]) -> list[np.ndarray]:
    """Which blocks of each page belong to its main text; pages of like length are read together."""
    out = [np.zeros(0, bool)] * len(pages)
    order = [i for i in sorted(range(len(pages)), key=lambda i: len(pages[i])) if len(pages[i])]
    while order:
        n = max(1, min(64, 4096 // len(pages[order[-1]])))
        some, order = order[-n:], order[:-n]
        said = forward(w, *padded([pages[i] for i in some]))[0]
        for j, i in enumerate(some):
            out[i] = said[: len(pages[i]), j] > 0.5
    return out


def main_blocks(found: list[list[Block]], labellers: list[tuple[Weights, Slots]], paths: Slots) -> list[list[Block]]:
    """The blocks of each page's main text; ``labellers`` are those for pages with telling names and without."""
    out = [[] for _ in found]
    plain = [not any(TELLING.intersection(b.path) for b in page) for page in found]
    for kind, (w, words) in enumerate(labellers):
        own = [i for i, p in enumerate(plain) if p == kind]
        for i, main in zip(own, label(w, [vectors(found[i], paths, words) for i in own]), strict=True):
            out[i] = [b for b, m in zip(found[i], main, strict=True) if m]
    return out


def extract_text(pages: DataFrame, weights: Weights | None = None, html: str = "html") -> DataFrame:
    """Add ``text``, the blocks of the article in page order, one on each line (replacing a column of this name).

    Null and empty pages, and pages without an article, have an empty text.
    """
    named, plain = weights or train(), train(plain=True)

    @F.pandas_udf("string")
    def article(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        paths, labellers = Slots(PATH), [(named, Slots(WORDS)), (plain, Slots(PLAIN_WORDS))]
        for htmls in batches:
            out = []
            for at in range(0, len(htmls), 128):
                found = [blocks(x) for x in htmls.iloc[at : at + 128]]
                out += ["\n".join(b.text for b in main) for main in main_blocks(found, labellers, paths)]
            yield pd.Series(out)

    same = [F.col(f"`{c}`") for c in pages.columns if c.lower() != "text"]
    return pages.select(*same, article(F.col(f"`{html}`")).alias("text"))


def articles_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does each web page say, without everything around its article?"""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
