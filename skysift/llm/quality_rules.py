"""Keep or reject documents by rules on their statistics.

Fixed rules reject texts that are too short or repeat themselves. The rest is
judged by gradient-boosted trees over the same statistics, trained on labelled
documents. Some statistics can only speak against a document (a share of
symbols, of repeated lines): the trees are held to that by monotonic
constraints. The trained trees are flat arrays, so a batch of documents is
scored by a few array steps for each tree level.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.llm.rows import map_texts

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\v\f\r"
UPPER = bytes(range(65, 91))
CONTINUATION = bytes(range(0x80, 0xC0))
#: Labelled documents that the trees learn from, at most.
SAMPLE = 20_000
#: What the trees see, and how a higher value may move the verdict: -1 means
#: that it can only make a document worse, 0 either way.
FEATURES = {
    "log_words": 0,
    "mean_word_chars": 0,
    "symbols_per_word": -1,
    "repeated_words": -1,
    "repeated_lines": -1,
    "capitals": -1,
    "exclamations_per_word": -1,
    "same_word_again": -1,
    "distinct_words": 0,
}


def repeated_window_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words inside windows of `size` words that occur twice or more."""
    text = b" ".join(words)
    ends = [*accumulate(len(w) + 1 for w in words)]
    starts = [0, *ends]
    windows = [text[a : b - 1] for a, b in zip(starts, ends[size - 1 :])]
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    n = reach = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            n += i + size - max(i, reach)
            reach = i + size
    return n


def statistics(text: str) -> tuple[list[int], list[float]]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words; the features."""
    data = text.encode()
    words = data.split()
    n = len(words)
    word_chars = len(data.translate(None, SPACE + CONTINUATION))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeated = repeated_window_words(words)
    capitals = len(data) - len(data.translate(None, UPPER))
    m = max(n, 1)
    again = sum(map(bytes.__eq__, words, words[1:]))
    features = [
        np.log1p(n),
        word_chars / m,
        symbols / m,
        repeated / m,
        dup_lines / max(len(lines), 1),
        capitals / max(word_chars, 1),
        data.count(b"!") / m,
        again / m,
        len(set(words)) / m,
    ]
    return [n, word_chars, symbols, dup_lines, repeated], features


@dataclass
class Trees:
    """Complete binary trees: inner nodes by level in one array, then leaves."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray
    leaf: np.ndarray  # (trees, leaves)
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds that each row is good."""
        rows = np.arange(len(x))[:, None]
        tree = np.arange(len(self.leaf))[None, :]
        node = np.zeros((len(x), len(self.leaf)), np.int64)
        inner = self.feature.shape[1]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[rows, self.feature[tree, node]] > self.threshold[tree, node])
        return self.start + self.leaf[tree, node - inner].sum(axis=1)


def fit(x: np.ndarray, y: np.ndarray, signs, trees: int = 60, depth: int = 3, rate: float = 0.2, least: float = 2.0) -> Trees:
    """Boosted trees for log-odds of y, by second-order gain on binned values.

    `signs` gives a monotonic constraint for each column. A split must order
    its two values that way, and their middle bounds all values further down.
    """
    share = np.clip(y.mean() if len(y) else 1.0, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(y) == 0 or y.min() == y.max():
        return Trees(feature, threshold, leaf, start)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1])) for c in x.T]
    bins = [np.searchsorted(e, c) for e, c in zip(edges, x.T)]
    margin = np.full(len(y), start)

    def value(g, h):
        return -g / (h + 1.0)

    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = p - y, p * (1 - p)
        members = {0: (np.arange(len(y)), -np.inf, np.inf)}
        for node in range(inner):
            rows, low, high = members.pop(node)
            best = (1e-6, 0, np.inf, low, high, None)
            gs, hs = g[rows].sum(), h[rows].sum()
            for f, sign in enumerate(signs):
                b = bins[f][rows]
                gl = np.cumsum(np.bincount(b, g[rows], len(edges[f]) + 1))[:-1]
                hl = np.cumsum(np.bincount(b, h[rows], len(edges[f]) + 1))[:-1]
                left, right = (np.clip(value(*s), low, high) for s in ((gl, hl), (gs - gl, hs - hl)))
                gain = gl**2 / (hl + 1) + (gs - gl) ** 2 / (hs - hl + 1) - gs**2 / (hs + 1)
                gain[(hl < least) | (hs - hl < least) | (sign * (right - left) < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    i = int(gain.argmax())
                    best = (gain[i], f, edges[f][i], left[i], right[i], sign)
            _, f, cut, left, right, sign = best
            feature[t, node], threshold[t, node] = f, cut
            middle = (left + right) / 2
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            down = bounds.get(sign, ((low, high), (low, high)))
            goes = x[rows, f] > cut
            for side, at in enumerate((~goes, goes)):
                members[2 * node + 1 + side] = (rows[at], *down[side])
        for node, (rows, low, high) in members.items():
            v = rate * np.clip(value(g[rows].sum(), h[rows].sum()), low, high) if len(rows) else 0.0
            leaf[t, node - inner] = v
            margin[rows] += v
    return Trees(feature, threshold, leaf, start)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Trees:
    """Trees that tell labelled good documents (quality 1) from bad ones (0).

    Learns from at most SAMPLE labelled documents, those whose ids have the
    smallest hashes; null labels are left out. Of rows that share an id, the one
    with the least statistics counts. Without labels of both kinds the trees
    keep everything.
    """
    some = (
        labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.col("quality").cast("double").alias("_quality"))
        .orderBy(F.xxhash64("_id"), "_id", "_quality")
        .limit(SAMPLE)
    )
    rows = docs.select(f"`{id_col}`", f"`{text_col}`").join(F.broadcast(some), F.col(f"`{id_col}`") == F.col("_id"))
    measured = map_texts(
        rows, text_col, "x array<double>", lambda ts: ((statistics(t or "")[1],) for t in ts), ["_id", "_quality"]
    )
    # One row a label, so at most SAMPLE.
    measured = measured.groupBy("_id", "_quality").agg(F.min("x").alias("x")).orderBy("_id", "_quality").collect()
    x = np.array([r.x for r in measured], float).reshape(-1, len(FEATURES))
    return fit(x, np.array([r._quality for r in measured], float), list(FEATURES.values()))


def judge(docs: DataFrame, trees: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict of each document.

    Returns id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 10 words, or over a fifth of them in repeated windows),
    kept and score (log-odds of a good document). Null texts have no words and
    fail. Every row is judged whole and on its own.
    """

    def run(texts):
        both = [statistics(t or "") for t in texts]
        scores = trees.score(np.array([f for _, f in both]))
        for (counts, _), score in zip(both, scores):
            failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
            yield *counts, failed, not failed and bool(score >= 0), float(score)

    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean, score double"
    )
    return map_texts(docs, text_col, fields, run, [id_col])
