"""Text quality scores from a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature over its quantile bins and
one per chosen pair of features. Training visits the features in cycles and
adds a shallow tree on one feature at a time, so each tree's leaves can be
added into that feature's table. Scoring adds up table entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.arrow_text import segment_sums, slices
from reviewlens.llm.hashing import span_hashes, words

# Labelled documents that training uses at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000

FEATURES = ["log_bytes", "upper_share", "digit_share", "mark_share", "space_share", "line_breaks_per_word",
            "mean_word_bytes", "marks_per_word", "sentence_ends_per_word", "repeated_words", "top_word_share",
            "repeated_lines"]


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text of a slice; an empty text has zeros."""
    size = np.diff(offsets)
    upper = (data >= 65) & (data <= 90)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    digit = (data >= 48) & (data <= 57)
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 0xC2)
    space = (data == 32) | (data >= 9) & (data <= 13)
    mark = (data > 32) & (data < 127) & ~digit & ~letter
    starts, ends, first = words(data, offsets)
    count = np.diff(first)
    texts = np.repeat(np.arange(len(size)), count)
    lines = np.flatnonzero(np.concatenate(([True], data[:-1] == 10))) if len(data) else np.zeros(0, np.int64)
    lines = np.unique(np.concatenate((lines, offsets[:-1][size > 0])))
    line_ends = np.concatenate((lines[1:], [len(data)])) if len(lines) else lines
    line_texts = np.searchsorted(offsets, lines, side="right") - 1
    repeated, top = _repeats(texts, span_hashes(data, starts, ends), np.ones(len(texts)), len(size))
    repeated_bytes, _ = _repeats(line_texts, span_hashes(data, lines, line_ends), (line_ends - lines).astype(float), len(size))
    n, w = np.maximum(size, 1), np.maximum(count, 1)
    marks = segment_sums(mark, offsets)
    return np.column_stack((
        np.log1p(size), segment_sums(upper, offsets) / np.maximum(segment_sums(letter, offsets), 1),
        segment_sums(digit, offsets) / n, marks / n, segment_sums(space, offsets) / n,
        segment_sums(data == 10, offsets) / w, segment_sums(~space, offsets) / w, marks / w,
        segment_sums(data == 46, offsets) / w, repeated / w, top / w, repeated_bytes / n))


def _repeats(texts: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the weight of items seen before in it and that of its most frequent item."""
    if not len(texts):
        return np.zeros(n), np.zeros(n)
    order = np.lexsort((hashes, texts))
    texts, hashes, weights = texts[order], hashes[order], weights[order]
    new = np.concatenate(([True], (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])))
    first = np.flatnonzero(new)
    runs = np.add.reduceat(weights, first)
    top = np.zeros(n)
    np.maximum.at(top, texts[first], runs)
    return np.bincount(texts, weights * ~new, n), top


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``pairs`` index coarser bins."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        total = np.full(len(x), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], x[:, f], side="right")]
        bins = {f: np.searchsorted(self.coarse[f], x[:, f], side="right") for pair in self.pairs for f in pair}
        for (f, g), table in zip(self.pairs, self.pair_tables):
            total += table[bins[f], bins[g]]
        return _sigmoid(total)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(x: np.ndarray, y: np.ndarray, cycles: int = 150, rate: float = 0.15, bins: int = 32, coarse_bins: int = 8,
        pairs: int = 6, smoothing: float = 5.0) -> AdditiveModel:
    """Train by cyclic boosting; one class or no rows give a constant."""
    mean = (y.sum() + 1) / (len(y) + 2)
    n = x.shape[1]

    def cuts(k: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(x[:, f], np.arange(1, k) / k)) if len(x) else np.zeros(0) for f in range(n)]

    edges, coarse = cuts(bins), cuts(coarse_bins)
    model = AdditiveModel(float(np.log(mean / (1 - mean))), edges, [np.zeros(len(e) + 1) for e in edges], coarse, [], [])
    if len(y) == 0 or y.min() == y.max():
        return model
    fine = [np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(edges)]
    total = np.full(len(y), model.intercept)
    for _ in range(cycles):
        for f, table in enumerate(model.tables):
            p = _sigmoid(total)
            gradient = np.bincount(fine[f], y - p, len(table))
            weight = np.bincount(fine[f], p * (1 - p), len(table))
            step = rate * _tree(gradient, weight, smoothing)
            table += step
            total += step[fine[f]]

    # Keep the pairs on which one quadrant tree would still gain most.
    wide = [np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(coarse)]

    def quadrants(f: int, g: int) -> tuple[float, np.ndarray]:
        shape = len(coarse[f]) + 1, len(coarse[g]) + 1
        cell, p = wide[f] * shape[1] + wide[g], _sigmoid(total)
        size = shape[0] * shape[1]
        return _quadrant_tree(np.bincount(cell, y - p, size).reshape(shape),
                              np.bincount(cell, p * (1 - p), size).reshape(shape), smoothing)

    gains = sorted(((quadrants(f, g)[0], f, g) for f in range(n) for g in range(f)), reverse=True)[:pairs]
    model.pairs = [(f, g) for gain, f, g in gains if gain > 0]
    model.pair_tables = [np.zeros((len(coarse[f]) + 1, len(coarse[g]) + 1)) for f, g in model.pairs]
    for _ in range(cycles // 3):
        for (f, g), table in zip(model.pairs, model.pair_tables):
            step = rate * quadrants(f, g)[1]
            table += step
            total += step[wide[f], wide[g]]
    return model


def _tree(gradient: np.ndarray, weight: np.ndarray, smoothing: float) -> np.ndarray:
    """Leaf values per bin of a tree with two levels of splits."""
    out = np.zeros(len(gradient))
    parts = [(0, len(gradient))]
    for _ in range(2):
        parts = [piece for lo, hi in parts for piece in _split(gradient, weight, lo, hi, smoothing)]
    for lo, hi in parts:
        out[lo:hi] = gradient[lo:hi].sum() / (weight[lo:hi].sum() + smoothing)
    return out


def _split(gradient: np.ndarray, weight: np.ndarray, lo: int, hi: int, smoothing: float) -> list[tuple[int, int]]:
    if hi - lo < 2:
        return [(lo, hi)]
    g, w = np.cumsum(gradient[lo:hi]), np.cumsum(weight[lo:hi])
    gain = g[:-1] ** 2 / (w[:-1] + smoothing) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + smoothing)
    at = lo + 1 + int(np.argmax(gain))
    return [(lo, at), (at, hi)]


def _quadrant_tree(gradient: np.ndarray, weight: np.ndarray, smoothing: float) -> tuple[float, np.ndarray]:
    """Gain and cell values of the best cut of a pair of features into four."""
    out = np.zeros(gradient.shape)
    if min(gradient.shape) < 2:
        return 0.0, out
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def corners(c: np.ndarray) -> list[np.ndarray]:
        low, top, left = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        return [low, top - low, left - low, c[-1, -1] - top - left + low]

    leaves = [(a, b + smoothing) for a, b in zip(corners(g), corners(w))]
    gain = sum(a ** 2 / b for a, b in leaves) - g[-1, -1] ** 2 / (w[-1, -1] + smoothing)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    value = [float((a / b)[i, j]) for a, b in leaves]
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = value
    return float(gain[i, j]), out


def train_quality_model(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                        training_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model to at most ``training_rows`` labelled documents.

    The driver receives their features only. Null labels and labels without a
    document are ignored; without usable labels every score is 0.5.
    """
    chosen = (labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
              .filter("_label in (0, 1) and _key is not null").orderBy(F.xxhash64("_key"), "_key").limit(training_rows))
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches, "_text"):
            x = text_features(data, offsets)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(x.tolist(), pa.list_(pa.float64()))], names=["_label", "_x"])

    found = rows.select("_label", "_text").mapInArrow(features, "_label int, _x array<double>").toPandas()
    x = np.array(found["_x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, found["_label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, key: str, text: str) -> DataFrame:
    """``key`` and ``score`` (the chance of label 1) for every document, from
    its whole text; null texts score as empty ones."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches, "_text"):
            p = model.probability(text_features(data, offsets))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(p)], names=[key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).alias("_text")).mapInArrow(score, f"`{key}` {kind}, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, text: str, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score ``least`` or more."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches, text):
            yield part.filter(pa.array(model.probability(text_features(data, offsets)) >= least))

    return docs.mapInArrow(keep, docs.schema)


def held_out(key: str) -> Column:
    """The third of documents that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1
