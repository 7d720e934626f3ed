"""Score documents by quality with gradient-boosted trees over statistics of their text.

The statistics of whole texts are computed on the executors. The trees are fitted on a bounded
sample of labelled rows, from histograms of binned statistics. A fitted model is three flat
arrays, so a batch of documents walks down all trees with a few numpy operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bargrade.llm.arrow import by_slices, text_udf
from bargrade.llm.sampling import about

CLASSES = {"upper": bytes(range(65, 91)), "lower": bytes(range(97, 123)), "digit": b"0123456789", "space": b" \t",
           "line": b"\n\r", "stop": b".,;:!?", "other": bytes(range(128, 256))}
OF_CLASS = np.array([[b in members for members in CLASSES.values()] for b in range(256)], float)
N_STATISTICS = len(CLASSES) + 10


def statistics(text: str | None) -> np.ndarray:
    """Sizes, shares of character classes, word lengths and repetition. Null counts as empty."""
    data = (text or "").encode()
    words, lines = data.split(), data.splitlines()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = counts @ OF_CLASS / max(1, len(data))
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    marks = 1 - shares.sum()
    return np.array([
        *shares, marks, counts[33:127].max() / max(1, len(data)), np.log1p(len(data)), np.log1p(len(words)),
        lengths.mean(), lengths.std(), lengths.max(), len(set(words)) / max(1, len(words)),
        len(set(lines)) / max(1, len(lines)), len(words) / max(1, len(lines))])


@dataclass
class Trees:
    """Complete binary trees of one depth. Row ``t`` holds tree ``t``; node ``i`` has children ``2i + 1``
    and ``2i + 2``. ``leaves`` are the additions to the log odds, which begin at ``base``."""

    base: float
    features: np.ndarray
    borders: np.ndarray
    leaves: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        trees = np.arange(len(self.features))
        node = np.zeros((len(x), len(trees)), np.int64)
        rows = np.arange(len(x))[:, None]
        inner = self.features.shape[1]
        while inner and len(trees) and node.size and node[0, 0] < inner:
            right = x[rows, self.features[trees, node]] > self.borders[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.base - self.leaves[trees, node - inner].sum(axis=1)))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
         ridge: float = 1.0) -> Trees:
    """Fit by second-order boosting of the logistic loss. With one label only, there are no splits to find
    and every score is the smoothed share of label 1."""
    positive = (y.sum() + 0.5) / (len(y) + 1)
    inner, n_features = 2 ** depth - 1, x.shape[1]
    model = Trees(float(np.log(positive / (1 - positive))), np.zeros((0, inner), np.int64), np.zeros((0, inner)),
                  np.zeros((0, inner + 1)))
    if len(np.unique(y)) < 2:
        return model
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(n_features)], axis=1)
    cells = binned + np.arange(n_features) * bins
    total = np.full(len(y), model.base)
    found = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        features, borders = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * n_features * bins + cells).ravel()
            shape = (width, n_features, bins)
            s, c = (np.bincount(at, np.repeat(w, n_features), np.prod(shape)).reshape(shape).cumsum(axis=2)
                    for w in (slope, curve))
            all_s, all_c = s[:, :, -1:], c[:, :, -1:]
            gain = s ** 2 / (c + ridge) + (all_s - s) ** 2 / (all_c - c + ridge) - all_s ** 2 / (all_c + ridge)
            gain[:, :, -1] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            splits = gain.reshape(width, -1).max(axis=1) > 1e-9
            features[first:first + width] = best // bins
            cut = np.where(splits, best % bins, bins)
            borders[first:first + width] = np.where(
                splits, edges[np.minimum(cut, bins - 2), best // bins], np.inf)
            mine = node - first
            node = 2 * node + 1 + (binned[np.arange(len(y)), features[node]] > cut[mine])
        leaf = node - inner
        values = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        total = total + values[leaf]
        found.append((features, borders, values))
    return Trees(model.base, *(np.stack(part) for part in zip(*found)))


def text_statistics(text: Column) -> Column:
    """``array<double>``: the statistics of each whole text."""

    def rows(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.float64())
        return by_slices(texts, lambda part: pa.array([statistics(t) for t in part.to_pylist()], kind), kind)

    return text_udf(rows, "array<double>")(text)


def fit(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Trees:
    """Learn ``quality`` (0 or 1) from the texts of about ``most_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``. Repeated labels count once, and documents with both labels teach
    nothing. The sample is small enough to broadcast, so no text is shuffled.
    """
    agreed = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most"))
    sample = about(agreed, F.col("doc_id"), most_rows)
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "quality")), "doc_id")
            .select("doc_id", text_statistics(F.col("text")).alias("x"), F.col("quality").cast("double")).toArrow())
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, N_STATISTICS)
    return grow(x[order], rows["quality"].to_numpy()[order])


def quality_score(text: Column, model: Trees) -> Column:
    """``double`` from 0 to 1: how likely label 1 is for each whole text. Null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        def work(part: pa.Array) -> pa.Array:
            return pa.array(model.score(np.array([statistics(t) for t in part.to_pylist()])))
        return by_slices(texts, work, pa.float64())

    return text_udf(score, "double")(text)
