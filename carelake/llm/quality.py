"""A quality classifier: boosted trees over histograms of document statistics."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CLASSES = np.zeros((256, 6))
for _i, _members in enumerate((string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n", ".,")):
    _CLASSES[list(_members.encode()), _i] = 1
_MARKS = np.array([i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,"])


def statistics(text: str | None) -> np.ndarray:
    """Sixteen numbers about a whole text; null counts as empty."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    size, words, lines = max(len(data), 1), data.split(), data.split(b"\n")
    lower, upper, digits, spaces, breaks, stops = counts @ _CLASSES / size
    marks = counts[_MARKS] / size
    shares = counts[counts > 0] / size
    distinct = set(words)
    return np.array(
        [
            np.log1p(len(data)),
            np.log1p(len(words)),
            lower,
            upper,
            upper / max(lower + upper, 1e-9),
            digits,
            spaces,
            breaks,
            stops,
            marks.sum(),
            marks.max(),
            counts[128:].sum() / size,
            len(data) / max(len(words), 1),
            len(distinct) / max(len(words), 1),
            len(set(lines)) / len(lines),
            -(shares * np.log2(shares)).sum(),
        ]
    )


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of one depth as flat arrays: node ``n`` has the children ``2n + 1`` and ``2n + 2``."""

    prior: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row; all rows go down a tree together."""
        total, rows, inner = np.full(len(x), self.prior), np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2, least: float = 2.0
) -> BoostedTrees:
    """Gradient boosting for logistic loss; splits are searched in histograms of at most ``bins`` bins.

    Without rows, or with a single label, the model predicts close to the share of label 1.
    """
    share = np.clip((y.sum() + 0.5) / (len(y) + 1), 1e-3, 1 - 1e-3)
    inner, width = 2**depth - 1, x.shape[1]
    feature, threshold = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    prior = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return BoostedTrees(prior, feature[:0], threshold[:0], leaf[:0])
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, j], x[:, j]) for j in range(width)], axis=1)
    columns, total = np.arange(width) * bins, np.full(len(y), prior)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width * bins + columns + binned).ravel()
            shape = (count, width, bins)
            g, h = (
                np.bincount(cell, np.repeat(v, width), minlength=count * width * bins).reshape(shape).cumsum(axis=2)
                for v in (gradient, weight)
            )
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (whole_g - g) ** 2 / (whole_h - h + 1) - whole_g**2 / (whole_h + 1)
            gain[(h < least) | (whole_h - h < least)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            splits = gain.reshape(count, -1)[np.arange(count), best] > 1e-9
            column, cut = best // bins, best % bins
            here = slice(first, first + count)
            feature[t, here] = column
            threshold[t, here] = np.where(splits, edges[np.minimum(cut, bins - 2), column], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        g, h = (np.bincount(node - inner, v, minlength=inner + 1) for v in (gradient, weight))
        leaf[t] = rate * g / (h + 1)
        total += leaf[t, node - inner]
    return BoostedTrees(prior, feature, threshold, leaf)


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees:
    """Learn ``labels.quality`` from the statistics of the labelled documents.

    At most ``max_rows`` labels are used, those whose ids have the smallest hashes. The texts stay
    in the tasks; their statistics reach the driver. Null labels and ids are left out.
    """
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .select(F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_rows)
    )

    @F.pandas_udf("array<double>")
    def measured(text: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in text], dtype=object)

    texts = docs.select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("id", "label", measured("text").alias("x"))
    found = rows.toPandas().sort_values("id", kind="stable")
    x = np.array(found["x"].tolist(), dtype=float).reshape(len(found), len(statistics("")))
    return fit_trees(x, found["label"].to_numpy(dtype=float))


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """How likely each whole text is good, from 0 to 1; null scores like the empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = np.array([statistics(t) for t in batch]).reshape(len(batch), len(statistics("")))
            yield pd.Series(model.predict(x))

    return score(text)
