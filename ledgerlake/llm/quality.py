"""Document quality: histogram gradient-boosted trees over statistics of the text.

The trees are complete binary trees stored level by level in flat arrays, so a whole batch
of documents walks down one tree with a few numpy steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import labelled_sample

#: Byte classes whose share of a text is a feature.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n",
    b".,;:?", b"!", b"|", b"#$%&*@^~", b"'\"()-", b"<>{}[]=/\\_+`", bytes(range(128, 256)),
)
_CLASS_OF_BYTE = np.zeros((256, len(BYTE_CLASSES)))
for _at, _members in enumerate(BYTE_CLASSES):
    _CLASS_OF_BYTE[list(_members), _at] = 1.0


def text_statistics(text: str | None) -> list[float]:
    """Features of one whole text. A null or empty text has zeros throughout."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    letters = sum(map(len, words))
    distinct = len(set(words))
    return [
        np.log1p(len(text)), np.log1p(len(words)), letters / n,
        distinct / n, len(words) / max(distinct, 1), sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines), len(words) / len(lines), sum(map(str.isalpha, words)) / n,
        *(np.bincount(data, minlength=256) @ _CLASS_OF_BYTE / max(len(data), 1)),
    ]


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth; node i of a tree has the children 2i+1 and 2i+2."""

    feature: np.ndarray  # tree x inner node
    threshold: np.ndarray  # tree x inner node; greater values go right
    leaf: np.ndarray  # tree x leaf, log-odds
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        odds, each, inner = np.full(len(rows), self.base), np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            odds += leaf[node - inner]
        return 1.0 / (1.0 + np.exp(-odds))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, penalty: float = 1.0, least: float = 1.0) -> BoostedTrees:
    """Boost trees on the logistic loss, choosing splits from per-bin gradient sums.

    `penalty` shrinks leaves; a split needs a hessian of `least` on both sides. Without
    rows, or with one label only, the model returns the (smoothed) share of label 1.
    """
    inner = 2 ** depth - 1
    share = (labels.sum() + 0.5) / (len(labels) + 1.0)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        trees = 0
    else:
        edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T  # feature x edge
        binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    width = rows.shape[1]
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    odds = np.full(len(labels), base)
    for t in range(trees):
        p = 1.0 / (1.0 + np.exp(-odds))
        gradient, hessian = labels - p, p * (1 - p)
        node = np.zeros(len(labels), dtype=np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(v, width), count * width * bins)
                    .reshape(count, width, bins).cumsum(axis=2) for v in (gradient, hessian))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty)
                    - g_all ** 2 / (h_all + penalty))[:, :, :-1]
            gain[(h[:, :, :-1] < least) | ((h_all - h)[:, :, :-1] < least)] = 0.0
            best = gain.reshape(count, -1).argmax(axis=1)
            at, cut = best // (bins - 1), best % (bins - 1)
            splits = gain.reshape(count, -1)[np.arange(count), best] > 1e-9
            feature[t, first:first + count] = at
            threshold[t, first:first + count] = np.where(splits, edges[at, cut], np.inf)
            right = rows[np.arange(len(rows)), feature[t, node]] > threshold[t, node]
            node = 2 * node + 1 + right
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (gradient, hessian))
        leaf[t] = rate * g / (h + penalty)
        odds += leaf[t, node - inner]
    return BoostedTrees(feature, threshold, leaf, base)


def train_quality(documents: DataFrame, labels: DataFrame, limit: int = 20_000,
                  folds: int = 5, held_out: int = 0) -> BoostedTrees:
    """Fit the trees on at most `limit` labelled documents outside the held-out fold.

    Only the features of the sample, never its texts, come to the driver.
    """
    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(x) for x in texts])

    sample = labelled_sample(documents, labels, "quality", limit, folds, held_out)
    got = sample.select("doc_id", "label", statistics("text").alias("x")).toPandas().sort_values("doc_id")
    width = len(text_statistics(""))
    return fit_trees(np.array(got["x"].tolist()).reshape(len(got), width), got["label"].to_numpy(dtype=float))


def quality_score(model: BoostedTrees, text: Column | str = "text") -> Column:
    """Probability (0 to 1) that a text is of good quality; null and empty texts get one too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([text_statistics(x) for x in texts]).reshape(len(texts), -1)
            yield pd.Series(model.predict(rows) if len(rows) else np.zeros(0))

    return score(text)
