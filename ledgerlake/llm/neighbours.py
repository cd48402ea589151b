"""Approximate nearest neighbours by largest inner product.

A forest of random-projection trees is fitted on a bounded sample and files every vector in
one leaf of each tree. A query walks all trees through one priority queue, nearest split
first, until it has its share of leaves. Spark brings queries and vectors of a leaf together;
candidates are scored there exactly, and each query keeps its best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

#: Queries that one leaf compares with its vectors at a time.
QUERY_BLOCK = 5_000
#: Scores closer than this count as possible ties until they are computed exactly.
CLOSE = 1e-9


@dataclass(frozen=True)
class Forest:
    """Complete trees: node i sends a vector right, to 2i+2, if its projection is greater."""

    direction: np.ndarray  # tree x inner node x dimension
    split: np.ndarray  # tree x inner node

    @property
    def inner(self) -> int:
        return self.split.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf (from 0) of each vector in each tree."""
        found = np.zeros((len(vectors), len(self.split)), dtype=np.int64)
        each = np.arange(len(vectors))
        for tree, (direction, split) in enumerate(zip(self.direction, self.split)):
            right = vectors @ direction.T > split
            node = found[:, tree]
            for _ in range(int(math.log2(self.inner + 1))):
                node[:] = 2 * node + 1 + right[each, node]
        return found - self.inner

    def search(self, vector: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """(tree, leaf) of the given number of leaves, over all trees the nearest first.

        A leaf is as far as the farthest split that was crossed on the way to it.
        """
        margins = self.direction @ vector - self.split if self.inner else None
        queue, found = [(0.0, tree, 0) for tree in range(len(self.split))], []
        while queue and len(found) < leaves:
            far, tree, node = heappop(queue)
            while node < self.inner:
                margin = margins[tree, node]
                right = int(margin > 0)
                heappush(queue, (max(far, abs(float(margin))), tree, 2 * node + 2 - right))
                node = 2 * node + 1 + right
            found.append((tree, node - self.inner))
        return found


def fit_forest(sample: np.ndarray, trees: int, depth: int, tries: int = 8) -> Forest:
    """Split each node at the median of the widest of `tries` projections.

    A projection runs along the difference of two random members of the node.
    """
    random, inner = np.random.default_rng(0), 2 ** depth - 1
    direction = np.zeros((trees, inner, sample.shape[1]))
    split = np.zeros((trees, inner))
    for tree in range(trees):
        at = np.zeros(len(sample), dtype=np.int64)
        for node in range(inner):
            members = np.flatnonzero(at == node)
            if len(members) < 2:
                continue
            vectors = sample[members]
            pairs = random.integers(0, len(members), (2, tries))
            lines = vectors[pairs[0]] - vectors[pairs[1]]
            lines /= np.linalg.norm(lines, axis=1, keepdims=True) + 1e-12
            projected = vectors @ lines.T
            widest = int(projected.std(axis=0).argmax())
            direction[tree, node], split[tree, node] = lines[widest], np.median(projected[:, widest])
            at[members] = 2 * node + 1 + (projected[:, widest] > split[tree, node])
    return Forest(direction, split)


def usable(vector: str) -> Column:
    """True for vectors without null or non-finite components that are not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64).reshape(len(vectors), -1 if len(vectors) else 0)


def _best_of_leaf(block: list[tuple[int, np.ndarray]], ids: np.ndarray, vectors: np.ndarray, keep: int) -> Iterator[pd.DataFrame]:
    queries = np.stack([vector for _, vector in block])
    scores = queries @ vectors.T
    if len(ids) > keep:
        least = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep]
    else:
        least = scores.min(axis=1)
    of, at = np.nonzero(scores >= (least - CLOSE)[:, None])
    # Summed row by row, equal vectors have equal scores wherever they stand.
    exact = (queries[of] * vectors[at]).sum(axis=1)
    names = np.array([name for name, _ in block])
    yield pd.DataFrame({"query": names[of], "vec_id": ids[at], "score": exact})


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 16, depth: int = 6,
            share: float = 0.08, sample: int = 20_000, leaf: int = 50) -> DataFrame:
    """The `k` nearest found for each query: query_id, rank, vec_id, score.

    `vectors` has vec_id and embedding, all of one length; rows that are not `usable` or
    have no id take no part. Nearness is the inner product in double precision, ties go to
    the smaller vec_id, and a query does not find its own id. A query sees `share` of all
    leaves of the forest. Trees have up to `depth` levels, as many as leave `leaf` vectors in
    a leaf, and are fitted on about `sample` vectors. Equal
    vectors are compared once: of each kind, as many ids as could be among the nearest stay
    in the index, and equal queries share one search.
    """
    rows = vectors.filter(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding", is_query.alias("is_query"))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    index = stored(rows.select("vec_id", "embedding").distinct()
                   .withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).drop("copy"))
    asked = stored(rows.filter("is_query").select("vec_id", "embedding").distinct())
    kinds = asked.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    count = index.count()
    lowest = F.lit(True) if count <= sample else F.xxhash64("vec_id") < int(2.0 ** 64 * sample / count - 2.0 ** 63)
    fitted = index.filter(lowest).orderBy("vec_id").select("embedding").toPandas()
    depth = min(depth, max(0, int(math.log2(max(count, 1) / leaf))))
    forest = fit_forest(_matrix(fitted["embedding"]), trees, depth)
    seen = max(1, math.ceil(share * trees * 2 ** depth))
    blocks = max(1, math.ceil(kinds.count() * seen / (trees * 2 ** depth) / QUERY_BLOCK))

    def file_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaves = forest.leaves(_matrix(batch["embedding"]))
            for tree in range(trees):
                for block in range(blocks):
                    yield pd.DataFrame({"tree": tree, "leaf": leaves[:, tree], "block": block, "query": None,
                                        "vec_id": batch["vec_id"], "embedding": batch["embedding"]})

    def file_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(tree, leaf, int(query) % blocks, query, None, vector)
                     for query, vector in zip(batch["query"], batch["embedding"])
                     for tree, leaf in forest.search(np.asarray(vector, dtype=np.float64), seen)]
            for start in range(0, len(found), 10_000):
                yield pd.DataFrame(found[start:start + 10_000], columns=["tree", "leaf", "block", "query", "vec_id", "embedding"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, block = None, []  # queries of the current leaf, which come before its vectors
        for batch in batches:
            for place, part in batch.groupby(["tree", "leaf", "block"], sort=False):
                if place != at:
                    at, block = place, []
                asks = part["query"].notna()
                block += [(int(q), np.asarray(v, dtype=np.float64)) for q, v in zip(part["query"][asks], part["embedding"][asks])]
                members = part[~asks]
                if block and len(members):
                    yield from _best_of_leaf(block, members["vec_id"].to_numpy(dtype=np.int64), _matrix(members["embedding"]), k + 1)

    filed = "tree int, leaf int, block int, query long, vec_id long, embedding array<double>"
    together = index.mapInPandas(file_vectors, filed).unionByName(kinds.mapInPandas(file_queries, filed))
    place = ["tree", "leaf", "block"]
    scored = (together.repartition(*place).sortWithinPartitions(*place, F.col("query").isNull())
              .mapInPandas(compare, "query long, vec_id long, score double"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = scored.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k + 1)
    members = asked.join(kinds, "embedding").select("query", F.col("vec_id").alias("query_id"))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (members.join(best, "query").filter(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
