"""Exact search for the largest inner products, by aggregation of sorted lists.

The components of a block of vectors form lists, the largest first. Lists are read in order,
never at random. What has been read bounds each vector's score from both sides: an entry not
read yet lies between the end of its list and the place reached. Reading stops once nearly
all vectors are bounded below what a query already has; scores of the rest are then summed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import matrix, stored

#: Vectors whose lists are read together, and queries that read them together.
LIST_LENGTH, READERS = 4_096, 256
#: Queries that go to one task together.
QUERY_BLOCK = 8_192
#: Reading stops when this share of scores is still open.
STILL_OPEN = 0.01


@dataclass(frozen=True)
class SortedLists:
    """The components of some vectors and their negatives, each list falling."""

    order: np.ndarray  # place x list: the vector there
    entries: np.ndarray  # place x list: its component

    @classmethod
    def of(cls, vectors: np.ndarray) -> SortedLists:
        both = np.hstack([vectors, -vectors]).astype(float)
        order = np.argsort(-both, axis=0)
        return cls(order, np.take_along_axis(both, order, axis=0))

    def contenders(self, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Vectors and queries, in pairs, whose score may be `least` or more and among the k best.

        A query reads a component's own list where its weight is positive, else the negatives.
        """
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)]).T.astype(float)
        slack = 1e-12 * (weights.sum(axis=0) * np.abs(self.entries).max(initial=0) + 1)  # rounding of sums
        length = len(self.order)
        known = np.tile(self.entries[-1], (length, 1))  # no entry is less than the end of its list
        done, depth = 0, max(length // 8, 1)
        while True:
            np.put_along_axis(known, self.order[done:depth], self.entries[done:depth], axis=0)
            if depth == length:
                lower = upper = known @ weights
            else:
                lower, upper = known @ weights, np.maximum(known, self.entries[depth]) @ weights
            if length > k:
                least = np.maximum(least, np.partition(lower, length - k, axis=0)[length - k])
            still_open = upper >= least - slack
            if depth == length or still_open.mean() <= STILL_OPEN:
                return np.nonzero(still_open)
            done, depth = depth, min(2 * depth, depth + length // 4 + 1, length)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Table:
    """The k best vectors of each query, ties to the smaller id: query, vec_id, score.

    What the queries found in earlier lists is the least they accept from later ones.
    """
    best = [np.zeros((0, 3), dtype=np.int64) for _ in range(0, len(queries), READERS)]  # query, vector, score
    least = np.full(len(queries), -np.inf)
    for at in range(0, len(vectors), LIST_LENGTH):
        lists = SortedLists.of(vectors[at:at + LIST_LENGTH])
        for part in range(len(best)):
            readers = slice(part * READERS, (part + 1) * READERS)
            which, of = lists.contenders(queries[readers], least[readers], k)
            of, which = of + part * READERS, which + at
            scores = (queries[of] * vectors[which]).sum(axis=1)
            found = np.concatenate([best[part], np.stack([of, which, scores], axis=1)])
            found = found[np.lexsort((ids[found[:, 1]], -found[:, 2], found[:, 0]))]
            place = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
            last = found[place == k - 1]
            least[last[:, 0]] = last[:, 2]
            best[part] = found[place < k]
    query, vector, score = np.concatenate(best).T
    return pa.table({"query": query_ids[query], "vec_id": ids[vector], "score": score})


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The `k` largest inner products of each query with other rows: query_id, rank, vec_id, score.

    `vectors` has vec_id and x, whole numbers within +-2^28, as many in each row. Ties go to the
    smaller vec_id, a query does not find its own id, and rows without an id take no part.
    Repeated rows count once. Of equal vectors, only as many ids as could be among the best stay
    in the search, and equal queries share one. Queries and vectors meet in blocks, each pair of
    blocks in one task.
    """
    rows = vectors.filter("vec_id IS NOT NULL").select("vec_id", "x", is_query.alias("is_query"))
    same = Window.partitionBy("x").orderBy("vec_id")
    index = stored(rows.select("vec_id", "x").distinct()
                   .withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).drop("copy"))
    asked = stored(rows.filter("is_query").select("vec_id", "x").distinct())
    kinds = asked.groupBy("x").agg(F.min("vec_id").alias("query"))
    blocks = max(1, math.ceil(kinds.count() / QUERY_BLOCK))
    slices = max(1, math.ceil(math.sqrt(index.count() / 64)))

    def compare(place: tuple, asks: pa.Table, members: pa.Table) -> pa.Table:
        if not len(asks) or not len(members):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query", "vec_id", "score")})
        return best_of_block(asks["query"].to_numpy(), matrix(asks["x"]), members["vec_id"].to_numpy(), matrix(members["x"]), k + 1)

    def meeting(side: DataFrame, block: Column, slice_: Column) -> DataFrame:
        placed = side.withColumn("block", block).withColumn("slice", slice_)
        return placed.repartition(min(blocks * slices, 20_000), "block", "slice").groupBy("block", "slice")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    asks = meeting(kinds, F.pmod(F.xxhash64("query"), F.lit(blocks)), each(slices))
    members = meeting(index, each(blocks), F.pmod(F.xxhash64("vec_id"), F.lit(slices)))
    scored = asks.cogroup(members).applyInArrow(compare, "query long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k + 1).drop("rank")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(kinds, "x").select("query", F.col("vec_id").alias("query_id")).join(best, "query")
            .filter(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
