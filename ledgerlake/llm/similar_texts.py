"""Near duplicates by the exact Jaccard similarity of word shingles: a grouped prefix join.

Two sets can be alike only if they share one of their rarest shingles, their prefix. Equal
sets count as one from the start, and sets of equal size and prefix form a group, which is
looked up once. What matters is which texts hang together, so not every pair is compared:

1. In each list of groups with a common prefix shingle, all are compared with the one that has
   the fewest shingles of its own, which is an original rather than an edited copy. So copies
   by the thousand become one component in as many comparisons.
2. Every other pair of candidates that is still in different components is compared too. So
   no link between components is missed.

Prefixes also bound what two groups can share, which rules most pairs out before their texts
are needed. Of a shingle in one prefix only, the other set can still have a copy after its own
prefix, if that ends earlier in the order of shingles. So such shingles count as not shared
only for the set whose prefix ends first.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

#: Cells of the table of shingle frequencies, and rows in which tasks pass it on.
CELLS, ROWS = 1 << 20, 64
#: Bits that tell which texts are needed for comparison.
BITS = 1 << 21
_REMEMBERED = 500_000
_FACTORS = np.random.default_rng(5).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of `width` words.

    Words are in lower case (A-Z) and split at ASCII white space. Fewer words are one
    shingle together; a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))][:len(words)], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    count = len(words) - width + 1
    mixed = sum(hashes[i:i + count] * _FACTORS[i] for i in range(width))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _frequencies(documents: DataFrame, width: int) -> np.ndarray:
    """Order of magnitude of how often the shingles of a cell occur, over all documents.

    It only orders shingles from rare to frequent; any order gives the same result.
    """
    size = CELLS // ROWS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                found = np.concatenate([shingles(text, width) for text in batch["text"].iloc[start:start + 1_000]])
                cells += np.bincount((found % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        yield pd.DataFrame({"part": np.arange(ROWS), "cells": [x.astype(np.uint32).tobytes() for x in cells.reshape(ROWS, size)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch["part"], batch["cells"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(cells, dtype=np.uint32).astype(np.int64)
        yield pd.DataFrame({"part": list(sums), "cells": [np.log2(x + 1).astype(np.uint8).tobytes() for x in sums.values()]})

    kind = "part int, cells binary"
    got = documents.select("text").mapInPandas(count, kind).repartition("part").mapInPandas(add, kind).collect()
    levels = np.zeros((ROWS, size), dtype=np.uint8)
    for row in got:
        levels[row["part"]] = np.frombuffer(row["cells"], dtype=np.uint8)
    return levels.ravel()


def _prefixes(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, size, digest of the set, its group and, once for each group in a task, the prefix.

    `reach` is the place of the prefix's last shingle in the order of all shingles.
    """
    levels = _frequencies(documents, width)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text, width)
                n, prefix, group, reach = len(found), None, None, None
                if n:
                    order = np.argsort(levels[(found % np.uint64(CELLS)).astype(np.int64)], kind="stable")
                    first = found[order[:n - -(-n * percent // 100) + 1]]
                    group = xxhash.xxh3_64_intdigest(first.tobytes(), seed=n) - (1 << 63)
                    if group not in seen:
                        prefix = first.view(np.int64)
                        reach = bytes([levels[int(first[-1]) % CELLS]]) + int(first[-1]).to_bytes(8, "big")
                        seen.add(group)
                rows.append((doc_id, n, xxhash.xxh3_128_digest(found.tobytes()), group, prefix, reach))
                if len(seen) > _REMEMBERED:
                    seen.clear()
            yield pd.DataFrame(rows, columns=["doc_id", "size", "digest", "group", "prefix", "reach"]).astype({"group": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, size long, digest binary, group long, prefix array<long>, reach binary")


def _likely(ids: DataFrame, of: str) -> Column:
    """True for every value of column `of` that `ids` (doc_id) has, and for few others.

    The ids are hashed to a bit map of fixed size, so texts that no pair needs are left out
    where they are read.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(BITS))
    words = np.zeros(BITS, dtype=bool)
    words[ids.select(cell.cast("int").alias("cell")).distinct().toPandas()["cell"].to_numpy()] = True
    packed = np.packbits(words, bitorder="little").view(np.int64)
    bits = F.from_json(F.lit(json.dumps(packed.tolist())), "array<bigint>")
    at = F.pmod(F.xxhash64(of), F.lit(BITS))
    return F.getbit(F.get(bits, F.shiftright(at, 6).cast("int")), (at % 64).cast("int")) == 1


def _alike(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of doc_ids whose whole texts have similar sets."""
    pairs = stored(pairs)

    @F.pandas_udf("boolean")
    def similar(lefts: pd.Series, rights: pd.Series) -> pd.Series:
        found, text, left = [], None, None
        for other, right in zip(lefts, rights):
            if left is None or other != text:  # one text often meets many in turn
                text, left = other, shingles(other, width)
            right = shingles(right, width)
            shared = len(left) + len(right) - len(np.union1d(left, right))
            found.append(100 * shared >= percent * (len(left) + len(right) - shared))
        return pd.Series(found, dtype=bool)

    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts = documents.select("doc_id", "text").filter(_likely(needed, "doc_id"))
    left, right = (texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}")) for name in "ab")
    return pairs.join(right, "b").join(left, "a").filter(similar("text_a", "text_b")).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """For each linked id the smallest id it is connected with (id, component).

    Each round hangs neighbours on the smallest id in reach, from the larger ids first, then
    from the smaller; the number of rounds grows with the logarithm of the number of ids.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        edges = stored(both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        onward = edges.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(onward.unionByName(least.withColumnRenamed("m", "v")).distinct())
        if edges.join(edges.select(F.col("u").alias("v")), "v", "left_semi").isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of `documents` (doc_id, text).

    Texts are linked when their sets of `width`-word shingles have a Jaccard similarity of at
    least `percent` hundredths; component_id is the smallest doc_id that links lead to. Texts
    without words are linked with nothing. Rows without doc_id have no component, and rows
    that share a doc_id count as one document with the links of all its forms.
    """
    rows = stored(_prefixes(documents, width, percent))
    # One member for each distinct set.
    kinds = stored(rows.filter("size > 0 AND doc_id IS NOT NULL").groupBy("digest")
                   .agg(F.min("doc_id").alias("kind"), F.first("size").alias("size"), F.first("group").alias("group")))
    members = kinds.groupBy("group").agg(F.min("kind").alias("leader"))
    listed = rows.filter("prefix IS NOT NULL").select(
        "group", "size", "reach", F.size("prefix").alias("length"), F.posexplode("prefix").alias("place", "shingle"))

    # Lists of two groups or more; a group that several tasks have listed counts once.
    in_list = Window.partitionBy("shingle").orderBy("group")
    lists = stored(listed.select("*", F.lag("group").over(in_list).alias("before"), F.lead("group").over(in_list).alias("after"),
                                 F.first("group").over(in_list).alias("first"))
                   .filter("after != group OR first != group").select("shingle", "group", "size", "reach", "length", "place").distinct())
    # Of each group's prefix: shingles of other prefixes too before this one, and shingles of its own after it.
    in_prefix = Window.partitionBy("group")
    earlier = F.row_number().over(in_prefix.orderBy("place")) - 1
    lists = stored(lists.withColumn("earlier", earlier).withColumn("listed", F.count("*").over(in_prefix))
                   .withColumn("own", F.col("length") - F.col("listed") - F.col("place") + F.col("earlier"))
                   .withColumn("most", F.col("size") - F.col("length") + F.col("listed")).drop("length", "listed"))

    def rest(of: str, other: str) -> Column:
        """The most that `of` can share with `other` from this shingle on."""
        own = F.when(F.col(f"{of}.reach") <= F.col(f"{other}.reach"), F.col(f"{of}.own")).otherwise(0)
        return F.col(f"{of}.size") - F.col(f"{of}.place") - own

    def enough(shared: Column, sizes: Column) -> Column:
        return (100 + percent) * shared >= percent * sizes

    sizes = F.col("a.size") + F.col("b.size")
    can_be_alike = enough(F.least("a.earlier", "b.earlier") + F.least(rest("a", "b"), rest("b", "a")), sizes)

    best = Window.partitionBy("shingle").orderBy(F.desc(F.col("most") / F.col("size")), "group")
    side = F.struct("group", "size", "reach", "place", "earlier", "own")
    stars = (lists.select(side.alias("a"), F.first(side).over(best).alias("b"))
             .filter((F.col("a.group") != F.col("b.group")) & can_be_alike)
             .select(F.col("a.group").alias("group"), F.col("b.group").alias("other")).distinct())
    other = members.select(F.col("group").alias("other"), F.col("leader").alias("b"))
    inside = kinds.join(members, "group").filter("kind != leader").select(F.col("leader").alias("a"), F.col("kind").alias("b"))
    first_pairs = stored(stars.join(members.withColumnRenamed("leader", "a"), "group").join(other, "other").select("a", "b")
                         .unionByName(inside).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                         .filter("a != b").distinct())
    links = stored(_alike(first_pairs, documents, width, percent))

    # What is left: members of one list, or of one group, in different components.
    member = stored(kinds.join(components(links).withColumnRenamed("id", "kind"), "kind", "left")
                    .select("kind", "group", F.coalesce("component", "kind").alias("component")))
    placed = lists.join(member, "group")
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    placed = stored(placed.join(mixed.select("shingle"), "shingle", "left_semi"))
    across = placed.alias("a").join(placed.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.kind") < F.col("b.kind"))
                                    & (F.col("a.component") != F.col("b.component")) & can_be_alike)
    inside = member.alias("a").join(member.alias("b"), (F.col("a.group") == F.col("b.group")) & (F.col("a.kind") < F.col("b.kind"))
                                    & (F.col("a.component") != F.col("b.component")))
    # Beyond the last shingle that two prefixes share, no more can follow than the shorter rest.
    shared = F.count("*") + F.least(F.min(rest("a", "b")), F.min(rest("b", "a"))) - 1
    across = (across.groupBy(F.col("a.kind").alias("a"), F.col("b.kind").alias("b"))
              .agg(shared.alias("shared"), F.first(sizes).alias("sizes"))
              .filter(enough(F.col("shared"), F.col("sizes"))))
    rest = (across.select("a", "b")
            .unionByName(inside.select(F.col("a.kind").alias("a"), F.col("b.kind").alias("b")))
            .distinct().join(first_pairs, ["a", "b"], "left_anti"))
    found = components(links.unionByName(_alike(rest, documents, width, percent)))

    of_set = kinds.join(found.withColumnRenamed("id", "kind"), "kind", "left").select("digest", F.coalesce("component", "kind").alias("component"))
    return (rows.select("doc_id", "size", "digest").join(of_set, "digest", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`documents` with all its columns, but one document only of each component.

    The one with the smallest doc_id stays, in one row if its row is repeated. Rows without
    doc_id and texts without words stay.
    """
    found = stored(near_duplicates(documents, width, percent).filter("doc_id IS NOT NULL"))
    dropped = stored(found.filter("doc_id != component_id").select("doc_id").distinct())
    repeated = stored(found.groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    kept = documents.join(dropped, "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept.select(documents.columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(documents.columns)
