"""Byte-level BPE: a perfect hash for whole words of the vocabulary, merging for the rest.

A text is split by the tokenizer's pattern. A piece that is itself a token is found with one
look-up in a minimal perfect hash; any other piece starts as single bytes in a linked list,
and a heap yields the pair to merge next. Each distinct piece is resolved once and kept.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern that the public rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 600_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens in the order of their ids, from a file of base64 tokens with ranks."""
    pairs = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [tokens[i] for i in range(len(tokens))]


class PerfectHash:
    """Minimal perfect hash: every key has its own slot among as many slots as keys.

    Keys fall into small buckets. Each bucket, the largest first, gets the first
    displacement that sends its keys to free slots; a bucket of one key names its slot.
    """

    def __init__(self, keys: list[bytes], per_bucket: int = 4) -> None:
        n = self.size = len(keys)
        self.buckets = max(1, n // per_bucket)
        self.displacement = np.zeros(self.buckets, dtype=np.int64)
        self.key_at = np.full(n, -1, dtype=np.int64)  # slot -> position in `keys`
        hashes = self._hashes(keys)
        bucket_of = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket_of, kind="stable")
        counts = np.bincount(bucket_of, minlength=self.buckets)
        first = np.concatenate([[0], np.cumsum(counts)])
        tries = np.arange(1, 1025)
        free = np.ones(n, dtype=bool)
        for bucket in np.argsort(-counts, kind="stable"):
            members = order[first[bucket]:first[bucket + 1]]
            if len(members) == 0:
                break
            if len(members) == 1:
                slot = int(np.flatnonzero(free)[0]) if n < 4096 else int(free.argmax())
                self.displacement[bucket], slots = -slot - 1, np.array([slot])
            else:
                start = 0
                while True:
                    moved = self._slots(hashes[members][None, :], (tries + start)[:, None])
                    ordered = np.sort(moved, axis=1)
                    good = free[moved].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                    if good.any():
                        break
                    start += len(tries)
                at = int(good.argmax())
                self.displacement[bucket], slots = tries[at] + start, moved[at]
            free[slots] = False
            self.key_at[slots] = members

    @staticmethod
    def _hashes(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64, count=len(keys))

    def _slots(self, hashes: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (hashes >> np.uint64(29))) + displacement.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(self.size)).astype(np.int64)

    def positions(self, keys: list[bytes]) -> np.ndarray:
        """For each key the position of the one key it can equal; the caller compares."""
        hashes = self._hashes(keys)
        moved = self.displacement[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        return self.key_at[np.where(moved < 0, -moved - 1, self._slots(hashes, moved))]


def merge_bytes(piece: bytes, rank_of: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the adjacent pair with the lowest rank, leftmost first, merges next."""
    n = len(piece)
    end = list(range(1, n + 1))  # of the token that starts here; 0 once it has been merged away
    before = list(range(-1, n))  # start of the token that ends here
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of.get(piece[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = end[start]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two has merged with another neighbour
        end[start], end[middle], before[stop] = stop, 0, start
        if start and (rank := rank_of.get(piece[before[start]:stop])) is not None:
            heappush(heap, (rank, before[start], stop))
        if stop < n and (rank := rank_of.get(piece[start:end[stop]])) is not None:
            heappush(heap, (rank, start, end[stop]))
    ids, at = [], 0
    while at < n:
        ids.append(rank_of[piece[at:end[at]]])
        at = end[at]
    return ids


class ByteEncoder:
    """Encodes texts with a vocabulary; keeps the ids of pieces it has seen."""

    def __init__(self, tokens: list[bytes], whole: PerfectHash, pattern: str) -> None:
        self._tokens, self._whole = tokens, whole
        self._rank_of = {token: rank for rank, token in enumerate(tokens)}
        self._split = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}

    def _resolve(self, pieces: list[str]) -> None:
        data = [piece.encode("utf-8", "replace") for piece in pieces]
        for piece, key, at in zip(pieces, data, self._whole.positions(data).tolist()):
            ids = [at] if self._tokens[at] == key else merge_bytes(key, self._rank_of)
            self._known[piece] = np.array(ids, dtype=np.int32).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; none for a null or empty one."""
        if len(self._known) > CACHED_PIECES:
            self._known.clear()
        pieces = self._split(text or "")
        found = list(map(self._known.get, pieces))
        if None in found:
            self._resolve(list({piece for piece, ids in zip(pieces, found) if ids is None}))
            found = map(self._known.__getitem__, pieces)
        return np.frombuffer(b"".join(found), dtype=np.int32)


def encode_documents(documents: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id and ids (array of int) of each row; repeated rows are encoded each."""
    whole = PerfectHash(tokens)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteEncoder(tokens, whole, pattern)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [encoder.encode(x) for x in part["text"]]})

    return documents.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids array<int>")


def decoded(tokens: list[bytes], ids: Column | str = "ids") -> Column:
    """The bytes that an array of ids stands for."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([b"".join(map(tokens.__getitem__, row.tolist())) for row in batch], dtype=object)

    return decode(ids)
