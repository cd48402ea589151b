"""Packing of tokenized examples into training sequences under several limits at once.

Vector bin packing: every example demands tokens, a segment and loss-bearing tokens, and a
sequence has a capacity for each. The next example is the one whose demand has the largest
dot product with what the sequence has left. Where nothing fits, an example is cut, so
sequences are full. Each task packs the examples it reads; nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

#: Bytes of text that are tokenized together, about.
TEXT_BYTES = 32_000_000
#: Words that the merge model gets at once.
MERGED_WORDS = 10_000
#: Examples that a task holds before it packs what it has.
HELD_TOKENS = 2_000_000

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")

#: Letters and other characters that lower case and normal forms treat alike everywhere.
_LATIN = "^[!-&(-;=?-~\u00c0-\u00ff]+$"
_LETTERS = "[a-z\u00df-\u00f6\u00f8-\u00ff]+"


class WordTokenizer:
    """Token ids of whole texts, for byte-level tokenizers that drop white space and case and
    mark the last token of each word.

    Such a tokenizer never joins characters across white space, so each distinct word of many
    texts is encoded once. It also splits letters from other characters, so the runs of letters
    in Latin words, in lower case, go to the merge model together, each distinct run once. Any
    other word takes the tokenizer's own way.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.model._resize_cache(0)  # no word comes twice
        suffix = self._tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the tokenizer's model has no end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[id for token, id in vocabulary.items() if token.endswith(suffix)]] = True
        self._merges = Tokenizer(self._tokenizer.model)
        self._merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has; null texts have none."""
        return _joined(pc.ascii_split_whitespace(pc.fill_null(texts, "")), self._words)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        apart = pc.replace_substring_regex(pc.utf8_lower(words), f"({_LETTERS})", r" \1 ")
        latin = pc.match_substring_regex(words, _LATIN)
        return _joined(pc.ascii_split_whitespace(pc.if_else(latin, apart, words)), self._runs)

    def _runs(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        letters = pc.match_substring_regex(runs, f"^{_LETTERS}$")
        merged, others = runs.filter(letters).to_pylist(), runs.filter(pc.invert(letters)).to_pylist()
        ids = [np.empty(0, "<u4")]
        for at in range(0, len(merged), MERGED_WORDS):
            some = " ".join(merged[at:at + MERGED_WORDS])
            ids.append(np.array(self._merges.encode_batch_fast([some], add_special_tokens=False)[0].ids, "<u4"))
        counts = [np.diff(np.flatnonzero(self._ends_word[np.concatenate(ids)]), prepend=-1)]
        for other in others:
            found = self._tokenizer.encode(other, add_special_tokens=False).ids
            ids.append(np.array(found, "<u4"))
            counts.append(np.array([len(found)]))
        first = letters.to_numpy(zero_copy_only=False)
        place = np.where(first, np.cumsum(first), len(merged) + np.cumsum(~first)) - 1
        return _taken(np.concatenate(ids), np.concatenate(counts), place)


def _joined(parts: pa.ListArray, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all lists of strings and how many each list has; `encode` gets each string once."""
    strings = parts.flatten().dictionary_encode()
    chosen = strings.indices.to_numpy()
    ids, counts = encode(strings.dictionary)
    ends = np.concatenate([[0], np.cumsum(counts[chosen])])
    return _taken(ids, counts, chosen)[0], np.diff(ends[parts.offsets.to_numpy()])


def _taken(ids: np.ndarray, counts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of ids in groups of `counts`, the groups `chosen` in that order, and their counts."""
    taken = counts[chosen]
    shift = (np.cumsum(counts) - counts)[chosen] - (np.cumsum(taken) - taken)
    return ids[np.arange(taken.sum()) + np.repeat(shift, taken)], taken


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker."""
    return WordTokenizer(definition)


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about TEXT_BYTES of text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
    cuts = [0, *np.flatnonzero(np.diff(size // TEXT_BYTES)) + 1, len(size)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


class Packer:
    """Fills sequences from a pool of examples, grouped by what they demand."""

    def __init__(self, first_id: int, capacity: int, max_segments: int, max_loss: int) -> None:
        self.capacity, self.next_id, self.held = capacity, first_id, 0
        self.limits = np.array([capacity, max_segments, max_loss], dtype=float)
        self._pool: dict[int, list[tuple]] = defaultdict(list)  # by length: (doc_id, ids, start, doc_tokens)
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Take a document's ids; parts as long as a sequence are placed at once."""
        total, start = len(ids) // 4, 0
        longest = int(min(self.capacity, self.limits[2] + 1))
        while total - start >= longest:
            self._place([(doc_id, ids, start, total, longest)])
            start += longest
        self._put(doc_id, ids, start, total)

    def _put(self, doc_id: int | None, ids: bytes, start: int, total: int) -> None:
        if total > start:
            self._pool[total - start].append((doc_id, ids, start, total))
            self.held += total - start

    def _take(self, length: int, part: int) -> tuple:
        """The first `part` tokens of a pooled example; the rest goes back to the pool."""
        doc_id, ids, start, total = self._pool[length].pop()
        if not self._pool[length]:
            del self._pool[length]
        self.held -= length
        self._put(doc_id, ids, start + part, total)
        return doc_id, ids, start, total, part

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, ids, start, total, length in pieces:
            self.rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], total,
                              self.next_id, offset))
            offset += length
        self.next_id += 1

    def fill(self, size: int) -> None:
        """Build one sequence of up to `size` tokens from the pool.

        A piece of n tokens demands n tokens, one segment and the loss of n - 1 tokens (its
        first token has no context to be predicted from).
        """
        left = self.limits.copy()
        left[0] = size
        pieces: list[tuple] = []
        while self._pool and left[0] >= 1 and left[1] >= 1 and left[2] >= 0:
            lengths = np.fromiter(self._pool, dtype=np.int64)
            demand = np.stack([lengths, np.ones_like(lengths), lengths - 1], axis=1)
            fits = (demand <= left).all(axis=1)
            if fits.any() and left[1] > 1:
                value = np.where(fits, (demand / self.limits) @ (left / self.limits), -1.0)
                length = part = int(lengths[value.argmax()])
            else:  # the last free segment, or nothing fits: cut the longest to the gap
                length = int(lengths.max())
                part = int(min(length, left[0], left[2] + 1))
            pieces.append(self._take(length, part))
            left -= (part, 1, part - 1)
        self._place(pieces)

    def pack(self, last: bool) -> None:
        """Pack full sequences; at the end also the rest, in sequences of powers of two."""
        while self.held >= self.capacity:
            self.fill(self.capacity)
        while last and self.held:
            self.fill(1 << (self.held.bit_length() - 1))

    def result(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = [column.split() for column in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays(
            [pa.array([row[at] for row in rows], pa.binary() if kind == "binary" else pa.int64())
             for at, (_, kind) in enumerate(columns)], [name for name, _ in columns])


def pack_documents(documents: DataFrame, tokenizer: str, end: int, capacity: int = 4096,
                   max_segments: int = 512, max_loss: int = 4096) -> DataFrame:
    """Pieces of `documents` (doc_id, text), each with its place in a sequence and its ids.

    A document is its text's ids by the word tokenizer in the file `tokenizer`, then `end`;
    a null or empty text is `end` alone. Every id lies in one piece, repeated rows are packed
    as often as they occur, and a null doc_id stays null. Sequences are full but for the last
    few of a task, whose sizes are powers of two. Sequence ids are unique over all tasks.
    """
    closing = np.array([end], dtype="<u4").tobytes()
    definition = Path(tokenizer).read_text(encoding="utf-8")  # executors need not have the file

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(definition)
        packer = Packer(TaskContext.get().partitionId() << 33, capacity, max_segments, max_loss)
        for rows in (rows for batch in batches for rows in _portions(batch)):
            ids, counts = words.ids(rows["text"])
            ends = np.cumsum(counts)
            for doc_id, start, stop in zip(rows["doc_id"].to_pylist(), ends - counts, ends):
                packer.add(doc_id, ids[start:stop].tobytes() + closing)
                if packer.held >= HELD_TOKENS:
                    packer.pack(last=False)
                if len(packer.rows) >= 5_000:
                    yield packer.result()
        packer.pack(last=True)
        yield packer.result()

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)
