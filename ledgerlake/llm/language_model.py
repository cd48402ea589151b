"""Language-model scores from a log-bilinear neural model.

Words are put into classes: the most frequent ones have their own, others share one by their
ending. The neural model predicts the class of the next word from the classes before it; the
word's share of its class comes from exact counts over the corpus. Tasks train the model on
the text they read, by noise-contrastive estimation in numpy, and the driver averages their
parameters after each part of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

#: Ends every text; white space never occurs in a word.
END = b" "
CONTEXT = 3
_FLUSH = 400_000


def tokens(text: str | None) -> list[bytes]:
    """Words of the whole text, A-Z in lower case, then END."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """word and its count n over all texts; tasks sum what they read before the shuffle."""
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                          names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(tokens(text))
            if len(counts) > _FLUSH:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words with their counts, and the classes of all words.

    `class_total` is what a class's word counts are divided by: its tokens, its different
    words, and one for words never seen. Classes of one word have none.
    """

    words: list[bytes]
    counts: np.ndarray
    own: int
    endings: dict[bytes, int]
    class_tokens: np.ndarray
    class_total: np.ndarray
    total: int
    distinct: int
    position: dict[bytes, int] = field(default_factory=dict)

    def prepared(self) -> "Vocabulary":
        """Look-up tables, built where they are used."""
        self.position = {word: i for i, word in enumerate(self.words)}
        self.class_at = np.array([i if i < self.own else self.ending(w) for i, w in enumerate(self.words)], dtype=np.int64)
        self.log_at = np.log10(self.counts + 1.0)
        return self

    def ending(self, word: bytes) -> int:
        return self.endings.get(word[-2:], self.own)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Position among the frequent words (-1: not one of them) and class of each word."""
        at = np.fromiter(map(self.position.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        classes = self.class_at[at] if len(self.words) else np.zeros(len(words), dtype=np.int64)
        rare = np.flatnonzero(at < 0)
        endings = [words[i][-2:] for i in rare.tolist()]
        classes[rare] = np.fromiter(map(self.endings.get, endings, repeat(self.own)), dtype=np.int64, count=len(rare))
        return at, classes


def most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """Words (word, n) above the lowest count that at most `most` words exceed, the first by count.

    Words are first counted by the size of their count, in a few thousand steps, so that tasks
    send these words alone to the driver. Words of one step stay together.
    """
    step = F.floor(F.log2("n") * 64)
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).toPandas().sort_values("step", ascending=False)
    kept = sizes["step"][sizes["words"].cumsum() <= most]
    top = counts.filter(step >= int(kept.min()) if len(kept) else F.lit(False)).toPandas()
    return top.assign(word=top["word"].map(bytes)).sort_values(["n", "word"], ascending=[False, True])


def build_vocabulary(counts: DataFrame, frequent: int = 200_000, own: int = 256, shared: int = 128) -> Vocabulary:
    """Classes and up to `frequent` of the most frequent words."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = most_frequent(counts, frequent)
    words, numbers = top["word"].tolist(), top["n"].to_numpy(dtype=np.int64)
    own = min(own, len(words))
    tails = {}  # two bytes, so at most 65,792 of them
    for tail, n, v in counts.groupBy(F.expr("substring(word, -2, 2)")).agg(F.sum("n"), F.count("*")).collect():
        tails[bytes(tail)] = [n, v]
    for word, n in zip(words[:own], numbers):
        tails[word[-2:]][0] -= int(n)
        tails[word[-2:]][1] -= 1
    order = sorted(tails, key=lambda t: (-tails[t][0], t))
    endings = {tail: own + i + 1 if i + 1 < shared else own for i, tail in enumerate(order)}
    class_tokens, class_words = np.zeros(own + shared), np.zeros(own + shared)
    class_tokens[:own] = numbers[:own]
    for tail, (n, v) in tails.items():
        class_tokens[endings[tail]] += n
        class_words[endings[tail]] += v
    class_total = np.where(np.arange(own + shared) < own, 1.0, class_tokens + class_words + 1)
    return Vocabulary(words, numbers, own, endings, class_tokens, class_total, int(total), int(distinct))


class LogBilinear:
    """Predicts a class from the sum of the context classes' vectors, weighted by position."""

    def __init__(self, class_tokens: np.ndarray, width: int = 24) -> None:
        random, classes = np.random.default_rng(0), len(class_tokens)
        share = (class_tokens + 1.0) / (class_tokens + 1.0).sum()
        self.noise = share.astype(np.float64)
        self.parameters = [
            random.normal(0, 0.1, (classes, width)).astype(np.float32),  # of context classes
            random.normal(0, 0.1, (classes, width)).astype(np.float32),  # of predicted classes
            np.log(share).astype(np.float32), np.ones((CONTEXT, width), dtype=np.float32)]

    @staticmethod
    def contexts(classes: np.ndarray, starts: np.ndarray, edge: int) -> np.ndarray:
        """Classes of the CONTEXT tokens before each one, `edge` before the start of its text."""
        begun = np.arange(len(classes)) - np.repeat(starts, np.diff(np.append(starts, len(classes))))
        found = np.full((len(classes), CONTEXT), edge, dtype=np.int64)
        for back in range(1, CONTEXT + 1):
            inside = np.flatnonzero(begun >= back)
            found[inside, back - 1] = classes[inside - back]
        return found

    def train(self, contexts: np.ndarray, classes: np.ndarray, squares: list[np.ndarray], random: np.random.Generator,
              rate: float = 0.1, batch: int = 4096, drawn: int = 64, ratio: float = 16.0) -> None:
        """One pass of noise-contrastive estimation with adaptive steps (`squares`).

        The tokens of a batch share `drawn` noise classes, which together weigh as `ratio`
        noise samples for each token.
        """
        of_context, predicted, bias, position = self.parameters
        log_noise = np.log(ratio * self.noise).astype(np.float32)
        count, width = predicted.shape
        chances, keys = np.cumsum(self.noise), np.int16 if count < 1 << 15 else np.int64
        scores = np.empty((batch, drawn), dtype=np.float32)

        def summed(at: np.ndarray, values: np.ndarray) -> np.ndarray:
            """Sums of the rows of `values` by class; short keys are sorted in linear time."""
            order = np.argsort(at.astype(keys), kind="stable")
            ordered = at[order]
            starts = np.flatnonzero(np.diff(ordered, prepend=-1))
            total = np.zeros((count, values.shape[1]), dtype=np.float32)
            total[ordered[starts]] = np.add.reduceat(values.take(order, axis=0), starts, axis=0)
            return total

        def missed(score: np.ndarray) -> np.ndarray:
            """1 - sigmoid of the scores, in their place; where the exponential is infinite it is 0."""
            np.exp(score, out=score)
            score += 1
            return np.reciprocal(score, out=score)

        for start in range(0, len(classes), batch):
            before, target = contexts[start:start + batch], classes[start:start + batch]
            noise = np.minimum(np.searchsorted(chances, random.random(drawn), side="right"), count - 1)
            # Biases are a last column, whose context vector is 1.
            outputs = np.column_stack([predicted, bias - log_noise])
            vectors = [of_context.take(before[:, i], axis=0) for i in range(CONTEXT)]
            hidden = np.ones((len(target), width + 1), dtype=np.float32)
            hidden[:, :width] = sum(vector * weight for vector, weight in zip(vectors, position))
            wanted, against = outputs.take(target, axis=0), outputs[noise]
            with np.errstate(over="ignore"):
                right = missed(np.einsum("ij,ij->i", hidden, wanted))[:, None]
                wrong = missed(np.matmul(hidden, -against.T, out=scores[:len(target)]))
            wrong *= -ratio / drawn
            back = wrong @ against[:, :width]
            back += right * wanted[:, :width]
            to_context = sum(summed(before[:, i], back) * position[i] for i in range(CONTEXT))
            to_position = np.stack([np.einsum("ij,ij->j", back, vector) for vector in vectors])
            to_outputs = summed(target, right * hidden)
            np.add.at(to_outputs, noise, wrong.T @ hidden)
            gradients = (to_context, to_outputs[:, :width], to_outputs[:, width], to_position)
            for value, gradient, square in zip(self.parameters, gradients, squares):
                gradient = gradient / np.float32(len(target))
                square += gradient ** 2
                value += rate * gradient / np.sqrt(square + 1e-10)

    def log10(self, contexts: np.ndarray, classes: np.ndarray, batch: int = 512) -> np.ndarray:
        """Normalised log10 probability of each class after its context.

        Scores stay near log-probabilities, which training pulls them to, so their
        exponentials need no shift. A batch of them fits into a core's cache.
        """
        of_context, predicted, bias, position = self.parameters
        placed = [np.column_stack([of_context * weight, np.full(len(bias), 1 / CONTEXT, np.float32)]) for weight in position]
        outputs = np.ascontiguousarray(np.column_stack([predicted, bias]).T)
        found = np.empty(len(classes), dtype=np.float64)
        for start in range(0, len(classes), batch):
            part = slice(start, start + batch)
            before = contexts[part]
            hidden = placed[0][before[:, 0]]
            for i in range(1, CONTEXT):
                hidden += placed[i][before[:, i]]
            scores = hidden @ outputs
            picked = scores[np.arange(len(scores)), classes[part]].astype(np.float64)
            found[part] = picked - np.log(np.exp(scores, out=scores).sum(axis=1))
        return found / np.log(10)


def _documents(vocabulary: Vocabulary, texts: list, size: int = 200) -> Iterator[tuple]:
    """For some texts at a time: words, positions, classes, contexts and where texts start."""
    edge = vocabulary.class_at[vocabulary.position[END]] if END in vocabulary.position else vocabulary.own
    for first in range(0, len(texts), size):
        each = [tokens(text) for text in texts[first:first + size]]
        starts = np.concatenate([[0], np.cumsum([len(x) for x in each])[:-1]]).astype(np.int64)
        words = [word for x in each for word in x]
        at, classes = vocabulary.look_up(words)
        yield words, at, classes, LogBilinear.contexts(classes, starts, edge), starts


#: Tasks that average the models of all others before the driver averages theirs.
AVERAGING_TASKS = 16
TRAINED = "task int, seen long, parameters binary"


def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for all trained models: their average, weighted by the tokens seen."""
    task, seen, total = 0, 0, 0.0
    for batch in batches:
        for task, n, parameters in zip(batch["task"], batch["seen"], batch["parameters"]):
            total = total + n * np.frombuffer(parameters, dtype=np.float32).astype(np.float64)
            seen += n
    if seen:
        yield pd.DataFrame({"task": [task], "seen": [seen], "parameters": [(total / seen).astype(np.float32).tobytes()]})


def train_model(texts: DataFrame, vocabulary: Vocabulary, parts: int = 2) -> LogBilinear:
    """Train on all texts (column text), a part of them at a time.

    In each part every task starts from the same parameters; their average, weighted by the
    tokens read, begins the next part.
    """
    model = LogBilinear(vocabulary.class_tokens)
    for part in range(parts):
        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, seen = vocabulary.prepared(), 0
            random = np.random.default_rng(TaskContext.get().partitionId())
            squares = [np.full_like(p, 1e-6) for p in model.parameters]
            for batch in batches:
                for _, _, classes, contexts, _ in _documents(known, batch["text"].tolist()):
                    order = random.permutation(len(classes))
                    model.train(contexts[order], classes[order], squares, random)
                    seen += len(classes)
            if seen:
                flat = np.concatenate([p.ravel() for p in model.parameters])
                yield pd.DataFrame({"task": [TaskContext.get().partitionId()], "seen": [seen], "parameters": [flat.tobytes()]})

        got = (texts.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).select("text").mapInPandas(learn, TRAINED)
               .repartition(AVERAGING_TASKS, "task").sortWithinPartitions("task").mapInPandas(average, TRAINED).toPandas())
        for averaged in average(iter([got])):
            flat = np.frombuffer(averaged["parameters"][0], dtype=np.float32)
            ends = np.cumsum([p.size for p in model.parameters])[:-1]
            model.parameters = [x.reshape(p.shape).astype(np.float32) for x, p in zip(np.split(flat, ends), model.parameters)]
    return model


SCORED = "row long, doc_id long, word binary, n_tokens long, n_known long, log_counts double, log_model double"


def score_documents(documents: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: LogBilinear) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of each row of `documents`.

    `base_score` is the log10 probability under the smoothed word counts alone, `score` under
    the model. Tasks know the counts of frequent words; each other word of a document is
    joined with its count. Null texts are empty and have one token, the end.
    """
    names = ["row", "doc_id", "word", "n_tokens", "n_known", "log_counts", "log_model"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = vocabulary.prepared(), TaskContext.get().partitionId() << 33
        log_total = np.log10(known.class_total)
        for batch in batches:
            done = 0
            for words, at, classes, contexts, starts in _documents(known, batch["text"].to_pylist()):
                frequent, own, count = at >= 0, classes < known.own, len(starts)
                logs = np.where(frequent, known.log_at[at] if len(known.words) else 0.0, 0.0)
                shares = model.log10(contexts, classes) - log_total[classes] - np.where(own, logs, 0.0)
                rows = np.arange(row, row + count)
                rare = np.flatnonzero(~frequent)
                # A name that no word can have spreads the documents' rows over the join's tasks.
                named = [b" %d" % x for x in rows] + [words[i] for i in rare.tolist()]
                sums = [np.diff(np.append(starts, len(words))), np.add.reduceat(frequent.astype(np.int64), starts),
                        np.add.reduceat(logs, starts), np.add.reduceat(shares, starts)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(rows, row + np.searchsorted(starts, rare, side="right") - 1)),
                    pa.concat_arrays([batch["doc_id"].slice(done, count), pa.nulls(len(rare), pa.int64())]),
                    pa.array(named, pa.binary()),
                    *(pa.array(np.append(x, np.zeros(len(rare), dtype=x.dtype))) for x in sums)], names=names)
                row, done = row + count, done + count

    rare = counts.withColumnRenamed("n", "count")
    if vocabulary.words:  # the frequent words are counted already
        rare = rare.filter(F.col("count") <= int(vocabulary.counts[-1]))
    joined = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORED).join(rare, "word", "left")
    log_count = F.log10(F.coalesce("count", F.lit(0)) + 1)
    summed = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.col("count").isNotNull().cast("long")).alias("n_known"),
        F.sum(F.col("log_counts") + log_count).alias("log_counts"), F.sum("log_model").alias("log_model"))
    one = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return summed.select("doc_id", "n_tokens", "n_known", (F.col("log_counts") - F.col("n_tokens") * one).alias("base_score"),
                         (F.col("log_model") + F.col("log_counts")).alias("score"))
