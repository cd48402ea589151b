"""Toxic text by compression distance.

Two zstandard dictionaries are trained, one on words of ordinary text and one on words that
toxic text uses far more often. A window, one word, that the toxic dictionary compresses
clearly better counts as toxic; so do unseen forms that share a stem with a trained word.
How much better, and what share of toxic windows makes a document toxic, are calibrated on
documents that the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import fold, labelled_sample

#: Each byte is written as three, so that a match of a short word saves measurably much.
_WIDE = np.random.default_rng(1).integers(0, 256, (256, 3), dtype=np.uint8)
_EDGES = b".,;:!?|#$%&*()[]\"'"
#: Savings in bytes that calibration tries as the threshold of a toxic window.
SAVINGS = tuple(range(6, 40, 2))
#: Windows added to a document's length, so that one word in a short text is weak evidence.
PRIOR_WINDOWS = 20
CACHED_WINDOWS = 300_000


def windows(text: str | None) -> list[bytes]:
    """Words of the whole text in lower case, without punctuation around them."""
    return [word.strip(_EDGES) for word in (text or "").encode("utf-8", "replace").lower().split()]


def _wide(data: bytes) -> bytes:
    return _WIDE[np.frombuffer(data, dtype=np.uint8)].tobytes()


def _compressor(words: list[bytes]) -> zstandard.ZstdCompressor:
    """A compressor primed with the words, the most telling ones nearest."""
    content = _wide(b" ".join([b"", *reversed(words), b""]) or b" ")
    settings = zstandard.ZstdCompressionParameters.from_level(
        12, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


@dataclass
class ToxicityModel:
    """Dictionary words of both kinds and the calibrated thresholds."""

    ordinary: list[bytes]
    toxic: list[bytes]
    saving: int = SAVINGS[0]
    share: float = 1.0

    def measure(self) -> "WindowMeter":
        return WindowMeter(_compressor(self.ordinary), _compressor(self.toxic))


class WindowMeter:
    """Bytes that the toxic dictionary saves over the ordinary one, per window."""

    def __init__(self, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> None:
        self._ordinary, self._toxic, self._known = ordinary.compress, toxic.compress, {}

    def savings(self, text: str | None) -> np.ndarray:
        """One saving for each window of the whole text."""
        words, known = windows(text), self._known
        for word in {w for w in words if w not in known}:
            data = _wide(b" " + word + b" ")
            known[word] = len(self._ordinary(data)) - len(self._toxic(data))
        got = np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))
        if len(known) > CACHED_WINDOWS:
            known.clear()
        return got


def _toxic_share(savings: np.ndarray, threshold: int) -> float:
    return float((savings >= threshold).sum() / (len(savings) + PRIOR_WINDOWS))


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with each word, by label, summed over a batch before they are shuffled."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"], batch["label"]):
            counts[label].update(set(windows(text)))
        yield pd.DataFrame([(word, counts[0][word], counts[1][word]) for word in counts[0] | counts[1] if word],
                           columns=["word", "ordinary", "toxic"])


def train_toxicity(documents: DataFrame, labels: DataFrame, limit: int = 20_000, folds: int = 5,
                   held_out: int = 0, ordinary_words: int = 50_000, toxic_words: int = 150) -> ToxicityModel:
    """Train on at most `limit` labelled documents outside the held-out fold.

    One of the remaining folds calibrates the thresholds, the others give the dictionaries.
    Without toxic examples the model finds nothing toxic.
    """
    sample = labelled_sample(documents, labels, "toxic", limit, folds, held_out)
    calibrates = fold("doc_id", folds) == (held_out + 1) % folds
    size = {row["label"]: row["n"] for row in
            sample.filter(~calibrates).groupBy("label").agg(F.count("*").alias("n")).collect()}
    words = (sample.filter(~calibrates).select("text", "label")
             .mapInPandas(_word_counts, "word binary, ordinary long, toxic long")
             .groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    ratio = ((F.col("toxic") + 0.1) / (size.get(1, 0) + 1)) / ((F.col("ordinary") + 1) / (size.get(0, 0) + 1))
    weighted = words.withColumn("weight", F.log(ratio) * F.sqrt("toxic"))
    toxic = (weighted.filter((F.col("toxic") >= 3) & (F.col("weight") > 3))
             .orderBy(F.desc("weight"), "word").limit(toxic_words).collect())
    ordinary = (weighted.filter((F.col("ordinary") > 0) & (F.col("weight") <= 3))
                .orderBy(F.desc("ordinary"), "word").limit(ordinary_words).collect())
    model = ToxicityModel([bytes(r["word"]) for r in ordinary], [bytes(r["word"]) for r in toxic])
    if not model.toxic:
        return model

    @F.pandas_udf("array<double>")
    def shares_of(texts: pd.Series) -> pd.Series:
        meter = model.measure()
        return pd.Series([[_toxic_share(s, t) for t in SAVINGS] for s in map(meter.savings, texts)])

    seen = sample.filter(calibrates).select("label", shares_of("text").alias("shares")).toPandas()
    return calibrate(model, np.array(seen["shares"].tolist()).reshape(len(seen), -1), seen["label"].to_numpy())


def calibrate(model: ToxicityModel, shares: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Choose the saving and the share that give the best F1 over labelled documents.

    Between equally good cuts the middle one is taken. Without a toxic document to learn
    from, two toxic windows in a hundred make a text toxic.
    """
    best, saving, share = 0.0, 18, 0.02
    for column, threshold in enumerate(SAVINGS):
        values = shares[:, column] if len(shares) else np.zeros(0)
        levels = np.unique(values)
        for low, high in zip(levels, levels[1:]):
            found = values >= high
            f1 = 2 * (found & (labels == 1)).sum() / (found.sum() + labels.sum())
            if f1 > best:
                best, saving, share = f1, threshold, float(low + high) / 2
    return ToxicityModel(model.ordinary, model.toxic, saving, share)


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Score from 0 to 1, at least 0.5 for toxic texts; null and empty texts have 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        meter = model.measure() if model.toxic else None
        for texts in batches:
            if meter is None:
                yield pd.Series(np.zeros(len(texts)))
                continue
            share = np.array([_toxic_share(meter.savings(x), model.saving) for x in texts], dtype=float)
            yield pd.Series(share / (share + model.share))

    return score(text)
