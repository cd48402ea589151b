"""Scores of trained models and fingerprints against plain loops over the same parameters."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import fingerprints, language_model, quality, url_filter

WORDS = "alpha beta gamma delta river stone cloud green quick house light water north".split()


def test_trees_walk_each_row_from_root_to_leaf():
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(500, 5)).round(1)  # rounded, so that some values equal a threshold
    model = quality.fit_trees(rows, (rows[:, 0] * rows[:, 1] > 0).astype(float))
    inner = model.feature.shape[1]
    for row, got in zip(rows, model.predict(rows)):
        odds = model.base
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < inner:
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            odds += leaf[node - inner]
        assert math.isclose(got, 1 / (1 + math.exp(-odds)), rel_tol=1e-9)


def test_language_model_scores_equal_a_plain_sum_over_tokens(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(rng.randrange(40))) for _ in range(120)]
    texts += [None, "", "never seen words", "ALPHA1 alpha1 Été"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = documents.filter("doc_id < 100")
    counts = language_model.count_words(training)
    vocabulary = language_model.build_vocabulary(counts, frequent=30, own=10, shared=8)
    model = language_model.train_model(training, vocabulary)
    seen = Counter(word for text in texts[:100] for word in language_model.tokens(text))
    of_context, predicted, bias, position = (p.astype(float) for p in model.parameters)
    own = {word: i for i, word in enumerate(vocabulary.words[:vocabulary.own])}

    def class_of(word: bytes) -> int:
        return own.get(word, vocabulary.endings.get(word[-2:], vocabulary.own))

    for row in language_model.score_documents(documents, counts, vocabulary, model).collect():
        before, want = [class_of(language_model.END)] * language_model.CONTEXT, 0.0
        for word in language_model.tokens(texts[row.doc_id]):
            now = class_of(word)
            scores = predicted @ sum(of_context[c] * position[i] for i, c in enumerate(before)) + bias
            want += (scores[now] - math.log(np.exp(scores).sum())) / math.log(10)
            if word not in own:
                want += math.log10((seen[word] + 1) / vocabulary.class_total[now])
            before = [now, *before[:-1]]
        assert math.isclose(row.score, want, rel_tol=1e-4, abs_tol=1e-3)


def test_training_learns_what_follows_what():
    # Made up: after class k comes k + 1, which counts of single classes can't tell.
    classes = np.arange(40_000) % 10
    model = language_model.LogBilinear(np.full(10, 4_000.0))
    contexts = model.contexts(classes, np.array([0]), 9)
    before = model.log10(contexts, classes).mean()
    squares = [np.full_like(p, 1e-6) for p in model.parameters]
    for _ in range(10):
        model.train(contexts, classes, squares, np.random.default_rng(1))
    assert before < -0.9 and model.log10(contexts, classes).mean() > -0.2


def test_address_model_equals_plain_smoothed_counts(spark):
    # Made-up addresses.
    examples = [("http://a.test/news/1", True), ("http://b.test/news/22", True), ("http://c.test/win-cash?x=1", False),
                ("HTTP://C.test/cash", False), (None, True)]
    ratios = url_filter.log_ratios(spark.createDataFrame(examples, "url string, accepted boolean"))
    urls = ["http://a.test/cash", "http://d.test/news", "", None]
    table = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "id long, url string")
    got = {r.id: (r.folded, r.score) for r in table.select(
        "id", url_filter.folded(F.col("url")).alias("folded"), url_filter.mean_ratio(F.col("url"), ratios).alias("score")).collect()}
    learned = spark.createDataFrame(examples, "url string, accepted boolean").select(
        url_filter.folded(F.col("url")).alias("folded"), "accepted").collect()

    def chance(run: str, accepted: bool) -> float:
        runs = Counter(r.folded[i:i + 3] for r in learned if r.accepted == accepted for i in range(len(r.folded) - 2))
        found = (sum(n for gram, n in runs.items() if gram[2] == run[2]) + 1) / (sum(runs.values()) + url_filter.SIZE)
        for length in (1, 2):  # symbols of context
            after = Counter()
            for gram, n in runs.items():
                if gram[2 - length:2] == run[2 - length:2]:
                    after[gram[2]] += n
            if after:
                found = (after[run[2]] + len(after) * found) / (sum(after.values()) + len(after))
        return found

    for text, score in got.values():
        runs = [text[i:i + 3] for i in range(len(text) - 2)]
        want = sum(math.log(chance(run, True) / chance(run, False)) for run in runs) / len(runs)
        assert math.isclose(score, want, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("seed", range(3))
def test_signatures_are_the_chains_after_common_words(spark, seed):
    rng = random.Random(seed)
    words = ["the", *(rng.choice([*WORDS, "the", "and", "ist"]) for _ in range(150)), "end"]
    marked, follows = [], False
    for word in words:
        if word in fingerprints.ANCHORS:
            follows = True
        else:
            marked.append(("\u0001" if follows else "") + word)
            follows = False
    chains = {" ".join(marked[i:i + 3])[1:] for i, word in enumerate(marked) if word.startswith("\u0001")}
    want = spark.createDataFrame([(c,) for c in chains], "chain string").select(F.hash("chain").alias("h")).collect()
    text = spark.createDataFrame([(", ".join(words).upper(),)], "text string")
    assert text.select(fingerprints.signatures(F.col("text"))).first()[0] == sorted({r.h for r in want})
