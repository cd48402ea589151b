"""What jobs bring to the driver is bounded, and work on odd reply trees ends."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerlake.llm import chat, language_model, neighbours


def test_most_frequent_words_are_whole_steps_within_the_bound(spark):
    rows = [(b"a", 900), (b"c", 50), (b"b", 50), *[(b"r%d" % i, 1) for i in range(100)]]
    counts = spark.createDataFrame(rows, "word binary, n long").repartition(8)
    assert language_model.most_frequent(counts, 50)["word"].tolist() == [b"a", b"b", b"c"]
    assert language_model.most_frequent(counts, 2)["word"].tolist() == [b"a"]
    assert len(language_model.most_frequent(counts, 103)) == 103
    assert language_model.most_frequent(counts, 0).empty
    assert language_model.most_frequent(counts.limit(0), 5).empty


def test_models_are_averaged_by_tokens_in_any_grouping():
    models = pd.DataFrame({"task": [0, 1, 2], "seen": [1, 2, 5],
                           "parameters": [np.full(3, x, dtype=np.float32).tobytes() for x in (8.0, 4.0, 0.0)]})
    once = next(language_model.average(iter([models])))
    parts = pd.concat([next(language_model.average(iter([models[:2]]))), next(language_model.average(iter([models[2:]])))])
    twice = next(language_model.average(iter([parts])))
    for got in (once, twice):
        assert got["seen"][0] == 8 and np.allclose(np.frombuffer(got["parameters"][0], dtype=np.float32), 2.0)
    assert not list(language_model.average(iter([])))


def test_reply_cycles_end_and_leave_other_trees_whole(spark):
    # Made up: 1 <- 2 <- 3 <- 4 <- 5 is a branch, 8 and 9 answer each other and 10 answers 9.
    replies = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (8, 9), (9, 8), (10, 9)]
    messages = spark.createDataFrame([(i, up, 1.0) for i, up in replies], "id long, parent long, score double")
    _, steps = chat._climb(messages)
    assert len(steps) <= 5
    got = sorted((r.leaf, r.id, r.steps) for r in chat.chosen_branches(messages).collect())
    assert got == [(5, 1, 4), (5, 2, 3), (5, 3, 2), (5, 4, 1), (5, 5, 0)]


def test_small_tables_are_searched_through_the_forest_too(spark):
    random = np.random.default_rng(3)
    for count in (15, 400):
        vectors = random.normal(size=(count, 16))
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        got = neighbours.nearest(table, F.col("vec_id") % 20 == 0).toPandas()
        hits = total = 0
        for query in range(0, count, 20):
            scores = vectors @ vectors[query]
            scores[query] = -np.inf
            best = set(np.argsort(-scores)[:min(20, count - 1)])
            found = set(got[got["query_id"] == query]["vec_id"])
            assert len(found) == len(best)
            hits, total = hits + len(best & found), total + len(best)
        assert hits >= 0.9 * total
