"""Whitening, exact top scores and spelling variants against plain versions on small made-up rows."""

from __future__ import annotations

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import fingerprints, neighbours, spelling, top_scores, url_filter, whitening
from ledgerlake.llm.common import whole_vectors
from ledgerlake.llm.queries import SITE_RULES

VECTORS = "vec_id long, embedding array<float>, x string, is_query string"


def vectors_of(spark, rows):
    """Rows with columns that clash with the names used inside."""
    return spark.createDataFrame([(i, None if v is None else [float(x) if x is not None else None for x in v], "a", "b")
                                  for i, v in rows], VECTORS)


@pytest.fixture(scope="module")
def odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6)) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]  # copies
    rows += [(5, rows[5][1]), (2000, None), (2001, [1, None, 0, 0, 0, 0]), (2002, [float("nan")] * 6), (2050, [0] * 6),
             (2003, [1, 2, float("inf"), 0, 0, 0]), (None, [1, 0, 0, 0, 0, 0]), (2100, [1, 2]), (2150, [])]
    return vectors_of(spark, rows)


def plain_whole(rows, scale):
    kept = [(r.vec_id, list(r.embedding)) for r in rows
            if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    width = max((len(v) for _, v in kept), default=0)
    return [(i, [int(np.floor(scale * x)) for x in v] + [0] * (width - len(v))) for i, v in kept]


def test_top_scores_equal_a_full_search(odd_vectors):
    got = top_scores.top_scores(whole_vectors(odd_vectors, "x", 256), F.col("vec_id") % 50 == 0).collect()
    rows = sorted({(i, tuple(v)) for i, v in plain_whole(odd_vectors.collect(), 256) if i is not None})
    expected = set()
    for q, query in rows:
        if q % 50 == 0:
            scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != q)[:5]
            expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_lists_longer_than_a_block_and_reading_that_stops_early(monkeypatch):
    monkeypatch.setattr(top_scores, "LIST_LENGTH", 100)
    monkeypatch.setattr(top_scores, "READERS", 7)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-300, 300, (950, 5))
    vectors[::50] *= 5
    got = top_scores.best_of_block(np.arange(30), vectors[:30], np.arange(950)[::-1] + 1, vectors, 4).to_pydict()
    for q in range(30):
        expected = sorted((-int(vectors[q] @ vectors[v]), 950 - v) for v in range(950))[:4]
        at = [i for i, query in enumerate(got["query"]) if query == q]
        assert [(-got["score"][i], got["vec_id"][i]) for i in at] == expected
    which, _ = top_scores.SortedLists.of(vectors).contenders(vectors[:30], np.full(30, -np.inf), 4)
    assert len(which) < 0.011 * 30 * 950


@pytest.mark.parametrize("rows", [[], [(50, None)], [(50, [1.0, 2.0])]])
def test_vector_jobs_on_tiny_tables(spark, rows):
    steps = whole_vectors(vectors_of(spark, rows), "x", 256)
    assert top_scores.top_scores(steps, F.col("vec_id") % 50 == 0).count() == 0
    whitened = whitening.whiten(steps).collect()
    assert [(r.component, r.n, r.whitened, r.identity_error) for r in whitened] == \
        ([(1, 1, 0.0, 0.0), (2, 1, 0.0, 0.0)] if rows and rows[0][1] else [])


def test_components_of_close_and_repeated_eigenvalues():
    rng = np.random.default_rng(1)
    for values in ([5, 5, 5, 1, 1, 0.2, 0], [3, 3 - 1e-9, 3 - 2e-9, 2, 1, 1, 1], [1] * 7, [4, 0, 0, 0, 0, 0, 0]):
        turn, _ = np.linalg.qr(rng.normal(size=(7, 7)))
        matrix = turn @ np.diag(values) @ turn.T
        found, vectors = whitening.leading_components(matrix, 5)
        np.testing.assert_allclose(found, values[:5], atol=1e-13 * 50)
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(5), atol=1e-12)
        np.testing.assert_allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)
    assert whitening.leading_components(np.array([[2.0]]), 3)[0].tolist() == [2.0]


def test_whitening_equals_numpy(odd_vectors):
    got = whitening.whiten(whole_vectors(odd_vectors, "x", 1024), 4).collect()
    rows = plain_whole(odd_vectors.collect(), 1024)
    x = np.array([v for _, v in rows])
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * n and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    deviations = Counter((i, sum((n * a - s) ** 2 for a, s in zip(v, sums.tolist()))) for i, v in rows)
    for component in range(1, 5):
        of = [r for r in got if r.component == component]
        assert Counter((r.vec_id, r.deviation) for r in of) == deviations
        assert of[0].explained == pytest.approx(values[-component] / values.sum(), rel=1e-9)
        expected = dict(zip([i for i, _ in rows], (x - sums / n) @ vectors[:, -component] / np.sqrt(values[-component])))
        sign = np.sign(expected[0] * next(r.whitened for r in of if r.vec_id == 0))
        assert all(r.whitened == pytest.approx(sign * expected[r.vec_id], abs=1e-8) for r in of)


def test_deviations_beyond_a_long():
    assert whitening._squares(np.array([[3, 4], [3_000_000_000, 1], [4_000_000_000, 1]])) == [25, 9 * 10 ** 18 + 1, None]


def plain_variants(documents, min_n):
    counts = Counter()
    for doc_id, text in documents:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x7f" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= min_n}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    forms, of = {}, {}
    for word, n in words.items():
        of[word] = sorted((-words[w], w) for w in words if near(word, w))
        if of[word] and -of[word][0][0] >= 5 * n:
            forms[word] = of[word][0][1]
    rows = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, len(of[word]), words.get(forms.get(word))))
    return rows


@pytest.mark.parametrize("limit", [spelling.FREQUENT_GRAMS, 10])
def test_variants_equal_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "FREQUENT_GRAMS", limit)
    monkeypatch.setattr(spelling, "LIST_PART", 5)
    rng = random.Random(5)
    base = ["".join(rng.choice("abé") for _ in range(rng.randrange(6, 10))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "bbbbbbbb"]
    documents = [(i, " ".join(w.upper() if i % 3 else w for w in rng.choices(base, [4 ** (k % 6) for k in range(len(base))], k=400)))
                 for i in range(60)]
    documents += [(900, None), (901, ""), (902, "l'été×abcdef Ωabcdef—abcdef_abcdef1abcdef İabcdef"), (902, "aaaaaab " * 2_000)]
    table = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, n string")
    got = spelling.spelling_variants(table).collect()
    expected = plain_variants(documents, 5)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert any(r.form for r in got)


def test_no_words_give_no_variants(spark):
    none = spark.createDataFrame([(1, None), (2, "short"), (None, "")], "doc_id long, text string")
    assert spelling.spelling_variants(none).count() == 0
    assert spelling.spelling_variants(none.filter("false")).count() == 0


def test_no_vectors_have_no_neighbours(spark):
    assert neighbours.nearest(vectors_of(spark, []), F.col("vec_id") % 20 == 0).count() == 0


def test_long_texts_without_common_words_are_split_once(spark):
    # Made up: 30,000 different words. Splitting them again for each chain takes minutes.
    table = spark.createDataFrame([(" ".join(f"w{i}" for i in range(30_000)),)], "text string")
    started = time.monotonic()
    assert table.select(F.size(fingerprints.signatures(F.col("text")))).first()[0] > 5_000
    assert time.monotonic() - started < 10


def test_addresses_with_columns_of_the_same_names(spark):
    rows = [("https://a.example.net/en/x", "r", "v", "h", True), (None, None, None, None, None)]
    table = spark.createDataFrame(rows, "url string, rule string, verdict string, host string, ruled boolean")
    got = url_filter.judge_urls(table, SITE_RULES)
    assert sorted(got.columns) == ["host", "path", "rule", "score", "url", "verdict"]
    assert {(r.host, r.rule, r.verdict) for r in got.collect()} == {("a.example.net", "example.net/en/", "allow"), ("", None, "allow")}
