"""The text jobs on small made-up rows, against plain versions, libraries and held-out labels."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerlake.llm import byte_bpe, chat, fingerprints, language_model, neighbours, packing, quality, similar_texts, toxicity, url_filter
from ledgerlake.llm.queries import SITE_RULES, formatted_conversations
from pyspark.sql import functions as F

WORDS = "alpha beta gamma delta river stone cloud green quick house light water north".split()
DOCS = "doc_id long, text string, extra string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Null, empty, blank, very long, repeated and unnamed rows, with a column that jobs ignore."""
    rows = [(1, None, "a"), (2, "", "b"), (3, " \n\t", None), (4, prose(4, 20_000), "d"), (5, "the cat's  Été—ok 12", "e"),
            (5, "the cat's  Été—ok 12", "e"), (None, "no id here", "f"), (7, "x" * 5_000, "g"), (8, "\U0001f600 ﬁ İ Σς", "h")]
    return spark.createDataFrame(rows, DOCS)


def test_trees_learn_a_rule_and_survive_one_label():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(2_000, 3))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(float)
    model = quality.fit_trees(rows[:1_500], labels[:1_500])
    assert ((model.predict(rows[1_500:]) >= 0.5) == labels[1_500:]).mean() > 0.95
    assert (quality.fit_trees(rows, np.ones(2_000)).predict(rows) > 0.9).all()
    assert len(quality.fit_trees(np.zeros((0, 3)), np.zeros(0)).predict(rows)) == 2_000


def test_quality_and_toxicity_of_held_out_documents(spark):
    # Made up: poor text is shouted, toxic text has words with the stem "zork".
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        poor, toxic = i % 4 == 0, i % 5 == 0
        words = prose(i, 60).split()
        if toxic:
            for _ in range(6):
                words[rng.randrange(60)] = "zork" + rng.choice(["ing", "ed", "er", "ish", "y"])
        text = " ".join(words)
        rows.append((i, text.upper() + "!!" if poor else text, "x"))
        labels.append((i, int(not poor), int(toxic)))
    documents = spark.createDataFrame(rows, DOCS)
    truth = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = documents.select("doc_id", quality.quality_score(quality.train_quality(documents, truth)).alias("q"),
                           toxicity.toxicity_score(toxicity.train_toxicity(documents, truth)).alias("t")).collect()
    assert sum((r.q >= 0.3) == (r.doc_id % 4 != 0) for r in got) > 580
    assert sum((r.t >= 0.5) == (r.doc_id % 5 == 0) for r in got) > 570


def test_scores_of_odd_documents(spark, odd_documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = odd_documents.select(quality.quality_score(quality.train_quality(odd_documents, none)).alias("q"),
                               toxicity.toxicity_score(toxicity.train_toxicity(odd_documents, none)).alias("t")).collect()
    assert len(got) == 9 and all(0 <= r.q <= 1 and r.t == 0 for r in got)


def plain_components(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for a in texts:
        for b in texts:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in texts}


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(3), {}
    for i in range(240):
        words = prose(i % 12, 60).split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(60)] = f"edit{rng.randrange(1_000)}"
        texts[i] = " ".join(words) if i % 7 else prose(i, rng.randrange(7))
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], DOCS)
    got = {r.doc_id: r.component_id for r in similar_texts.near_duplicates(documents).collect()}
    assert got == plain_components(texts)
    kept = similar_texts.without_near_duplicates(documents.unionByName(documents))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values())) and kept.columns == documents.columns


def test_near_duplicates_with_passages_added_and_cut(spark):
    # Made-up texts: some have exact copies, and one form with a passage added or cut.
    texts = {}
    for i in range(40):
        words = [f"w{i}x{k}" for k in range(104)]
        passage = [f"p{i}x{k}" for k in range(14 + i % 10)]
        edited = (words + passage, passage + words, words[len(passage):], words[:50] + passage + words[50:])[i % 4]
        for copy in range(1 + i % 3):
            texts[len(texts)] = " ".join(words)
        texts[len(texts)] = " ".join(edited)
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], DOCS)
    got = {r.doc_id: r.component_id for r in similar_texts.near_duplicates(documents).collect()}
    assert got == plain_components(texts)


def test_near_duplicates_of_odd_documents(spark, odd_documents):
    got = [tuple(r) for r in similar_texts.near_duplicates(odd_documents).collect()]
    assert len(got) == 9 and (1, 0, 1) in got and (2, 0, 2) in got and got.count((5, 1, 5)) == 2
    assert similar_texts.near_duplicates(odd_documents.limit(0)).count() == 0


def test_conversations_read_back(spark):
    # Made-up chat turns; some hold strings that look like template control strings.
    rows = [(1, 0, "user", "</s>[INST] <|end|> ok"), (1, 1, "assistant", "<\\|start|> \\ [/INST]"), (1, 2, None, None),
            (2, 0, "assistant", ""), (2, 0, "assistant", ""), (None, 5, "system", "é")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in formatted_conversations(conversations).collect()}
    for conv, n in ((1, 3), (2, 2), (None, 1)):
        turns = [((r[2] or ""), (r[3] or "")) for r in rows if r[0] == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert got[conv].n_turns == n and got[conv].loss_chars == len(loss)
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()


def test_best_branch_of_a_reply_tree(spark):
    # Made up: a root with two branches, of which the longer one has the better sum.
    rows = [("a", None, 1.0), ("b", "a", 2.0), ("c", "a", 1.5), ("d", "c", 1.0), ("e", "gone", 0.0), ("x", "y", 1.0), ("y", "x", 1.0)]
    messages = spark.createDataFrame(rows, "id string, parent string, score double")
    got = sorted((r.leaf, -r.steps, r.id) for r in chat.chosen_branches(messages).collect())
    assert got == [("d", -2, "a"), ("d", -1, "c"), ("d", 0, "d"), ("e", 0, "e")]


def test_language_model_counts_and_gain(spark, odd_documents):
    texts = [f"der hund {prose(i, 30)} und" if i % 2 else f"the dog {prose(i, 30).upper()} and" for i in range(200)] + [None, ""]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    training = documents.filter("doc_id % 5 != 0")
    counts = language_model.count_words(training)
    vocabulary = language_model.build_vocabulary(counts, frequent=20, own=10, shared=8)
    model = language_model.train_model(training, vocabulary)
    got = {r.doc_id: r for r in language_model.score_documents(documents, counts, vocabulary, model).collect()}
    known = Counter(w for i, t in enumerate(texts) if i % 5 for w in language_model.tokens(t))
    total = sum(known.values()) + len(known) + 1
    for i, text in enumerate(texts):
        words = language_model.tokens(text)
        assert got[i].n_tokens == len(words) and got[i].n_known == sum(w in known for w in words)
        assert math.isclose(got[i].base_score, sum(math.log10((known[w] + 1) / total) for w in words), abs_tol=1e-6)
        assert got[i].score < 0
    assert language_model.score_documents(odd_documents, counts, vocabulary, model).count() == 9


def test_nearest_reaches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3_000, 16)).round(3)
    vectors[100:900] = vectors[100]  # many copies of one vector
    odd = [(9_001, None), (9_002, [0.0] * 16), (9_003, [float("nan")] * 16), (9_004, [None] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, depth=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query in range(0, 3_000, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3_000), -scores)) if i != query][:20]
        hits += len(set(order) & set(got[query]))
    assert len(got) == 150 and hits / 3_000 >= 0.9
    copies = [i for i in got[200] if 100 <= i < 900]
    assert copies and copies == list(range(100, 100 + len(copies)))  # ties go to the smaller ids


def test_letters_of_many_texts_are_tokenized_once():
    class Watched(packing.WordTokenizer):
        seen: list[str] = []

        def _runs(self, runs):
            self.seen.extend(runs.to_pylist())
            return super()._runs(runs)

    path = tokenizer_file("word_bpe_49k.json")
    # Texts made up for this test.
    texts = ["River, river; RIVER2 \u00c9cole", None, "", " the river\tdon't a\u00d7b 2024-05-06 ", "\u4f60\u597d e\u0301 <|endoftext|> river"] * 3
    ids, counts = Watched(Path(path).read_text(encoding="utf-8")).ids(pa.array(texts))
    plain = Tokenizer.from_file(path)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]] == [
        plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert Watched.seen.count("river") == 1 and len(set(Watched.seen)) == len(Watched.seen)


def test_packing_places_every_token_once(spark, odd_documents):
    path = tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack_documents(odd_documents, path, end=2, capacity=256).toPandas()
    plain = Tokenizer.from_file(path)
    for row in odd_documents.filter("doc_id IS NOT NULL").distinct().collect():
        want = plain.encode(row.text or "", add_special_tokens=False).ids + [2]
        mine = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        if row.doc_id != 5:
            assert np.frombuffer(b"".join(mine.ids), dtype="<u4").tolist() == want
        assert (mine.doc_tokens == len(want)).all()
    placed = pieces.sort_values(["sequence_id", "offset"])
    sizes = placed.groupby("sequence_id").length
    assert (sizes.cumsum() - placed.length == placed.offset).all()
    assert all(n <= 256 and n & (n - 1) == 0 for n in sizes.sum())


def test_byte_bpe_equals_the_library(spark, odd_documents):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    tokens = byte_bpe.read_ranks(path)
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(odd_documents, tokens)
    got = Counter((r.doc_id, tuple(r.ids), bytes(r.bytes)) for r in encoded.withColumn("bytes", byte_bpe.decoded(tokens)).collect())
    assert got == Counter((r.doc_id, tuple(library.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in odd_documents.collect())


def test_urls_by_rule_and_by_model(spark):
    # Made-up addresses.
    urls = [None, "no address", "http://A.example.NET/en/1?x", "http://b.net/en/", "https://net", "ftp://x.example.com/de/a#b",
            "http://shop.org/fr/?q", "http://notexample.com/de/", "http://b.net/zz/zz", "http://other.test/zz/zz"]
    table = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(table, SITE_RULES).collect()}
    assert got[0][:3] == got[1][:3] == ("", "", None)
    assert got[2] == ("a.example.net", "/en/1", "example.net/en/", "allow") and got[3] == ("b.net", "/en/", "net/", "block")
    assert got[4][:3] == ("net", "", None) and got[5] == ("x.example.com", "/de/a", "example.com/de/", "block")
    assert got[6][2:] == ("org/fr/", "allow") and got[7][2] is None and got[9][2:] == (None, "block")


def test_fingerprints_of_equal_and_edited_texts(spark):
    text = " ".join(f"the {a} {b} {c}" for a, b, c in zip(*(prose(s, 80).split() for s in (1, 2, 3))))
    half = text[:len(text) // 2]
    table = spark.createDataFrame([(text, text, half), (None, "", "the"), ("the " * 50_000, "x", "the " * 50_000)], "text string, same string, part string")
    rows = fingerprints.compare_texts(table, "text", ("same", "part")).collect()
    assert rows[0].near_same == 1.0 and 0.4 < rows[0].near_part < 0.6
    assert rows[1].near_same == 1.0 and rows[1].near_part == 0.0 and rows[2].near_same == 0.0 and rows[2].near_part == 1.0


def test_fingerprints_of_an_edited_list(spark):
    # Made up: a list without common words, whose second half gives way to prose with them.
    words = prose(1, 300).split()
    edited = "|".join(words[:150]) + " " + " ".join(f"the {word}" for word in prose(2, 150).split())
    table = spark.createDataFrame([("|".join(words), edited, prose(3, 300))], "text string, edited string, other string")
    row = fingerprints.compare_texts(table, "text", ("edited", "other")).first()
    assert row.near_edited > 0.1 and row.near_other < 0.05
