"""Each stage of the corpus pipeline on the documents that the stage before it kept."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "alpha beta gamma delta river stone cloud green quick house light water north".split()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up texts: poor ones are shouted, toxic ones have words with the stem "zork", and
    each document from 1000 on is a near copy of the one 1000 before it."""
    rng, texts, labels = random.Random(7), {}, []
    for i in range(600):
        poor, toxic = i % 4 == 0, i % 5 == 0
        words = [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(60)]
        if toxic:
            for _ in range(6):
                words[rng.randrange(60)] = "zork" + rng.choice(["ing", "ed", "er", "ish", "y"])
        text = " ".join(words)
        texts[i] = text.upper() + "!!" if poor else text
        labels.append((i, int(not poor), int(toxic)))
    texts |= {1_000 + i: f"{texts[i]} more" for i in range(200)}
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, f"site{i % 3}") for i, text in texts.items()] + [(5_000, None, None), (5_001, "", "site1")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_takes_out_what_it_is_for(spark, corpus, tmp_path):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = [{row.doc_id for row in docs.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, corpus)
        assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids = [row.doc_id for row in docs.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= kept[-1]
        kept.append(set(ids))
    everything, good, polite, single = ({i for i in ids if i < 5_000} for ids in kept)

    poor = {i for i in everything if i % 1_000 % 4 == 0}
    assert len(good & poor) <= 0.05 * len(poor) and len(good - poor) >= 0.95 * len(everything - poor)
    toxic = {i for i in good if i % 1_000 % 5 == 0}
    assert len(polite & toxic) <= 0.1 * len(toxic) and len(polite - toxic) >= 0.95 * len(good - toxic)
    copies = {i for i in polite if i >= 1_000 and i - 1_000 in polite}
    assert len(copies) > 100 and single == polite - copies

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, corpus).toPandas()
    assert set(pieces["doc_id"]) == kept[-1]
    assert (pieces.groupby("doc_id")["length"].sum() == pieces.groupby("doc_id")["doc_tokens"].first()).all()
