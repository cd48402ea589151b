"""From raw documents to packed training sequences, one stored stage after the other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.common import read, stored
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.quality import quality_score, train_quality
from ledgerlake.llm.queries import QUALITY_CUT, TOXICITY_CUT
from ledgerlake.llm.similar_texts import without_near_duplicates
from ledgerlake.llm.toxicity import toxicity_score, train_toxicity


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on labelled ones, does not reject."""
    model = train_quality(docs, read(spark, sf_dir, "labels", "doc_id", "quality"))
    return docs.filter(quality_score(model) >= QUALITY_CUT)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on labelled ones, does not reject."""
    model = train_toxicity(docs, read(spark, sf_dir, "labels", "doc_id", "toxic"))
    return docs.filter(toxicity_score(model) < TOXICITY_CUT)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, placed in sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end=2)


STAGES = [("quality", good_quality), ("toxicity", not_toxic), ("near_duplicates", one_of_each), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under `sf_dir`; each but the last is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
