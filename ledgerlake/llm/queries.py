"""The text jobs over landed tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.byte_bpe import decoded, encode_documents, read_ranks
from ledgerlake.llm.chat import format_conversations, linear_messages, read_loss_text, read_turns
from ledgerlake.llm.common import fold, read, stored, whole_vectors
from ledgerlake.llm.fingerprints import compare_texts, fingerprint
from ledgerlake.llm.language_model import build_vocabulary, count_words, score_documents, train_model
from ledgerlake.llm.neighbours import nearest
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.quality import quality_score, train_quality
from ledgerlake.llm.similar_texts import near_duplicates
from ledgerlake.llm.spelling import spelling_variants
from ledgerlake.llm.top_scores import top_scores
from ledgerlake.llm.toxicity import toxicity_score, train_toxicity
from ledgerlake.llm.url_filter import UrlRule, judge_urls
from ledgerlake.llm.whitening import whiten

QUALITY_CUT = 0.3
TOXICITY_CUT = 0.5
SITE_RULES = [UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"),
              UrlRule("example.com/de/", "block"), UrlRule("org/fr/", "allow")]


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its quality score; documents that score under 0.3 are poor."""
    documents = read(spark, root, "documents", "doc_id", "text")
    model = train_quality(documents, read(spark, root, "labels", "doc_id", "quality"))
    return _scored(documents, quality_score(model), QUALITY_CUT)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its toxicity score; documents that score 0.5 or more are toxic."""
    documents = read(spark, root, "documents", "doc_id", "text")
    model = train_toxicity(documents, read(spark, root, "labels", "doc_id", "toxic"))
    return _scored(documents, toxicity_score(model), TOXICITY_CUT)


def _scored(documents: DataFrame, score: Column, cut: float) -> DataFrame:
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out")
    return (documents.select("doc_id", held_out, score.alias("score"))
            .withColumn("predicted", (F.col("score") >= cut).cast("int")))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document in pieces that fill sequences of 4096 tokens, with a checksum of the ids.

    `tokenizers` is the folder of public tokenizer files, by default $TOKENIZER_DIR.
    """
    documents = read(spark, root, "documents", "doc_id", "text")
    return pack_documents(documents, _tokenizer(tokenizers, "word_bpe_49k.json"), end=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's byte-level BPE ids, and the bytes decoded from them, as digests."""
    tokens = read_ranks(_tokenizer(tokenizers, "byte_bpe_50k.tiktoken"))
    encoded = encode_documents(read(spark, root, "documents", "doc_id", "text"), tokens)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded(tokens), 256).alias("decoded_sha256"))


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training, described by what reads back from it."""
    messages = linear_messages(conversations)
    formatted = format_conversations(messages)
    names = messages.select("conv_id", F.col("id").alias("leaf"))
    turns = read_turns(F.col("formatted"))
    loss = F.array_join(read_loss_text(F.col("formatted"), F.col("loss_spans")), "")
    whole = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.join(names, "leaf")
            .select("conv_id", F.size("loss_spans").cast("long").alias("n_turns"), whole.alias("whole"),
                    loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "n_turns", F.sha2(F.col("whole").cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's address with the verdict of the site rules or else of the character model."""
    judged = judge_urls(read(spark, root, "pages", "page_id", "url"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def compared_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts (doc_id, text), of their edited forms and of their successors.

    `texts` has the columns doc_id, text, edited and next.
    """
    compared = compare_texts(texts, "text", ("edited", "next"))
    return compared.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("text_signatures")).alias("fingerprint"),
        fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"), "near_edited", "near_next")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of each one whose vec_id is divisible by 20."""
    return nearest(read(spark, root, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability, by word counts and by the neural model."""
    documents = read(spark, root, "documents", "doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    training = documents.filter(~held_out)
    counts = stored(count_words(training))
    vocabulary = build_vocabulary(counts)
    scores = score_documents(documents, counts, vocabulary, train_model(training, vocabulary))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the component of near duplicates it belongs to."""
    return near_duplicates(read(spark, root, "documents", "doc_id", "text"))


def word_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every frequent word of the documents with the more usual spelling it may stand for."""
    return spelling_variants(read(spark, root, "documents", "doc_id", "text"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 8 leading components, in steps of 1/1024 moved to positive numbers."""
    steps = whole_vectors(read(spark, root, "embeddings", "vec_id", "embedding"), "x", 1024)
    return whiten(steps.withColumn("x", F.transform("x", lambda x: x + 100_000)))


def highest_scores(spark: SparkSession, root: str) -> DataFrame:
    """The 5 highest inner products of each embedding whose vec_id is divisible by 50, in steps of 1/256."""
    steps = whole_vectors(read(spark, root, "embeddings", "vec_id", "embedding"), "x", 256)
    return top_scores(steps, F.col("vec_id") % 50 == 0)
