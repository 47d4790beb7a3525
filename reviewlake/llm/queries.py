"""The operators of this package with production settings, over the tables of a folder.

Each function takes ``(spark, tables_dir)`` and reads ``<tables_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import (
    conversations,
    decontamination,
    fingerprints,
    language_model,
    lexical_search,
    mixing,
    ngram_join,
    repeated_runs,
    repetition,
    sharding,
    token_counts,
    toxicity,
)
from reviewlake.sources.tables import read_table

MIX_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 2048
TOXIC_FROM = 0.3
MIN_WORDS = 10
MAX_REPEATED = 20


def _held_out(parts: int) -> Column:
    """One of ``parts`` equal folds of the documents, by a checksum of their ids, is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def ngram_jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word runs, by links and chains of links."""
    return ngram_join.similar_groups(read_table(spark, tables_dir, "documents"), width=4, percent=85)


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where 40 equal shards hold each document, and where it would lie with one shard more."""
    docs = read_table(spark, tables_dir, "documents")
    return sharding.shard_manifest(docs, sharding.even_tree(40), sharding.grown_tree(sharding.even_tree(40)))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 5, 2, 1 in turn takes."""
    plan = mixing.mixing_plan(read_table(spark, tables_dir, "documents"), MIX_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokens of each document, and whether it is longer than a context of ``CONTEXT_TOKENS``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts.token_counts(read_table(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they respond to an edit of the last quarter."""
    return fingerprints.edit_report(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score of each document, by a classifier that a quarter of the labels is kept from."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.filter(~_held_out(4)))
    scored = toxicity.with_scores(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        _held_out(4).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least 80% of the five-word runs of a benchmark item, with the item."""
    return decontamination.leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations as chat text, each once and in its longest logged form."""
    return conversations.rendered(read_table(spark, tables_dir, "conversations"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the line runs of 50 words or more that an earlier document or line has."""
    docs = repeated_runs.without_repeats(read_table(spark, tables_dir, "documents"))
    return docs.select("doc_id", "text", "removed_lines")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of all documents by a language model that a seventh of them is kept from."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_model.train(docs.filter(~_held_out(7)))
    return language_model.scores(docs, model).select(
        "doc_id",
        _held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are long enough and free of repetition, with the measures behind the verdict."""
    found = repetition.measures(read_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return found.withColumn("base_failed", failed).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~repetition.low_quality()).alias("kept"),
        "dup_line_chars",
        "repeated_chars",
    )
