"""Turns raw documents into sharded training data.

``STAGES`` run one after the other. Each takes the documents that the stage before it kept and returns a
DataFrame, which is written as Parquet and read again before the next one starts, so a lost executor or a
restart never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import decontamination, mixing, ngram_join, sharding, toxicity
from reviewlake.llm.queries import MIX_WEIGHTS
from reviewlake.llm.storage import stored
from reviewlake.sources.tables import read_table

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject at the threshold of their language."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    own = docs.withColumnsRenamed({"toxicity": "_toxicity"})
    return toxicity.with_scores(own, model).filter(~toxicity.rejected(model)).drop("toxicity").toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows without an id, and rows whose id occurs again, are told apart by their text as well: equal rows are one
    document, others are documents of their own, named by a negative hash.
    """
    unclear = docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
    if unclear.isEmpty():
        copies = ngram_join.similar_groups(docs).filter("doc_id <> component_id").select("doc_id")
        return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    unclear = unclear.select(F.col("doc_id").alias("_unclear"))
    named = docs.join(unclear, F.col("doc_id").eqNullSafe(F.col("_unclear")), "left_semi")
    named = named.withColumn("_name", -F.abs(F.xxhash64("doc_id", "text") % (1 << 62)) - 1).dropDuplicates(["_name"])
    clear = docs.join(unclear, F.col("doc_id").eqNullSafe(F.col("_unclear")), "left_anti").withColumn("_name", F.col("doc_id"))
    rows = stored(clear.unionByName(named), "named-documents")
    groups = ngram_join.similar_groups(rows.select(F.col("_name").alias("doc_id"), "text"))
    copies = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("_name"))
    return rows.join(copies, "_name", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of all sources at their target weights takes them."""
    return mixing.mixed(docs, MIX_WEIGHTS)


def place_in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the shard that holds them."""
    return sharding.with_shard(docs, sharding.even_tree(SHARDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
