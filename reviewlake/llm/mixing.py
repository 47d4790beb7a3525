"""Mixing sources to target weights by weighted fair queueing.

Sources share a budget of words by weight; no source is repeated more than ``MOST_EPOCHS`` times, and what it
can't use goes to the others. Each source's documents queue in a shuffled order, once per epoch. The
virtual finish time of a queued document is the words its source has sent by then, divided by the
source's target: all sources reach their targets at the same virtual time. One order of all
queued documents by finish time, cut where the budget is spent, is the mix, and any prefix of it has
nearly the same proportions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.running import BUCKETS, hash_bucket, running_total
from reviewlake.llm.storage import stored

MOST_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float = 1.0) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes (source, size)``, one row per source.

    Sources in code point order, null last, take the weights in turn. A target is the source's weight
    times a common level, or ``MOST_EPOCHS`` times its size if that is less; the level is the one at which
    the targets add up to ``budget`` times all words. A source reaches its limit at a level of its own, so
    running sums over the sources by that level find the common one.
    """
    weight = F.array(*[F.lit(float(w)) for w in weights])
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("w", F.get(weight, F.pmod(turn, F.lit(len(weights)))))
    rows = rows.withColumn("most", F.col("source_size") * F.lit(float(MOST_EPOCHS)))
    everything, up_to = Window.partitionBy(), Window.orderBy(F.col("most") / F.col("w"), F.col("source"))
    rows = rows.select(
        "*",
        (F.sum("source_size").over(everything) * F.lit(float(budget))).alias("all"),
        F.sum("w").over(everything).alias("all_w"),
        F.sum("most").over(up_to).alias("sum_most"),
        F.sum("w").over(up_to).alias("sum_w"),
    )
    spent = F.col("sum_most") + F.col("most") / F.col("w") * (F.col("all_w") - F.col("sum_w"))
    rows = rows.withColumn("full", spent <= F.col("all"))
    left = F.col("all") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("w"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least(F.col("most"), F.col("w") * left / sharing))
    return rows.select("source", "source_size", target.alias("target"))


def mixing_plan(docs: DataFrame, weights: Sequence[float], budget: float = 1.0) -> DataFrame:
    """``(doc_id, source, text_hash, size, source_size, target, copies, finish_times)``: how often the mix takes each
    row, and when: one virtual finish time for each time that it is taken.

    ``size`` is the text's words; a null text has none. A queued document counts at the middle of its words,
    so a source ends within half a document of its target. Empty documents have no weight and are taken
    with their neighbours. Rows that are equal are queued one after the other.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64(F.col("text")).alias("text_hash"),
        word_count("text").alias("size"),
    )
    rows = stored(rows, "mix-sizes")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget)
    sources = stored(sources.withColumn("lane", F.xxhash64("source", F.col("source").isNull())), "mix-targets")
    rows = rows.withColumn("lane", F.xxhash64("source", F.col("source").isNull()))
    rows = rows.withColumn("_hash", F.xxhash64("doc_id", F.lit("mix"))).withColumn("_bucket", hash_bucket("_hash"))
    queued = running_total(rows, ["lane"], "_bucket", ["_hash", "doc_id", "text_hash"], F.col("size"), "sent")
    queued = queued.join(sources.drop("source"), "lane")
    sent = F.col("sent") - F.col("size") / 2
    times = F.array(*[(sent + F.lit(e) * F.col("source_size")) / F.col("target") for e in range(MOST_EPOCHS)])
    times = F.when(F.col("target") > 0, times).otherwise(F.array(F.lit(0.0)))
    queued = stored(queued.withColumn("times", times), "mix-queue")

    copies = queued.select("size", F.explode("times").alias("time")).filter("time < 2")
    copies = copies.withColumn("slice", F.floor(F.col("time") * BUCKETS).cast("int"))
    copies = running_total(copies, [], "slice", ["time", "size"], F.col("size"), "spent")
    all_words = queued.agg(F.sum("size")).first()[0] or 0
    within = F.col("spent") - F.col("size") / 2 <= F.lit(float(budget) * all_words)
    end = copies.filter(within).agg(F.max("time")).first()[0]
    taken = F.filter("times", lambda t: t <= F.lit(end if end is not None else 0.0))
    queue = ["doc_id", "source", "text_hash", "size", "source_size", "target"]
    return queued.select(*queue, F.size(taken).alias("copies"), taken.alias("finish_times"))


def mixed(docs: DataFrame, weights: Sequence[float], budget: float = 1.0, finish_time: str | None = None) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes it, with the columns of ``docs``.

    With ``finish_time``, a column of that name holds each row's virtual finish time; it replaces one of the same name.
    Sorted by it, every prefix of the rows has nearly the target proportions, so training can read them in that
    order and stop anywhere. Rows with equal ids, sources and texts are taken equally often, at the same times.
    """
    key = ["doc_id", "source", "text_hash"]
    plan = mixing_plan(docs, weights, budget).filter("copies > 0")
    most = F.max(F.struct("copies", "finish_times"))
    plan = plan.groupBy(F.struct(*key).alias("key")).agg(most["finish_times"].alias("times"))
    own = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64(F.col("text")).alias("text_hash"),
    )
    rows = docs.select(own.alias("own"), F.struct("*").alias("row"))
    taken = rows.join(plan, F.col("own").eqNullSafe(F.col("key"))).select("row", F.explode("times").alias("time"))
    if finish_time is None:
        return taken.select("row.*")
    return taken.select(F.col("row").withField(f"`{finish_time}`", F.col("time")).alias("row")).select("row.*")
