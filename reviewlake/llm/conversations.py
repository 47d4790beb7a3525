"""Renders logged conversations as training text, each as its longest snapshot.

Chat logs often store a conversation again after every exchange, so most rows repeat the start of a longer log.
Each turn gets a rolling hash of all turns up to it. A conversation whose last hash is the hash of an
earlier turn elsewhere is the start of a longer one and is dropped by an anti-join; of equal conversations
one stays. Only what is left is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.running import running_totals
from reviewlake.llm.storage import stored

PART_TURNS = 1024
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _rolling(turns: DataFrame) -> DataFrame:
    """``turns`` with ``n``, ``a`` and ``b``: how many turns there are up to each, and two hashes of them."""
    for name, seed in (("a", 1), ("b", 2)):
        value = F.xxhash64(F.lit(seed), "turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
        turns = turns.withColumn(f"_{name}", value.cast("decimal(20,0)"))
    return running_totals(turns, ["conv_id"], "part", ["turn", "_a", "_b"], {"n": F.lit(1), "a": F.col("_a"), "b": F.col("_b")})


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that neither start a longer one nor repeat one with a smaller id.

    ``turns`` has the columns that :func:`_turns` gives. Hot conversations are spread over parts, and both
    sides of the anti-join hold each hash once, so common openings and copies meet as single rows.
    """
    rolled = stored(_rolling(turns).select("conv_id", "n", "a", "b"), "turn-prefixes")
    ends = rolled.groupBy("conv_id").agg(F.max(F.struct("n", "a", "b")).alias("end")).select("conv_id", "end.*")
    wholes = ends.groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    inner = rolled.join(ends.select("conv_id", F.col("n").alias("last")), "conv_id").filter("n < last")
    return wholes.join(inner.select("n", "a", "b").distinct(), ["n", "a", "b"], "left_anti").select("conv_id")


def _turns(rows: DataFrame, part_turns: int) -> DataFrame:
    """The distinct turns that have a place in a conversation, and the part of it that they belong to."""
    rows = rows.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"),
    )
    rows = rows.filter("conv_id IS NOT NULL AND turn IS NOT NULL").distinct()
    return rows.withColumn("part", F.floor(F.col("turn") / part_turns))


def rendered_turn(role: Column, text: Column) -> Column:
    """One message between its markers. Markers inside a message are split by a space, so they can't end it."""

    def plain(c: Column) -> Column:
        return F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))

    return F.concat(F.lit(OPEN), plain(role), F.lit("\n"), plain(text), F.lit(CLOSE + "\n"))


def rendered(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """``(conv_id, part, n_turns, text)``: the longest snapshot of every conversation as marked-up text.

    Conversations are rendered in parts: part ``k`` holds the turns numbered from ``k * part_turns`` up to the next
    part. ``part_turns`` bounds what one row and one task hold of a conversation, however long it is.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Two conversations share a
    start when their turns agree in number, role and text. A turn logged twice counts once; turns of one
    number follow each other by a hash. Null roles and texts are rendered empty. Turns without a
    conversation or a number have no place and are left out.
    """
    turns = stored(_turns(turns, part_turns), "turns")
    parts = turns.select("conv_id", "part").distinct().join(maximal_conversations(turns), "conv_id")
    message = F.struct(
        "turn", F.xxhash64(F.lit(1), "role", "text").alias("h"), rendered_turn(F.col("role"), F.col("text")).alias("m")
    )
    whole = turns.join(parts, ["conv_id", "part"]).groupBy("conv_id", "part")
    whole = whole.agg(F.count(F.lit(1)).alias("n_turns"), F.sort_array(F.collect_list(message)).alias("m"))
    return whole.select("conv_id", "part", "n_turns", F.array_join("m.m", "").alias("text"))
