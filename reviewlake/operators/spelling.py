"""Texts that differ by a few characters: an exact edit-distance join.

A text is cut into ``edits + 3`` pieces. ``edits`` changes damage at most as many of them, so of any
``edits + 1`` pieces one is found unchanged in every close text, at nearly the same place. Each text is
entered under its ``edits + 1`` rarest pieces; pieces that many texts share, such as a city's name, are
left out. Texts that meet are compared by their exact edit distance.

A text has many keys, which Spark's estimate of sizes does not see: joins on keys ask for a sort-merge join, or else
the keys of all texts could be collected on Spark's driver for a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _start(length: Column, piece: Column, count: int) -> Column:
    """Where piece number ``piece`` of ``count`` begins, from 0, in a text of ``length`` characters."""
    return F.floor(length * piece / count).cast("int")


def _keys(texts: DataFrame, places: list[tuple[int, int, int]], count: int) -> DataFrame:
    """``t, key``: the parts of each text ``t`` that equal a piece of a text ``shorter`` characters shorter if that has
    piece ``piece`` moved by ``shift``, for all ``places (shorter, piece, shift)``. Keys name the piece and its text."""
    listed = F.array(*[F.struct(*map(F.lit, place)) for place in places])
    rows = texts.select("t", F.length("t").alias("n"), F.inline(listed).alias("shorter", "piece", "shift"))
    length = F.col("n") - F.col("shorter")
    rows = rows.withColumn("length", length).withColumn("start", _start(length, F.col("piece"), count))
    rows = rows.withColumn("size", _start(F.col("length"), F.col("piece") + 1, count) - F.col("start"))
    at = F.col("start") + F.col("shift")
    inside = rows.filter((F.col("length") >= 0) & (at >= 0) & (at + F.col("size") <= F.col("n")))
    return inside.select("t", F.xxhash64("length", "piece", F.substring("t", at + 1, F.col("size"))).alias("key"))


def close_texts(texts: DataFrame, text: str, edits: int = 2) -> DataFrame:
    """``a, b``: every two different values of ``text`` that at most ``edits`` insertions, deletions or
    replacements of single characters turn into each other; once per pair. Nulls take no part."""
    count = edits + 3
    distinct = texts.select(F.col(text).alias("t")).dropna().distinct()
    entered = _keys(distinct, [(0, piece, 0) for piece in range(count)], count)
    often = entered.groupBy("key").agg(F.count(F.lit(1)).alias("often"))
    rarest = entered.hint("merge").join(often, "key").groupBy("t").agg(F.sort_array(F.collect_list(F.struct("often", "key"))).alias("keys"))
    entered = rarest.select(F.col("t").alias("a"), F.explode(F.slice("keys", 1, edits + 1)["key"]).alias("key"))

    # A piece can't have moved further than the edits on both sides of it allow.
    places = [
        (shorter, piece, shift)
        for shorter in range(edits + 1)
        for piece in range(count)
        for shift in range(-((edits - shorter) // 2), (edits + shorter) // 2 + 1)
    ]
    met = entered.hint("merge").join(_keys(distinct, places, count).withColumnRenamed("t", "b"), "key")
    met = met.filter(F.levenshtein("a", "b", edits) > 0)
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
