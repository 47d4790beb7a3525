"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.sources.paths import stored


def _least(links: DataFrame) -> DataFrame:
    """For each node of ``(u, v)`` rows the least of itself and its neighbours."""
    return links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is named by its least node.

    Nodes may be numbers or text. Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to the least node it knows. Links only ever turn into links to
    smaller nodes, so a hub with many links costs one row per link and no list of neighbours is ever built.
    Rounds grow with the logarithm of the longest chain. Links of a node to itself are ignored.
    """
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs = stored(pairs, "links")
    state = _state(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.filter("v > u").join(_least(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        tops = _least(both).filter("u <> m").select("u", F.col("m").alias("v"))
        merged = larger.unionByName(tops).filter("u <> v").distinct()
        least = merged.groupBy("u").agg(F.min("v").alias("m"))
        smaller = merged.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, state = state, _state(pairs)
        if state == before:
            break
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
