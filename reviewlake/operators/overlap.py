"""Pairs of sets that overlap: an exact similarity join that counts rare items and looks frequent ones up.

Items that few sets hold bring few sets together, so the pairs that share them are simply counted. Items that many sets
hold would bring nearly all sets together. They are entered only where they decide: in sets so small, or so full of
frequent items, that these alone may make the overlap. How many frequent items a pair shares is looked up for the pairs
that can still reach the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators.numbering import numbered
from reviewlake.sources.paths import stored

_SLACK = 1e-9
# An item is frequent where more sets than this hold it.
FREQUENT = 200


def overlapping_sets(members: DataFrame, owner: str, item: str, threshold: float) -> DataFrame:
    """``a, b, n_shared, overlap`` for every two sets whose shared items are at least ``threshold`` of their union.

    A set is all distinct ``item`` values of one ``owner``; ``a`` comes before ``b`` in order. ``threshold`` is above 0 and
    at most 1. Rows with a null owner or item take no part.

    Items are placed in their sets by how many sets hold them, from counts per (set, count), so no set is ever
    sorted or gathered in one task. Pairs of set numbers are counted, not the names of the sets.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    members = stored(members.select(F.col(owner).alias("o"), F.col(item).alias("i")).dropna().distinct(), "set-members")
    owners = stored(numbered(members, "o", "s"), "set-numbers")
    spread = members.groupBy("i").agg(F.count(F.lit(1)).alias("holders"))
    held = stored(members.join(spread, "i").join(owners, "o").select("i", "s", "holders"), "set-items")
    by_rarity = Window.partitionBy("s").orderBy("holders").rowsBetween(Window.unboundedPreceding, -1)
    places = held.groupBy("s", "holders").agg(F.count(F.lit(1)).alias("here"))
    whole = Window.partitionBy("s")
    places = places.select(
        "s",
        "holders",
        F.sum("here").over(whole).alias("size"),
        F.sum(F.when(F.col("holders") > FREQUENT, F.col("here")).otherwise(0)).over(whole).alias("frequent"),
        (F.sum("here").over(whole) - F.coalesce(F.sum("here").over(by_rarity), F.lit(0))).alias("left"),
    )
    entries = stored(held.join(places.filter("holders > 1"), ["s", "holders"]), "set-entries")

    def met(entries: DataFrame, may_reach: Column) -> DataFrame:
        both = entries.alias("a").join(entries.alias("b"), (F.col("a.i") == F.col("b.i")) & (F.col("a.s") < F.col("b.s")) & may_reach)
        sizes, frequent = F.col("a.size") + F.col("b.size"), F.least("a.frequent", "b.frequent")
        return both.select(F.col("a.s").alias("a"), F.col("b.s").alias("b"), sizes.alias("sizes"), frequent.alias("frequent"))

    pair = ["a", "b", "sizes", "frequent"]
    alike = F.least("a.size", "b.size") >= threshold * F.greatest("a.size", "b.size") - _SLACK
    rare = met(entries.filter(F.col("holders") <= FREQUENT), alike).groupBy(pair).agg(F.count(F.lit(1)).alias("n"))
    rare = rare.filter((1 + threshold) * (F.col("n") + F.col("frequent")) >= threshold * F.col("sizes") - _SLACK)
    often = entries.filter(F.col("holders") > FREQUENT)
    most = (1 + threshold) * F.least("a.left", "b.left") >= threshold * (F.col("a.size") + F.col("b.size")) - _SLACK
    reaching = often.filter((1 + threshold) * F.col("left") >= threshold * (F.col("size") + 1) - _SLACK)
    others = met(reaching, most).distinct().withColumn("n", F.lit(0).cast("long"))
    pairs = stored(rare.unionByName(others).groupBy(pair).agg(F.sum("n").alias("n")), "set-pairs")

    looked_up = pairs.filter("frequent > 0").join(often.select(F.col("s").alias("a"), "i"), "a")
    found = looked_up.join(often.select(F.col("s").alias("b"), "i"), ["b", "i"]).groupBy("a", "b", "sizes").agg(F.count(F.lit(1)).alias("n"))
    shared = pairs.drop("frequent").unionByName(found).groupBy("a", "b", "sizes").agg(F.sum("n").alias("n_shared"))
    shared = shared.withColumn("overlap", F.col("n_shared") / (F.col("sizes") - F.col("n_shared"))).filter(F.col("overlap") >= threshold)
    named = shared.join(owners.toDF("one", "a"), "a").join(owners.toDF("other", "b"), "b")
    return named.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"), "n_shared", "overlap")
