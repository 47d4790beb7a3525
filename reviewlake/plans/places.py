"""Business entries that name the same place in slightly different spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.components import components
from reviewlake.operators.spelling import close_texts
from reviewlake.sources.paths import stored


def same_place_groups(entries: DataFrame, edits: int = 2) -> DataFrame:
    """``entry_id, label, group_id, n_entries`` for every row of ``entries (entry_id, label)``.

    Entries whose labels differ by at most ``edits`` single characters are linked, and all that a chain of links
    joins form a group, named by its first ``entry_id``. Case and spaces count. A null label is linked with nothing.
    """
    entries = stored(entries.select("entry_id", "label"), "place-entries")
    labels = entries.filter("label IS NOT NULL").groupBy("label").agg(F.min("entry_id").alias("first_id"), F.count("*").alias("n"))
    labels = stored(labels, "place-labels")
    pairs = close_texts(labels, "label", edits)
    # All these tables grow with the entries, so none is broadcast.
    first = labels.select("label", "first_id").hint("merge")
    links = pairs.join(first.toDF("a", "first_a"), "a").join(first.toDF("b", "first_b"), "b")
    joined = components(links.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    named = labels.join(joined.hint("merge"), F.col("first_id") == F.col("node"), "left").select(
        "label", "n", F.coalesce("component", "first_id").alias("group_id")
    )
    sizes = named.groupBy("group_id").agg(F.sum("n").alias("n_entries"))
    found = entries.join(named.join(sizes.hint("merge"), "group_id").drop("n").hint("merge"), "label", "left")
    return found.select(
        "entry_id", "label", F.coalesce("group_id", "entry_id").alias("group_id"), F.coalesce("n_entries", F.lit(1)).alias("n_entries")
    )
