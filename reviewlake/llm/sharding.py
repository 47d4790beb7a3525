"""Stable placement of documents in a weighted tree of regions, racks and shards.

A document goes down the tree by one draw per branch of each level: ``-ln(u) / weight``, with ``u`` from a hash of
the document's id and the branch, and the least draw wins. First the regions draw, then the racks of the
winning one, then its shards, so a row costs as many hashes as the levels on its way have branches. A branch weighs
what its shards weigh together.

A draw depends on nothing but its own branch. When a weight changes, documents therefore only move into or out
of the regions, racks and shards that hold it. A new shard with a region of its own (:func:`grown_tree`) takes
documents from all others and moves none between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.running import hash_bucket, running_total

ROW_OVERHEAD = 16


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks: int = 5) -> list[Shard]:
    """Shards 0 to ``shards - 1`` of equal weight, filling one rack and one region after the other."""
    return [Shard(n // (per_rack * racks), n // per_rack, n) for n in range(shards)]


def grown_tree(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one shard more, numbered after the last one, in a rack and a region of its own."""
    return [*tree, Shard(*(max((s[level] for s in tree), default=-1) + 1 for level in range(3)), weight)]


def _drawn(key: Column, level: str, branches: dict[int, float]) -> Column:
    """The branch with the least draw."""
    draws = []
    for branch, weight in branches.items():
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(branch)), 11)
        draw = -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(float(weight))
        draws.append(F.struct(draw.alias("draw"), F.lit(branch).alias("branch")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["branch"]


def with_shard(docs: DataFrame, tree: Sequence[Shard], name: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row, which depends on ``doc_id`` and the tree alone. Rows without a
    ``doc_id`` go to one shard, shards of weight 0 get nothing, and a column called ``name`` is replaced. Racks are
    numbered across all regions."""
    regions: dict[int, dict[int, dict[int, float]]] = {}
    for s in tree:
        if s.weight > 0:
            regions.setdefault(s.region, {}).setdefault(s.rack, {})[s.shard] = s.weight
    if not regions:
        raise ValueError("the tree has no shard with a positive weight")
    racks = {r: {k: sum(shards.values()) for k, shards in held.items()} for r, held in regions.items()}
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1).cast("long"))

    def among(parent: str, options: dict[int, Column]) -> Column:
        """The option of the branch chosen on the level above; the others are not computed."""
        return reduce(lambda rest, own: rest.when(F.col(parent) == own[0], own[1]), options.items(), F)

    rows = docs.withColumn("_region", _drawn(key, "region", {r: sum(held.values()) for r, held in racks.items()}))
    rows = rows.withColumn("_rack", among("_region", {r: _drawn(key, f"rack of {r}", held) for r, held in racks.items()}))
    shards = {k: _drawn(key, f"shard of {r}", own) for r, held in regions.items() for k, own in held.items()}
    return rows.withColumn(name, among("_rack", shards)).drop("_region", "_rack")


def shard_manifest(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """One row per document: where it lies now and where it would lie in the ``grown`` tree.

    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``size`` is the text's UTF-8 bytes plus
    ``ROW_OVERHEAD``; a null text has none and the checksum of an empty one. ``slot`` numbers the rows of
    a shard from 0 without gaps, in order of a hash of ``doc_id``. Repeated rows get slots of their own.
    Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.col("doc_id").cast("long")).alias("_hash"),
    )
    rows = with_shard(with_shard(rows, tree), grown, "grown_shard").withColumn("_bucket", hash_bucket("_hash"))
    # negative hashes are the upper half of a bucket's unsigned range, so plain order is right inside a bucket
    order = ["_hash", "doc_id", "text_crc32", "size"]
    rows = running_total(rows, ["shard"], "_bucket", order, F.lit(1), "slot")
    return rows.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        (F.col("slot") - 1).cast("long").alias("slot"),
        "grown_shard",
    )
