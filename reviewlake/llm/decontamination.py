"""Finds the items of a benchmark inside documents, however long the documents are.

An item and a document are sets of word runs. A document leaks an item when it holds at least ``percent``
percent of the item's set. Similarity of whole sets is useless here, since an item fills only a small part
of a document, so the search is by containment:

1. *Sketches.* Items are partitioned by size, in powers of two. Each partition keeps so many of an item's
   least hashes that a document which leaks the item holds a known number of them: it can miss no more
   hashes of the sketch than of the whole set.
2. *Check.* For the few items whose sketch is found that far, all their runs are counted in the document.

The benchmark is read in blocks of bounded size. Each block goes to all tasks, which read whole texts, so
documents are never shuffled and a passage that many of them share costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.running import hash_bucket, running_total
from reviewlake.llm.storage import stored
from reviewlake.llm.words import lists, pieces, shingles, word_hashes

BLOCK_RUNS = 2_000_000
_BITS = 22


class ItemIndex:
    """The sets of a block of items and their sketches, looked up by hash."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], percent: int):
        self.ids, self.sets = ids, sets
        sizes = np.array([len(s) for s in sets])
        missing = sizes * (100 - percent) // 100
        largest = np.array([(1 << int(n).bit_length()) - 1 for n in sizes])
        length = np.minimum(sizes, 2 * (largest * (100 - percent) // 100) + 4)
        self.least_hits = length - missing
        self.least_shared = sizes - missing
        hashes = np.concatenate([s[:n] for s, n in zip(sets, length, strict=True)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], np.repeat(np.arange(len(sets)), length)[order]
        self.occupied = np.zeros(1 << _BITS, dtype=bool)
        self.occupied[hashes >> np.uint64(64 - _BITS)] = True

    def search(self, found: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(item, shared runs)`` for the items that a document's sorted set leaks."""
        near = found[self.occupied[found >> np.uint64(64 - _BITS)]]
        low, high = np.searchsorted(self.hashes, near, "left"), np.searchsorted(self.hashes, near, "right")
        low, counts = low[high > low], (high - low)[high > low]
        if not len(low):
            return
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        items, hits = np.unique(self.owners[np.repeat(low, counts) + steps], return_counts=True)
        for item in items[hits >= self.least_hits[items]].tolist():
            own = self.sets[item]
            place = np.minimum(np.searchsorted(found, own), len(found) - 1)
            shared = int(np.count_nonzero(found[place] == own))
            if shared >= self.least_shared[item]:
                yield item, shared


def _sets(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = [s.view(np.int64) for s in shingles(*word_hashes(piece.column("text")), width)]
            yield pa.RecordBatch.from_arrays([piece.column("item_id"), lists(found, pa.int64())], names=["item_id", "runs"])

    return run


def _indexes(items: DataFrame, width: int, percent: int) -> Iterator[ItemIndex]:
    """The benchmark's index in blocks of about ``BLOCK_RUNS`` runs."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    sets = items.mapInArrow(_sets(width), "item_id long, runs array<long>").filter("size(runs) > 0")
    sets = sets.withColumn("_hash", F.xxhash64("runs")).withColumn("_bucket", hash_bucket("_hash"))
    sets = running_total(stored(sets, "items"), [], "_bucket", ["_hash", "item_id"], F.size("runs"), "total")
    block = F.floor((F.col("total") - F.size("runs")) / BLOCK_RUNS)
    sets = stored(sets.select("item_id", "runs", block.alias("block")), "items")
    for number in range((sets.agg(F.max("block")).first()[0] or 0) + 1):
        rows = sets.filter(F.col("block") == number).select("item_id", "runs").toArrow()
        if rows.num_rows:
            runs = [np.array(r.values, dtype=np.int64).view(np.uint64) for r in rows.column("runs").combine_chunks()]
            yield ItemIndex(rows.column("item_id").to_pylist(), runs, percent)


def leaks(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, item_id, item_runs, shared_runs, containment)`` for each document and item it leaks.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored.
    An item of fewer than ``width`` words is one run: only a text of exactly these words leaks it. Null,
    empty and all-space texts leak nothing and are never leaked. Repeated rows are reported each.
    """
    schema = "doc_id long, item_id long, item_runs long, shared_runs long, containment double"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(items, width, percent):
        shared_index = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterable[pa.RecordBatch], block=shared_index) -> Iterator[pa.RecordBatch]:
            index = block.value
            for piece in pieces(batches):
                ids, rows = piece.column("doc_id"), []
                for k, own in enumerate(shingles(*word_hashes(piece.column("text")), width)):
                    for item, shared in index.search(own):
                        size = len(index.sets[item])
                        rows.append((ids[k].as_py(), index.ids[item], size, shared, shared / size))
                if rows:
                    kinds = [pa.int64()] * 4 + [pa.float64()]
                    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

        found = found.unionByName(docs.mapInArrow(run, schema))
    return found


def without_leaks(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that leak no item, with all their columns. See :func:`leaks`."""
    for index in _indexes(items, width, percent):
        shared_index = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterable[pa.RecordBatch], block=shared_index) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches):
                found = shingles(*word_hashes(piece.column("text")), width)
                yield piece.filter(pa.array([next(block.value.search(s), None) is None for s in found], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
