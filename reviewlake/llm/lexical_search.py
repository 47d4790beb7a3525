"""Ranked lexical search: the best documents for each query item by weighted term matches.

Terms are longest runs of ASCII letters, digits and non-ASCII characters; A-Z are lower-cased. A rare
term weighs more, a repeated one gains less each time, and long documents count their repeats for less.

Documents are reduced to their matches with the items' terms first. The search then works through them in
blocks. In a block, the terms that a document shares with an item form a bitmap, its presence mask, and all
documents with one mask share an upper bound: the sum, over the mask's terms, of the most that any document
of the block gains by the term. Masks are evaluated from the highest bound down, until the bound is below
the worst of the scores kept; the rest cannot rank. A task keeps the best rows per item over all its blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.storage import stored
from reviewlake.llm.words import hash_spans, lists, pieces, text_buffers, word_spans

# Items are searched for in blocks of about this many terms, which is what a task holds of them at a time.
QUERY_TERMS = 1 << 19
CELLS = 1 << 24
LENGTH_SHARE = 75
_NO_ID = np.iinfo(np.int64).max

# Bytes that end a term become spaces, so that terms are words of the mapped text.
_TERM_BYTES = np.full(256, 0x20, np.uint8)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    _TERM_BYTES[_low:_high] = np.arange(_low, _high)


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms of a text column in order, and for each text the index of its first term."""
    data, offsets = text_buffers(column)
    data = _TERM_BYTES[data]
    starts, ends, first = word_spans(data, offsets)
    return hash_spans(data, starts, ends), first


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        hashes, first = terms(piece.column("text"))
        found = [hashes[a:b].view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([piece.column("item_id"), lists(found, pa.int64())], names=["item_id", "terms"])


def _matches(vocabulary: np.ndarray):
    """Reduces documents to their number of terms and their counts of the terms in ``vocabulary``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, first = terms(piece.column("text"))
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            hit = np.flatnonzero(vocabulary[place] == hashes)
            owner = np.searchsorted(first, hit, "right") - 1
            keys, counts = np.unique(owner * len(vocabulary) + place[hit], return_counts=True)
            cuts = np.searchsorted(keys, np.arange(piece.num_rows + 1) * len(vocabulary))
            found = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x)) for x in (keys % len(vocabulary), counts)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(np.diff(first), pa.int64()), *found],
                names=["doc_id", "n", "terms", "counts"],
            )

    return run


@dataclass(frozen=True)
class Item:
    """An item's distinct terms, as places in the vocabulary, and what each is worth with its repeats."""

    number: int
    terms: np.ndarray
    worth: np.ndarray


class Best:
    """The highest-scoring documents of an item so far, equal scores by ascending id."""

    def __init__(self, limit: int):
        self.limit = limit
        self.rows = np.zeros((3, 0), np.int64)

    @property
    def floor(self) -> int:
        """The lowest score that can still enter."""
        return int(self.rows[0, -1]) if self.rows.shape[1] == self.limit else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, matched: np.ndarray) -> None:
        rows = np.concatenate((self.rows, np.stack((scores, ids, matched))[:, scores >= self.floor]), axis=1)
        self.rows = rows[:, np.lexsort((rows[1], -rows[0]))[: self.limit]]


def presence_masks(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of a table of terms by documents, as rows of bits, and the one of each document."""
    packed = np.packbits(present, axis=0).T
    words = np.zeros((len(packed), -(-packed.shape[1] // 8) * 8), np.uint8)
    words[:, : packed.shape[1]] = packed
    words = words.view(np.uint64)
    if words.shape[1] == 1:
        masks, group = np.unique(words[:, 0], return_inverse=True)
    else:
        masks, group = np.unique(words, axis=0, return_inverse=True)
    bits = np.unpackbits(masks.reshape(-1, words.shape[1]).view(np.uint8), axis=1)
    return bits[:, : len(present)], group.reshape(-1)


def search_block(item: Item, gains: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Adds the best documents of a block to ``best``; ``gains`` holds a row per term and a column per document."""
    own = gains[item.terms]
    masks, group = presence_masks(own > 0)
    bounds = masks.astype(np.int64) @ (item.worth * own.max(axis=1))
    waiting = bounds[group]
    order = np.argsort(-waiting, kind="stable")
    at, step = 0, 4 * best.limit
    while at < len(order) and waiting[order[at]] >= best.floor:
        chosen = order[at : at + step]
        found = own[:, chosen]
        best.add(item.worth @ found, ids[chosen], np.count_nonzero(found, axis=0))
        at, step = at + step, 2 * step


def _searched(items: list[Item], vocabulary_size: int, documents: int, total: int, limit: int):
    columns = max(1, CELLS // vocabulary_size)

    def gains(rows: pa.RecordBatch) -> np.ndarray:
        lengths, length_of = np.unique(rows.column("n").to_numpy(), return_inverse=True)
        m = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // total for n in lengths.tolist()], np.int64)
        found, counts = rows.column("terms"), rows.column("counts").flatten().to_numpy()
        owner = np.repeat(np.arange(rows.num_rows), found.value_lengths().to_numpy())
        out = np.zeros((vocabulary_size, rows.num_rows), np.int64)
        out[found.flatten().to_numpy(), owner] = 1_000_000_000 * counts // (1000 * counts + 8 * m[length_of][owner])
        return out

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(limit) for _ in items]
        for batch in batches:
            for at in range(0, batch.num_rows, columns):
                rows = batch.slice(at, columns)
                table, ids = gains(rows), rows.column("doc_id").fill_null(_NO_ID).to_numpy()
                for item, kept in zip(items, best, strict=True):
                    search_block(item, table, ids, kept)
        for item, kept in zip(items, best, strict=True):
            scores, ids, matched = kept.rows
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ids), item.number), pa.int64()),
                    pa.array(ids, mask=ids == _NO_ID),
                    pa.array(scores),
                    pa.array(matched),
                ],
                names=["item", "doc_id", "score", "n_matched"],
            )

    return run


def _search(docs: DataFrame, items: pa.Table, limit: int) -> DataFrame:
    spark = docs.sparkSession
    lengths = items.column("terms").combine_chunks().value_lengths().to_numpy()
    hashes = items.column("terms").combine_chunks().flatten().to_numpy().view(np.uint64)
    vocabulary, place = np.unique(hashes, return_inverse=True)
    matches = stored(docs.mapInArrow(_matches(vocabulary), "doc_id long, n long, terms array<long>, counts array<long>"), "term-matches")
    documents, total = matches.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    wanted = []
    for number, own in enumerate(np.split(place, np.cumsum(lengths)[:-1])):
        own, repeats = np.unique(own, return_counts=True)
        wanted.append(Item(number, own, weights[own] * repeats))
    found = matches.filter(F.size("terms") > 0).mapInArrow(
        _searched(wanted, len(vocabulary), documents, total, limit), "item long, doc_id long, score long, n_matched long"
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    names = spark.createDataFrame(list(enumerate(items.column("item_id").to_pylist())), "item long, item_id long")
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score", "n_matched")


def search(docs: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score, n_matched)``: the ``limit`` best of ``docs (doc_id, text, ...)`` for each row
    of ``items (item_id, text, ...)``.

    ``rank`` counts from 1, equal scores by ascending ``doc_id`` and a null one last; ``n_matched`` is the number of
    distinct terms that the document shares with the item. Only scores above 0 are returned. Null and empty
    texts have no terms: such documents match nothing and such items find nothing. Every row is a document or
    an item of its own, also where ids are null or repeated. Other columns are ignored.

    The search takes the items in blocks of about ``QUERY_TERMS`` terms, each against all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = stored(items.mapInArrow(_item_terms, "item_id long, terms array<long>").filter(F.size("terms") > 0), "item-terms")
    size = items.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    blocks = -(-size // QUERY_TERMS)
    place = F.pmod(F.xxhash64("item_id", "terms"), F.lit(max(1, blocks)))
    found = [items.filter(place == k).toArrow() for k in range(blocks)]
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long, n_matched long")
    for block in found:
        if block.num_rows:
            empty = empty.unionByName(_search(docs, block, limit))
    return empty
