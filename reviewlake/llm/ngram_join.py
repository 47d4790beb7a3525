"""Documents that share most of their word n-grams: an exact Jaccard join by count vectors.

A document is the set of its distinct runs of ``width`` words. Two documents link when
``100 * shared >= percent * united``. The join runs in four steps:

1. *Cells.* Each set is cut into groups by hash. Linked sets differ in few n-grams, so among the first
   groups of each at least one is the same in both (:func:`shared_groups`). Sets with an equal group
   meet in the cell of the smallest document that has it; sets alone in all their groups link nothing.
   N-grams that many documents have, such as a phrase that a source puts under all its texts, come last
   in the order of groups, so they bring documents together only where little else is left of them.
2. *Sketches.* Few sets of a cell are alike. Short bitmaps of the sets, whose difference is never larger than that
   of the sets, tell which may be (:func:`near_groups`). Only those go on, each with its likes, and only
   their texts are sent to the search.
3. *Tree search.* A cell indexes its sets as points: how many n-grams fall into each of ``AXES`` hash
   ranges. Two sets share at most the sum, over all coordinates, of the smaller count, and the same sum
   against a page's largest counts bounds every set on it. :class:`CountTree` skips pages and points
   by that bound; the surviving pairs are counted exactly.
4. *Groups.* A set that is found linked leaves the search, so a cell yields at most one link per set,
   however many pairs link. Connected components of these links are the groups.

Documents with equal sets are represented by one of them. Cells above ``CELL_SHINGLES`` n-grams are
split into blocks and every pair of blocks is searched by a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.storage import stored
from reviewlake.llm.words import lists, mix, pieces, shingles, word_hashes
from reviewlake.operators.components import components

AXES = 64
PAGE = 32
CELL_SHINGLES = 1_000_000
GROUPED_FROM = 128
# An n-gram is common where this share of the documents read together have it, and this many of them.
COMMON_PERCENT = 1
COMMON_LEAST = 8
COMMON_KEPT = 100_000
# Bits of the shortest and the longest sketch, and the most sets of a cell whose sketches are compared.
SKETCH_BITS = 64, 1 << 16
SKETCHED_SETS = 4096


def shared_groups(found: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Keys of the leading groups of a sorted set of n-gram hashes, one of which any linked set has too.

    Small sets, and all sets at thresholds under 75, use each n-gram as its own group: of ``n`` elements in an order
    that is the same for all sets, the first ``n - ceil(percent * n / 100) + 1`` hold one of any linked set's own first
    ones. Larger sets are cut into equal hash ranges, several n-grams in each. The ranges depend on the power of
    two below the size; a set close to the next power also gives keys for that. Linked sets differ in at
    most ``n * (100 - percent) / percent`` elements, hence in as many ranges, and the number of ranges
    leaves more than that many occupied (short of a chance under 1e-15 per document).

    Groups that hold nothing but n-grams of the sorted array ``common`` come last in that order. Which n-grams are
    in it decides how many documents meet, never which links are found.
    """
    n = len(found)
    shared = np.zeros(n, dtype=bool)
    if len(common):
        shared = common[np.minimum(np.searchsorted(common, found), len(common) - 1)] == found
    single = np.concatenate((found[~shared], found[shared]))[: n + (-n * percent) // 100 + 1]
    if percent < 75:
        return single
    share = percent / 100
    needed = n * (100 - percent) // percent + 1
    out = [single] if n < GROUPED_FROM else []
    size = max(GROUPED_FROM, 1 << n.bit_length() - 1)
    uppers = [2 * size] if n >= GROUPED_FROM or n >= share * GROUPED_FROM else []
    if n >= max(GROUPED_FROM, share * 2 * size):
        uppers.append(4 * size)
    for upper in uppers:
        ranges = math.ceil(upper * 1.4 * (1 - share) / share)
        place = (found >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        first = np.argsort(np.logical_and.reduceat(shared, starts), kind="stable")[:needed]
        content = np.add.reduceat(mix(found), starts)[first]
        out.append(mix(content + place[starts][first] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(upper)))
    return np.concatenate(out)


def _often(sets: list[np.ndarray]) -> np.ndarray:
    """N-grams that at least ``COMMON_PERCENT`` of a batch of documents have, and no fewer than ``COMMON_LEAST``."""
    least = max(COMMON_LEAST, len(sets) * COMMON_PERCENT // 100)
    if len(sets) < least:
        return np.zeros(0, np.uint64)
    ordered = np.sort(np.concatenate(sets))
    return np.unique(ordered[least - 1 :][ordered[least - 1 :] == ordered[: len(ordered) - least + 1]])


def sketch(found: np.ndarray) -> bytes:
    """A bitmap with about one bit per n-gram: whether an odd number of them falls on it. N-grams of both sets fall
    on the same bits, so the bitmaps of two sets differ in no more bits than the sets differ in n-grams."""
    bits = min(max(SKETCH_BITS[0], 1 << len(found).bit_length()), SKETCH_BITS[1])
    places = (mix(found) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8), bitorder="little").tobytes()


def near_groups(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """For each set the first one that a chain of sets joins it with whose sketches allow a link; -1 where none does.

    A sketch of twice the bits is folded to compare it with a shorter one. Linked sets differ in size by no more than
    that where ``percent`` is at least 50.
    """
    lengths = np.array([len(s) for s in sketches])
    left, right = [], []
    for length in np.unique(lengths):
        own, longer = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        words = np.frombuffer(b"".join([sketches[k] for k in own]), np.uint64).reshape(len(own), -1)
        folded = np.frombuffer(b"".join([sketches[k] for k in longer]), np.uint64).reshape(len(longer), 2, words.shape[1])
        others, all_words = np.concatenate((own, longer)), np.concatenate((words, folded[:, 0] ^ folded[:, 1]))
        step = max(1, (1 << 20) // all_words.size)
        for at in range(0, len(own), step):
            apart = np.bitwise_count(words[at : at + step, None] ^ all_words).sum(axis=2, dtype=np.int64)
            most = (100 - percent) * (sizes[own[at : at + step], None] + sizes[others])
            a, b = np.nonzero((100 + percent) * apart <= most)
            a, b = own[a + at], others[b]
            left.append(a[a != b])
            right.append(b[a != b])
    left, right = np.concatenate(left), np.concatenate(right)
    group = np.arange(len(sizes))
    while (group[left] != group[right]).any():
        least = np.minimum(group[left], group[right])
        np.minimum.at(group, left, least)
        np.minimum.at(group, right, least)
        group = group[group]
    alone = np.ones(len(sizes), dtype=bool)
    alone[left] = alone[right] = False
    group[alone] = -1
    return group


class CountTree:
    """An R-tree over count vectors, searched by the bound of summed coordinate minima."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        axis = (np.concatenate(sets) >> np.uint64(58)).astype(np.int64)
        counts = np.bincount(owner * AXES + axis, minlength=len(sets) * AXES).reshape(-1, AXES)
        self.order = self._packed(counts)
        self.points = counts[self.order].astype(np.int32)
        starts = np.arange(0, len(sets), PAGE)
        sizes = self.sizes[self.order]
        self.corner = np.maximum.reduceat(self.points, starts)
        self.smallest, self.largest = np.minimum.reduceat(sizes, starts), np.maximum.reduceat(sizes, starts)

    def _packed(self, counts: np.ndarray) -> np.ndarray:
        """Rows in page order: halved again and again, by size first, then by the widest coordinate."""
        done, todo = [], [np.argsort(self.sizes, kind="stable")]
        while todo:
            rows = todo.pop()
            if len(rows) <= PAGE:
                done.append(rows)
                continue
            if len(rows) < len(counts) // 8:
                own = counts[rows]
                rows = rows[np.argsort(own[:, np.argmax(own.std(axis=0))], kind="stable")]
            half = max(1, len(rows) // 2 // PAGE) * PAGE
            todo += [rows[half:], rows[:half]]
        return np.concatenate(done)

    def _needed(self, size: int, other: np.ndarray) -> np.ndarray:
        return -(-self.percent * (size + other) // (100 + self.percent))

    def _reach(self, size: int) -> tuple[int, int]:
        return -(-self.percent * size // 100), 100 * size // self.percent

    def search(self, at: int, alive: np.ndarray) -> np.ndarray:
        """Living sets that may link with set ``at``; none that does is left out."""
        size = int(self.sizes[at])
        low, high = self._reach(size)
        point = self._point(at)
        open_pages = np.flatnonzero((self.largest >= low) & (self.smallest <= high))
        bound = np.minimum(self.corner[open_pages], point).sum(axis=1)
        open_pages = open_pages[bound >= self._needed(size, np.maximum(self.smallest[open_pages], low))]
        rows = (open_pages[:, None] * PAGE + np.arange(PAGE)).ravel()
        rows = rows[rows < len(self.order)]
        rows = rows[alive[self.order[rows]]]
        bound = np.minimum(self.points[rows], point).sum(axis=1)
        return self.order[rows[bound >= self._needed(size, self.sizes[self.order[rows]])]]

    def _point(self, at: int) -> np.ndarray:
        if not hasattr(self, "_place"):
            self._place = np.argsort(self.order)
        return self.points[self._place[at]]


def linked(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same sets as all links do: each linked node with the least of its group."""
    order = np.argsort(nodes, kind="stable")
    nodes, sets = nodes[order], [sets[k] for k in order]
    tree = CountTree(sets, percent)
    ends = np.cumsum(tree.sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    codes = [codes[e - n : e] for e, n in zip(ends, tree.sizes, strict=True)]
    own = np.zeros(max(c.max() for c in codes) + 1, dtype=bool)
    alive = np.ones(len(sets), dtype=bool)
    left, right = [], []
    for first in range(len(sets)):
        if not alive[first]:
            continue
        alive[first] = False
        waiting = [first]
        while waiting:
            at = waiting.pop()
            near = tree.search(at, alive)
            if not len(near):
                continue
            own[codes[at]] = True
            shared = np.array([np.count_nonzero(own[codes[k]]) for k in near])
            own[codes[at]] = False
            near = near[100 * shared >= percent * (tree.sizes[at] + tree.sizes[near] - shared)]
            alive[near] = False
            waiting += near.tolist()
            left += [nodes[first]] * len(near)
            right += nodes[near].tolist()
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def _described(width: int):
    """Size and digest of every set. The first row of each batch also lists the n-grams common in the batch."""
    none = np.zeros(0, np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = list(shingles(*word_hashes(piece.column("text")), width))
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array([len(s) for s in found], pa.int64()),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in found], np.uint64).view(np.int64)),
                    pa.array(np.array([mix(~s).sum(dtype=np.uint64) for s in found], np.uint64).view(np.int64)),
                    pa.array([sketch(s) for s in found], pa.binary()),
                    lists([_often(found).view(np.int64), *[none] * (len(found) - 1)], pa.int64()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "common"],
            )

    return run


def _keyed(width: int, percent: int, common: Broadcast):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = shingles(*word_hashes(piece.column("text")), width)
            keys = [shared_groups(s, percent, common.value).view(np.int64) if len(s) else s.view(np.int64) for s in found]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), lists(keys, pa.int64())], names=["node", "keys"]
            )

    return run


def _per_cell(column: str, answer: Callable[[pa.Table], pa.RecordBatch]):
    """Hands over the rows of each cell, which follow each other, and yields the answers. ``column`` is the widest."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []
        for piece in pieces(batches, column):
            keys = np.stack([piece.column(c).to_numpy() for c in ("pivot", "i", "j")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
                if held and tuple(keys[a]) != cell:
                    yield answer(pa.Table.from_batches(held))
                    held = []
                cell = tuple(keys[a])
                held.append(piece.slice(a, b - a))
        if held:
            yield answer(pa.Table.from_batches(held))

    return run


def _sketched(percent: int):
    """The sets of each cell that may link, under the least of their group."""

    def near(cell: pa.Table) -> pa.RecordBatch:
        nodes, sizes = cell["node"].to_numpy(), cell["n"].to_numpy()
        order = np.argsort(nodes, kind="stable")
        group = np.zeros(len(nodes), dtype=np.int64)
        if percent >= 50 and len(nodes) <= SKETCHED_SETS:
            sketches = cell["sketch"].to_pylist()
            group = near_groups(sizes[order], [sketches[k] for k in order], percent)
        kept = order[group >= 0]
        columns = nodes[order][group[group >= 0]], nodes[kept], sizes[kept]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["pivot", "node", "n"])

    return _per_cell("sketch", near)


def _searched(width: int, percent: int):
    """The links found among the texts of each cell."""

    def links(cell: pa.Table) -> pa.RecordBatch:
        found = shingles(*word_hashes(cell["text"].combine_chunks()), width)
        sets = {(n, s.tobytes()): (n, s) for n, s in zip(cell["node"].to_pylist(), found, strict=True) if len(s)}
        found = linked(np.array([n for n, _ in sets.values()]), [s for _, s in sets.values()], percent)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["a", "b"])

    return _per_cell("text", links)


def _cells(members: DataFrame) -> DataFrame:
    """``pivot, node, i, j``: the sets ``(pivot, node, n)`` of each cell; those of a large one once per pair of blocks."""
    blocks = members.groupBy("pivot").agg(F.ceil(F.sum("n") / CELL_SHINGLES).cast("int").alias("blocks"))
    members = members.select("pivot", "node").distinct().join(blocks, "pivot")
    members = members.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return members.select("pivot", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def _together(rows: DataFrame) -> DataFrame:
    """Rows of one cell in one partition, one after the other."""
    return rows.repartition("pivot", "i", "j").sortWithinPartitions("pivot", "i", "j")


def _common(sets: DataFrame) -> np.ndarray:
    """The ``COMMON_KEPT`` n-grams that are common in most batches, sorted."""
    often = sets.select(F.explode("common").alias("key")).groupBy("key").count()
    found = often.orderBy(F.desc("count"), "key").limit(COMMON_KEPT).select("key").toArrow()
    return np.sort(found.column("key").to_numpy().view(np.uint64))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs (doc_id, text, ...)``.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches, the row's own included.
    Null, empty and all-space texts have no n-grams and link nothing. A text of fewer than ``width`` words
    is one n-gram. Rows without a ``doc_id`` link nothing and get a null component; rows that share a
    ``doc_id`` count as one document with the links of each. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, common array<long>"
    sets = docs.mapInArrow(_described(width), schema)
    sets = stored(sets, "ngram-sets")
    common = docs.sparkSession.sparkContext.broadcast(_common(sets))
    sets = sets.drop("common")
    digest = ["n_shingles", "set_a", "set_b"]
    chosen = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(digest).agg(F.min("doc_id").alias("node"))
    chosen = stored(chosen, "ngram-nodes")

    keys = docs.filter("doc_id IS NOT NULL").mapInArrow(_keyed(width, percent, common), "node long, keys array<long>")
    sizes = chosen.groupBy("node").agg(F.sum("n_shingles").alias("n"))
    keys = keys.join(sizes, "node", "left_semi").select("node", F.explode("keys").alias("key"))
    cell = Window.partitionBy("key").orderBy("node")
    met = keys.select("node", F.first("node").over(cell).alias("pivot")).filter("pivot <> node").distinct()
    met = stored(met, "ngram-cells")
    members = met.unionByName(met.select("pivot", F.col("pivot").alias("node")).distinct()).join(sizes, "node")
    sketches = sets.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "sketch").filter("n > 0")
    near = _together(_cells(members).join(sketches, "node")).select("pivot", "i", "j", "node", "n", "sketch")
    near = stored(near.mapInArrow(_sketched(percent), "pivot long, node long, n long").distinct(), "ngram-near")
    texts = docs.withColumnRenamed("doc_id", "node").join(near.select("node").distinct(), "node", "left_semi")
    tasks = _together(_cells(near).join(texts, "node")).select("pivot", "i", "j", "node", "text")
    links = tasks.mapInArrow(_searched(width, percent), "a long, b long")
    several = sets.filter("n_shingles > 0").groupBy("doc_id").agg(F.min("set_a").alias("x"), F.max("set_a").alias("y"))
    several = sets.join(several.filter("x <> y"), "doc_id").join(chosen, digest)
    links = links.unionByName(several.select(F.col("doc_id").alias("a"), F.col("node").alias("b")))

    groups = components(links)
    named = chosen.join(groups, "node", "left").select(
        *digest, F.coalesce("component", "node").alias("component_id")
    )
    found = sets.join(named, digest, "left")
    alone = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", alone.alias("component_id"))
