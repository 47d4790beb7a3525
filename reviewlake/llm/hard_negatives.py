"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

An anchor's positives are the rows of its own label with the highest inner products. Each opens a window of
scores, a share of its own, and the best rows of other labels inside the window are its hard negatives.

Scored pairs are shuffled by anchor and sorted within each partition by descending score, then id. A streaming
pass meets each anchor's positives first, opens their windows, gives the following negatives out to them and
closes a window once it is full or passed, so no anchor's rows are ever held together. Tasks send only
pairs that can still count: the best of their own rows for each window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.storage import stored
from reviewlake.sources.paths import new_work_dir

SCALE = 256
# Anchors are compared with all rows in blocks of about this many components, which is what a task holds of them.
BLOCK_COMPONENTS = 1 << 20
_PAIR = "anchor_id long, score long, negative boolean, id long"


@dataclass(frozen=True)
class Anchors:
    """A block of anchors: ids, labels and a matrix with a row for each, and the scores of their positives."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: list[np.ndarray] | None = None

    def scores(self, rows: np.ndarray, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Exact inner products of the chosen anchors with ``rows``."""
        own = self.vectors[chosen]
        if not own.size or not rows.size:
            return np.zeros((len(own), len(rows)), np.int64)
        largest = float(np.abs(own).max()) * float(np.abs(rows).max()) * own.shape[1]
        if largest < 2**53:
            return (own.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
        return own @ rows.T


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components: longer ones are cut, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width), np.int64)
    owner = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[owner[place < width], place[place < width]] = values[place < width]
    return out


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    if len(scores) > 4 * count:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))[:count]


class _Kept:
    """The first ``count`` rows of a list that grows batch by batch."""

    def __init__(self, count: int):
        self.count, self.scores, self.ids = count, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(self.scores) == self.count:
            near = scores >= self.scores[-1]
            scores, ids = scores[near], ids[near]
        if len(scores):
            scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
            order = _first(scores, ids, self.count)
            self.scores, self.ids = scores[order], ids[order]


def _pairs(anchor_ids: list[int], kept: list[_Kept], negative: bool) -> pa.RecordBatch:
    counts = [len(k.ids) for k in kept]
    scores = np.concatenate([k.scores for k in kept]) if kept else np.zeros(0, np.int64)
    ids = np.concatenate([k.ids for k in kept]) if kept else np.zeros(0, np.int64)
    columns = [np.repeat(np.array(anchor_ids, np.int64), counts), scores, np.full(len(ids), negative), ids]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "score", "negative", "id"])


def _positives(anchors: Anchors, count: int):
    """The task's best rows of each anchor's own label."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [_Kept(count) for _ in anchors.ids]
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            rows = _matrix(batch.column("vector"), anchors.vectors.shape[1])
            for label in np.intersect1d(labels, anchors.labels).tolist():
                own, same = np.flatnonzero(anchors.labels == label), labels == label
                for k, scores in zip(own, anchors.scores(rows[same], own), strict=True):
                    other = ids[same] != anchors.ids[k]
                    kept[k].add(scores[other], ids[same][other])
        yield _pairs(anchors.ids.tolist(), kept, False)

    return run


def _negatives(anchors: Anchors, count: int, band: tuple[int, int]):
    """The task's best rows of other labels inside the window of each positive; a row is sent once per anchor."""
    low, high = band

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [{p: _Kept(count) for p in set(scores.tolist())} for scores in anchors.positives]
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            rows = _matrix(batch.column("vector"), anchors.vectors.shape[1])
            for at in range(0, len(anchors.ids), 256):
                tile = anchors.scores(rows, slice(at, at + 256))
                for k, scores in enumerate(tile, at):
                    for p, best in kept[k].items():
                        inside = (scores >= -(-low * p // 100)) & (scores <= high * p // 100) & (labels != anchors.labels[k])
                        best.add(scores[inside], ids[inside])
        for anchor_id, windows in zip(anchors.ids.tolist(), kept, strict=True):
            found = sorted({pair for w in windows.values() for pair in zip(w.scores.tolist(), w.ids.tolist(), strict=True)})
            if found:
                joined = _Kept(len(found))
                joined.scores, joined.ids = np.array(found, np.int64).T
                yield _pairs([anchor_id], [joined], True)

    return run


def _mined(count: int, band: tuple[int, int]):
    """Reads sorted pairs and gives the negatives of each anchor out to the windows of its positives."""
    low, high = band

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for anchor_id, score, negative, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if not negative:
                    windows.append([row, score, 0])
                    continue
                windows = [w for w in windows if w[2] < count and 100 * score >= low * w[1]]
                for window in windows:
                    if 100 * score <= high * window[1]:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], row, window[1], score))
            columns = list(zip(*out, strict=True)) or [[]] * 6
            kinds = [pa.int32() if k == 2 else pa.int64() for k in range(6)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"],
            )

    return run


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``(vec_id, label, vector)``: the usable rows, each component ``x`` as ``floor(SCALE * x)``, one row per id."""
    value = F.col("embedding").cast("array<double>")
    usable = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (
        rows.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
        .filter(usable)
        .select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.struct(F.col("label").cast("long").alias("label"), F.transform(value, lambda x: F.floor(SCALE * x)).alias("vector")).alias("row"),
        )
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.label", "row.vector")
    )


def hard_negatives(
    rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, band: tuple[int, int] = (50, 95)
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows of ``rows
    (vec_id, embedding, label, ...)`` that fulfil ``is_anchor``, a condition on ``vec_id`` and ``label``.

    Each anchor has up to ``n_positives`` positives, and each of these up to ``n_negatives`` negatives whose score is
    within ``band``, in percent of the positive's. Higher scores come first, ties by smaller ``vec_id``. Rows
    with a null id, label or vector, or a component that is null, NaN or infinite take no part. An id that
    occurs several times is one row, the least by label and vector. Vectors of unequal length are compared
    over the components that both have. Scores are 64-bit integers. Other columns are ignored.
    """
    spark = rows.sparkSession
    rows = stored(whole_vectors(rows), "vectors")
    chosen = rows.filter(is_anchor)
    size = chosen.agg(F.coalesce(F.sum(F.size("vector") + 1), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_COMPONENTS)
    pairs = new_work_dir(spark, "scored-pairs")
    spark.createDataFrame([], _PAIR).write.parquet(pairs)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    for k in range(blocks):
        block = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).toArrow().combine_chunks()
        if not block.num_rows:
            continue
        vectors = block.column("vector").combine_chunks()
        width = int(vectors.value_lengths().to_numpy().max())
        ids = block.column("vec_id").to_numpy()
        anchors = Anchors(ids, block.column("label").to_numpy(), _matrix(vectors, width))
        positives = rows.mapInArrow(_positives(anchors, n_positives), _PAIR)
        positives = positives.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= n_positives).drop("n")
        positives = stored(positives, "positives")
        positives.write.mode("append").parquet(pairs)
        found = positives.select("anchor_id", "score").toArrow()
        owner, scores = found.column("anchor_id").to_numpy(), found.column("score").to_numpy()
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.stack((ids, ids + 1)))
        own = [scores[order[a:b]] for a, b in cuts.T]
        windows = Anchors(anchors.ids, anchors.labels, anchors.vectors, own)
        rows.mapInArrow(_negatives(windows, n_negatives, band), _PAIR).write.mode("append").parquet(pairs)
    return (
        spark.read.schema(_PAIR)
        .parquet(pairs)
        .repartition("anchor_id")
        .sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
        .mapInArrow(
            _mined(n_negatives, band),
            "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
        )
    )
