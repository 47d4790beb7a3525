"""A toxicity score from a small convolutional text classifier, trained with numpy.

A word's embedding is the sum of three rows of a hashed table: one for the word, two for its first bytes, so
inflected forms share what is learned. Filters that span one, two and three words run over the whole
text, each keeps its largest value, and a logistic layer turns these into a score between 0 and 1.
The language of a document is no input of the score. It only selects the threshold above which a
document is rejected, since a score may separate the classes at another value in each language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.words import hash_spans, pieces, text_buffers, word_spans

HEADS = (4, 6)
WIDTHS = (1, 2, 3)
TRAINING_ROWS = 12_000
TRAINING_BYTES = 48 << 20


def word_rows(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The embedding rows of every word, one row of indexes per word, and the first word of each text."""
    data, offsets = text_buffers(column)
    starts, ends, first = word_spans(data, offsets)
    hashes = [hash_spans(data, starts, ends)]
    hashes += [hash_spans(data, starts, np.minimum(ends, starts + n)) + np.uint64(n) for n in HEADS]
    return (np.stack(hashes, axis=1) >> np.uint64(20)).astype(np.int64) % buckets, first


@dataclass
class Classifier:
    """The weights of the classifier, and the rejection thresholds by language (``""`` for any other)."""

    buckets: int = 1 << 16
    size: int = 8
    filters: int = 8
    thresholds: dict[str, float] = field(default_factory=lambda: {"": 0.5})

    def __post_init__(self):
        rng = np.random.default_rng(7)
        self.table = rng.normal(0, 0.02, (self.buckets, self.size)).astype(np.float32)
        self.kernels = [rng.normal(0, 0.3, (w, self.size, self.filters)).astype(np.float32) for w in WIDTHS]
        self.shifts = np.zeros((len(WIDTHS), self.filters), np.float32)
        self.output = np.full(len(WIDTHS) * self.filters, 0.1, np.float32)
        self.bias = np.float32(-2)

    def _embedded(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embeddings with empty rows behind each text, and the span of windows of each text (one at least)."""
        gap = max(WIDTHS)
        counts = np.diff(first)
        starts = first[:-1] + gap * np.arange(len(counts))
        out = np.zeros((len(rows) + gap * (len(counts) + 1), self.size), np.float32)
        at = np.arange(len(rows)) + gap * np.repeat(np.arange(len(counts)), counts)
        out[at] = self.table[rows[:, 0]] + self.table[rows[:, 1]] + self.table[rows[:, 2]]
        return out, starts, starts + np.maximum(counts, 1)

    def _responses(self, embedded: np.ndarray, k: int) -> np.ndarray:
        length = len(embedded) - max(WIDTHS) + 1
        return sum(embedded[i : i + length] @ tap for i, tap in enumerate(self.kernels[k]))

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.maximum(pooled, 0) @ self.output + self.bias).astype(np.float64)))

    def scores(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        if len(first) < 2:
            return np.zeros(0)
        embedded, starts, ends = self._embedded(rows, first)
        spans = np.stack([starts, ends], axis=1).ravel()
        pooled = [np.maximum.reduceat(self._responses(embedded, k), spans)[::2] + self.shifts[k] for k in range(len(WIDTHS))]
        return self._probability(np.concatenate(pooled, axis=1))

    def fit(self, texts: list[tuple[np.ndarray, int]], epochs: int = 5, batch: int = 32, rate: float = 0.05) -> None:
        """Trains on ``(word rows, label)`` pairs by gradient steps scaled to each weight's past gradients."""
        self._start_from_odds(texts)
        rng = np.random.default_rng(11)
        past = [np.full_like(x, 1e-4) for x in (self.table, *self.kernels, self.shifts, self.output)]
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                self._step([texts[k] for k in order[at : at + batch]], past, rate)

    def _start_from_odds(self, texts: list[tuple[np.ndarray, int]]) -> None:
        """The first embedding dimension starts as how much likelier a toxic text holds the bucket."""
        share = min(max(np.mean([y for _, y in texts]), 0.01), 0.99)
        seen = np.zeros((2, self.buckets))
        for rows, label in texts:
            seen[label, np.unique(rows)] += 1
        odds = np.log((seen[1] + 10 * share) / (seen[0] + 10 * (1 - share)) * (1 - share) / share)
        self.table[:, 0] = odds / 4
        for kernel in self.kernels:
            kernel[:, 0, :] = np.abs(kernel[:, 0, :])

    def _step(self, texts: list[tuple[np.ndarray, int]], past: list[np.ndarray], rate: float) -> None:
        """One step. Only the window that gave a filter's largest value gets a gradient from it."""
        rows = np.concatenate([r for r, _ in texts])
        first = np.concatenate(([0], np.cumsum([len(r) for r, _ in texts])))
        label = np.array([y for _, y in texts], np.float32)
        embedded, starts, ends = self._embedded(rows, first)
        source = np.full((len(embedded), 3), -1)
        source[np.arange(len(rows)) + max(WIDTHS) * np.repeat(np.arange(len(texts)), np.diff(first))] = rows
        pooled, best = [], []
        for k in range(len(WIDTHS)):
            response = self._responses(embedded, k)
            top = np.stack([s + response[s:e].argmax(axis=0) for s, e in zip(starts, ends, strict=True)])
            best.append(top)
            pooled.append(np.take_along_axis(response, top, axis=0) + self.shifts[k])
        pooled = np.concatenate(pooled, axis=1)
        error = ((self._probability(pooled) - label) / len(texts)).astype(np.float32)
        back = np.where(pooled > 0, error[:, None] * self.output, 0)
        output = np.maximum(pooled, 0).T @ error
        self.bias -= np.float32(rate) * error.sum()
        into, amounts, shifts = [], [], np.zeros_like(self.shifts)
        for k, width in enumerate(WIDTHS):
            own = back[:, k * self.filters : (k + 1) * self.filters]
            window = best[k][:, :, None] + np.arange(width)
            kernel = np.einsum("bf,bfwd->wdf", own, embedded[window])
            into.append(source[window].reshape(-1, 3))
            amounts.append(np.einsum("bf,wdf->bfwd", own, self.kernels[k]).reshape(-1, self.size))
            shifts[k] = own.sum(axis=0)
            self._move(self.kernels[k], past[1 + k], kernel, rate)
        self._move(self.shifts, past[-2], shifts, rate)
        self._move(self.output, past[-1], output, rate)
        into, amounts = np.concatenate(into), np.concatenate(amounts)
        touched, place = np.unique(into[into[:, 0] >= 0], return_inverse=True)
        gradient = np.zeros((len(touched), self.size), np.float32)
        np.add.at(gradient, place.ravel(), np.repeat(amounts[into[:, 0] >= 0], 3, axis=0))
        past[0][touched] += gradient**2
        self.table[touched] -= rate * gradient / np.sqrt(past[0][touched])

    @staticmethod
    def _move(weights: np.ndarray, past: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        past += gradient**2
        weights -= rate * gradient / np.sqrt(past)

    def calibrate(self, scores: np.ndarray, labels: np.ndarray, langs: list[str]) -> None:
        """Sets each language's threshold in the middle of the values that give the best F1 there. A language
        with under 10 toxic examples takes the common threshold."""
        langs = np.array(langs)
        self.thresholds = {"": _best_threshold(scores, labels)}
        for lang in np.unique(langs[langs != ""]):
            own = langs == lang
            if labels[own].sum() >= 10:
                self.thresholds[str(lang)] = _best_threshold(scores[own], labels[own])


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    if not labels.any() or labels.all():
        return 0.5
    steps = np.linspace(0.02, 0.98, 97)
    hits = np.array([labels[scores >= s].sum() for s in steps])
    f1 = 2 * hits / (np.array([(scores >= s).sum() for s in steps]) + labels.sum())
    return float(steps[f1 >= f1.max() - 1e-9].mean())


def train(
    docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS, most_bytes: int = TRAINING_BYTES
) -> Classifier:
    """A classifier of ``docs (doc_id, text, lang)`` for ``labels (doc_id, toxic)``.

    Trains on at most ``most_rows`` labelled documents and ``most_bytes`` bytes of whole texts, taken in order of
    a hash of their ids. Texts that no longer fit are left out and later ones still taken; every fifth one
    taken is kept back to set the thresholds. Labels other than 0 and 1 and labels without a document are
    ignored. Without labels of both kinds the scores of all documents are the same.
    """
    known = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    known = known.orderBy(order, "doc_id").limit(most_rows)
    rows = docs.select("doc_id", "text", "lang").join(F.broadcast(known), "doc_id")
    sizes = rows.select("doc_id", order.alias("o"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("n")).toPandas()
    kept, left = [], most_bytes
    for (_, doc_id), size in sizes.groupby(["o", "doc_id"]).n.sum().items():
        if size <= left:
            kept.append(int(doc_id))
            left -= size
    model = Classifier()
    if not kept:
        return model
    spark = docs.sparkSession
    kept = spark.createDataFrame([(k,) for k in kept], "doc_id long")
    sample = rows.join(F.broadcast(kept), "doc_id").orderBy(order, "doc_id").toArrow().combine_chunks()
    sample_labels = sample.column("toxic").to_numpy().astype(np.int64)
    sets = []
    for piece in pieces(sample.to_batches()):
        found, first = word_rows(piece.column("text"), model.buckets)
        sets += [found[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
    back = np.arange(len(sets)) % 5 == 4
    if len(np.unique(sample_labels[~back])) < 2:
        return model
    model.fit([(sets[k], int(sample_labels[k])) for k in np.flatnonzero(~back)])
    held = [model.scores(sets[k], np.array([0, len(sets[k])]))[0] for k in np.flatnonzero(back)]
    langs = [sample.column("lang")[int(k)].as_py() or "" for k in np.flatnonzero(back)]
    model.calibrate(np.array(held), sample_labels[back], langs)
    return model


def with_scores(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with a last column ``toxicity``: the score of the whole text, null and empty texts included.
    A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            scores = shared.value.scores(*word_rows(piece.column("text"), shared.value.buckets))
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(scores)], names=[*piece.schema.names, "toxicity"])

    schema = docs.limit(0).withColumn("toxicity", F.lit(0.0)).schema
    return docs.mapInArrow(run, schema)


def rejected(model: Classifier) -> Column:
    """Whether a scored row is at or above the threshold of its language."""
    levels = F.create_map(*[F.lit(x) for pair in sorted(model.thresholds.items()) for x in pair])
    return F.col("toxicity") >= F.coalesce(levels[F.coalesce("lang", F.lit(""))], levels[F.lit("")])
