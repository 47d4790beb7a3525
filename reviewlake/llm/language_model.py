"""Scores documents by a recurrent language model and by plain word frequencies.

The model predicts a text word by word, then its end. A word's probability has two factors. The recurrent
network (:mod:`reviewlake.llm.recurrent`) predicts the word's symbol from all words before it: frequent words
are symbols of their own, others share the symbol of their first bytes. Within a symbol words are as likely
as they are frequent in the training documents, with one count added to each and one left for unknown words,
so the probabilities of all words add up to one.

Word counts and the network's weights cover all training documents. The most frequent words go to every task;
the others are joined by word. One task starts the network on about ``START_BYTES`` of whole documents, or on half
of a smaller corpus. All others follow in ``ROUNDS`` rounds: each task trains the network on its own documents, then
the tasks' weights are averaged, group by group where there are many.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import deepcopy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.recurrent import SYMBOLS, GatedNetwork
from reviewlake.llm.storage import stored
from reviewlake.llm.words import hash_spans, lists, pieces, text_buffers, word_spans

START_BYTES = 4 << 20
ROUNDS = 2
TASK_BYTES = 16 << 20
AVERAGED = 64
SENT_WORDS = 1 << 17
OWN_SYMBOLS = 96
PREFIX_BYTES = 3
PIECE = 16 << 20
BATCH_SYMBOLS = 1 << 21


class WordTable(NamedTuple):
    """The most frequent words: sorted hashes, their training counts, and their symbols (-1: by first bytes)."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and shared symbol of every word, and the first word of each text. Symbol 0 is the end of a text."""
    data, offsets = text_buffers(column)
    starts, ends, first = word_spans(data, offsets)
    heads = hash_spans(data, starts, np.minimum(ends, starts + PREFIX_BYTES))
    shared = 1 + OWN_SYMBOLS + (heads >> np.uint64(32)).astype(np.int64) % (SYMBOLS - 1 - OWN_SYMBOLS)
    return hash_spans(data, starts, ends), shared, first


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, limit=PIECE):
        hashes, shared, _ = _words(piece.column("text"))
        words, at, counts = np.unique(hashes, return_index=True, return_counts=True)
        columns = [pa.array(words.view(np.int64)), pa.array(shared[at]), pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "shared", "n"])


class LanguageModel(NamedTuple):
    """What scoring needs: all word counts, totals, the frequent words, the size of each symbol and the network."""

    counts: DataFrame
    documents: int
    tokens: int
    distinct: int
    table: WordTable
    symbol_sizes: np.ndarray
    network: GatedNetwork


def _sequences(column: pa.Array, table: WordTable) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts with their ends, each text's first one, the words' hashes and places in ``table`` (-1: rare)."""
    hashes, shared, first = _words(column)
    place = np.minimum(np.searchsorted(table.words, hashes), len(table.words) - 1)
    place = np.where(table.words[place] == hashes, place, -1) if len(table.words) else np.full(len(hashes), -1)
    own = np.append(table.symbols, -1)[place]
    count = np.diff(first)
    out = np.zeros(len(hashes) + len(count), np.int64)
    out[np.arange(len(hashes)) + np.repeat(np.arange(len(count)), count)] = np.where(own >= 0, own, shared)
    return out, first + np.arange(len(first)), hashes, place


def _trained(docs: DataFrame, table: WordTable, network: GatedNetwork) -> GatedNetwork:
    """``network`` after every task has trained it on its own texts: the mean of their weights by symbols learned."""
    sent = docs.sparkSession.sparkContext.broadcast((table, network))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, before = sent.value
        own, waiting = deepcopy(before), []

        def learn() -> None:
            if own.learned:
                own.fit(waiting, epochs=1, least_windows=1, rate=0.003)
            else:
                own.fit(waiting)

        for piece in pieces(batches, limit=PIECE):
            found, first, _, _ = _sequences(piece.column("text"), table)
            waiting += [found[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            if sum(map(len, waiting)) >= BATCH_SYMBOLS:
                learn()
                waiting.clear()
        if waiting:
            learn()
        if own.learned > before.learned:
            weights = [pa.array([w.tobytes()], pa.binary()) for w in own.weights.values()]
            learned = pa.array([own.learned - before.learned])
            yield pa.RecordBatch.from_arrays([learned, *weights], names=["learned", *own.weights])

    schema = ", ".join(["learned long", *[f"{k} binary" for k in network.weights]])
    found = stored(docs.select("text").mapInArrow(run, schema), "network-weights")
    tasks = found.count()
    while tasks > AVERAGED:
        tasks = -(-tasks // AVERAGED)
        found = stored(found.repartition(tasks).mapInArrow(_averaged, schema), "network-weights")
    mean = next(_averaged(found.toArrow().to_batches()), None)
    if mean is None:
        return network
    after = deepcopy(network)
    after.learned += mean.column("learned")[0].as_py()
    after.weights = {k: _weights(mean, k, 0).reshape(w.shape) for k, w in network.weights.items()}
    return after


def _weights(rows: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return np.frombuffer(rows.column(name)[row].as_py(), np.float32)


def _averaged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row in place of all: the sum of ``learned`` and the mean of each weight by it. Without rows none."""
    learned, sums, names = 0, {}, []
    for batch in batches:
        names = batch.schema.names[1:]
        for row, own in enumerate(batch.column("learned").to_pylist()):
            learned += own
            for name in names:
                sums[name] = sums.get(name, 0) + own * _weights(batch, name, row).astype(np.float64)
    if learned:
        means = [pa.array([(sums[name] / learned).astype(np.float32).tobytes()], pa.binary()) for name in names]
        yield pa.RecordBatch.from_arrays([pa.array([learned]), *means], names=["learned", *names])


def train(docs: DataFrame, start_bytes: int = START_BYTES) -> LanguageModel:
    """A model of ``docs (doc_id, text, ...)``. Null texts count as empty; without documents every word is unknown."""
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = docs.select("text").mapInArrow(_counted, "word long, shared long, n long")
    counts = stored(found.groupBy("word").agg(F.min("shared").alias("shared"), F.sum("n").alias("n")), "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(SENT_WORDS).toArrow().combine_chunks()
    words, sizes = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    symbols = np.where(np.arange(len(words)) < OWN_SYMBOLS, np.arange(len(words)) + 1, -1)
    order = np.argsort(words)
    table = WordTable(words[order], sizes[order], symbols[order])

    documents, length = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    symbol_sizes = np.ones(SYMBOLS)
    symbol_sizes[0] += documents + 1
    tokens, distinct = documents, int(documents > 0)
    for shared, n, kinds in counts.groupBy("shared").agg(F.sum("n"), F.count(F.lit(1))).collect():
        symbol_sizes[shared] += n + kinds
        tokens, distinct = tokens + n, distinct + kinds
    shared_by = top.column("shared").to_numpy()[:OWN_SYMBOLS]
    np.subtract.at(symbol_sizes, shared_by, sizes[:OWN_SYMBOLS] + 1)
    np.add.at(symbol_sizes, symbols[:OWN_SYMBOLS], sizes[:OWN_SYMBOLS] + 1)

    start = min(0.5, start_bytes / max(1, length))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    network = _trained(docs.filter(place < start).repartition(1), table, GatedNetwork())
    for k in range(ROUNDS):
        low, high = (start + (1 - start) * n / ROUNDS for n in (k, k + 1))
        own = docs.filter((place >= low) & (place < high if k < ROUNDS - 1 else F.lit(True)))
        network = _trained(own.coalesce(1 + length // TASK_BYTES), table, network)
    return LanguageModel(counts, documents, tokens, distinct, table, symbol_sizes, network)


def scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` of every row of ``docs (doc_id, text, ...)``.

    Tokens are the words of the whole text and its end. ``score`` is the model's log10 probability of the text,
    ``base_score`` that of independent words with one added to each count. Null texts are empty: their only
    token is the end. Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.table, model.symbol_sizes, model.network))
    end_known, end = int(model.documents > 0), float(np.log10(model.documents + 1))
    schema = "doc_id long, row long, n_tokens long, known long, counted double, network double, rare array<long>"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, symbol_sizes, network = sent.value
        for piece in pieces(batches, limit=PIECE):
            symbols, first, hashes, place = _sequences(piece.column("text"), table)
            count = np.diff(first) - 1
            owner, known = np.repeat(np.arange(len(count)), count), place >= 0
            frequent = np.bincount(owner[known], np.log10(table.counts[place[known]] + 1), minlength=len(count))
            spread = np.append(0, np.cumsum(np.log10(symbol_sizes)[symbols]))[first]
            rare = hashes[~known].view(np.int64)
            cuts = np.append(0, np.cumsum(np.bincount(owner[~known], minlength=len(count))))
            columns = [
                piece.column("doc_id"),
                piece.column("row"),
                pa.array(count + 1),
                pa.array(np.bincount(owner[known], minlength=len(count)) + end_known),
                pa.array(frequent + end),
                pa.array(network.log_likelihoods(symbols, first) / np.log(10) - np.diff(spread)),
                lists([rare[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(run, schema), "text-scores")
    rare = found.select("row", F.explode("rare").alias("word")).join(model.counts, "word")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    found = found.drop("rare").join(rare, "row", "left").withColumn("counted", F.col("counted") + F.coalesce("more", F.lit(0.0)))
    return found.select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("counted") - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (F.col("counted") + F.col("network")).alias("score"),
    )
