"""Document fingerprints by consistent weighted sampling.

A text is a bag of word pairs, each weighted by how often it occurs. Each of the samples of a fingerprint
picks one pair of the bag and a level of its weight, by gamma-distributed draws that depend on nothing but the
pair. Two texts pick the same with a probability equal to the generalised Jaccard similarity of
their bags (the summed smaller weights over the summed larger ones), so the share of equal samples
estimates it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.storage import stored
from reviewlake.llm.words import mix, pieces, text_buffers, word_hashes

SAMPLES = 64
_BLOCK = 1024
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_LANES = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))[:, None] | np.uint64(1)


def _uniforms(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers between 0 and 1 from the halves of each 64-bit hash."""
    halves = bits.view(np.uint32).reshape(*bits.shape, 2).astype(np.float32)
    halves += np.float32(0.5)
    halves *= np.float32(2**-32)
    return halves[..., 0], halves[..., 1]


def _draws(terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The draw of each term (column) in each sample (row) and the level of its weight behind it.

    ``weights`` are logarithms. The gamma variates come from hashes of the whole term and the sample, so
    different terms have different draws, however many a text has.
    """
    bits = terms * _LANES
    bits ^= bits >> np.uint64(32)
    bits *= _FACTOR
    bits ^= bits >> np.uint64(32)
    a, b = _uniforms(bits)
    steps = -np.log(a * b)
    bits *= _FACTOR
    bits ^= bits >> np.uint64(32)
    a, b = _uniforms(bits)
    draws = np.log(-np.log(a * b) + np.float32(1e-30))
    bits *= _FACTOR
    offsets = (bits >> np.uint64(40)).astype(np.float32) * np.float32(2**-24)
    levels = np.floor(weights / steps + offsets)
    draws -= steps * (levels - offsets + 1)
    return draws, levels


def samples(column: pa.Array) -> np.ndarray:
    """A row of ``SAMPLES`` 16-bit samples for each text. Texts without words have only zeros."""
    hashes, first = word_hashes(column)
    out = np.zeros((len(column), SAMPLES), np.uint16)
    if not len(hashes):
        return out
    after = np.append(hashes[1:], np.uint64(0))
    after[first[1:][first[1:] > first[:-1]] - 1] = 0
    pairs = mix(hashes * np.uint64(3) + mix(after))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        pairs[a:b].sort()
    new = np.ones(len(pairs), dtype=bool)
    new[1:] = pairs[1:] != pairs[:-1]
    new[first[:-1][first[:-1] < len(pairs)]] = True
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(pairs)))
    terms, weights = pairs[starts], np.log(counts).astype(np.float32)
    bounds = np.searchsorted(starts, first)
    full = np.flatnonzero(np.diff(bounds))
    least = np.full((SAMPLES, len(column)), np.inf, np.float32)
    chosen = np.zeros((SAMPLES, len(column)), np.int64)
    row = np.arange(SAMPLES)
    for at in range(0, len(terms), _BLOCK):
        draws, _ = _draws(terms[at : at + _BLOCK], weights[at : at + _BLOCK])
        to = at + draws.shape[1]
        for k in range(np.searchsorted(bounds, at, "right") - 1, np.searchsorted(bounds, to)):
            a, b = max(bounds[k], at), min(bounds[k + 1], to)
            if a < b:
                place = draws[:, a - at : b - at].argmin(axis=1)
                found = draws[row, a - at + place]
                chosen[:, k] = np.where(found < least[:, k], a + place, chosen[:, k])
                least[:, k] = np.minimum(found, least[:, k])
    chosen = np.take(chosen, full, axis=1)
    levels = _draws(terms[chosen], weights[chosen])[1].astype(np.int64).view(np.uint64)
    out[full] = (mix(terms[chosen] + mix(levels)) >> np.uint64(48)).astype(np.uint16).T
    return out


def as_text(found: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal strings, four digits per sample."""
    return [row.astype(">u2").tobytes().hex() for row in found]


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """``docs`` with a last column ``fingerprint`` of the whole text; a null text counts as empty and a column
    of that name is replaced."""
    docs = docs.drop("fingerprint")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = pa.array(as_text(samples(piece.column("text"))), pa.string())
            yield pa.RecordBatch.from_arrays([*piece.columns, found], names=[*piece.schema.names, "fingerprint"])

    return docs.mapInArrow(run, docs.limit(0).withColumn("fingerprint", F.lit("")).schema)


def _characters(data: np.ndarray, count: int) -> int:
    """How many bytes the first ``count`` code points of UTF-8 text take."""
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    return int(heads[count]) if count < len(heads) else len(data)


def _compared(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """The report of every text but the last, which only serves as the next one of the text before it."""
    data, offsets = text_buffers(texts)
    spans = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    lengths, edited = [], []
    for own, following in zip(spans, spans[1:], strict=False):
        count = int(np.count_nonzero((own & 0xC0) != 0x80))
        lengths.append(count)
        kept = own[: _characters(own, count - count // 4)]
        edited.append(kept.tobytes() + following[: _characters(following, count // 4)].tobytes())
    before, after = samples(texts), samples(pa.array(edited, pa.binary()))
    return pa.RecordBatch.from_arrays(
        [
            ids[:-1],
            pa.array(lengths, pa.int64()),
            pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()),
            pa.array(as_text(before[:-1]), pa.string()),
            pa.array(as_text(after), pa.string()),
            pa.array((before[:-1] == after).mean(axis=1)),
            pa.array((before[:-1] == before[1:]).mean(axis=1)),
        ],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


_REPORT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports on a sorted partition. Its first and last document are passed on with their texts."""

    def edge(row: pa.RecordBatch, last: bool) -> pa.RecordBatch:
        nothing = [pa.nulls(1, kind) for kind in (pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2)]
        return pa.RecordBatch.from_arrays([row.column(0), *nothing, pa.array([last]), row.column(1)], names=names)

    names = [*[c.split()[0] for c in _REPORT.split(",")], "last", "text"]
    previous = None
    for piece in pieces(batches):
        ids, texts = piece.column("doc_id"), piece.column("text")
        if previous is None:
            yield edge(piece.slice(0, 1), False)
        else:
            ids = pa.concat_arrays([previous.column(0), ids])
            texts = pa.concat_arrays([previous.column(1), texts])
        previous = piece.slice(piece.num_rows - 1)
        found = _compared(ids, texts)
        rest = [pa.nulls(found.num_rows, pa.bool_()), pa.nulls(found.num_rows, pa.string())]
        yield pa.RecordBatch.from_arrays([*found.columns, *rest], names=names)
    if previous is not None:
        yield edge(previous, True)


def edit_report(docs: DataFrame) -> DataFrame:
    """How fingerprints of ``docs (doc_id, text, ...)`` respond to an edit and to another document.

    The edit replaces the last quarter of a text's characters by as many first ones of the next document in
    order of ``doc_id`` (after the last the first). Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint`` and the likeness of the fingerprint to the edited text's and to the next
    document's. Null texts count as empty. Documents without a ``doc_id`` come first; those with the same
    one follow each other by text.

    Documents are range-partitioned by id, so neighbours meet in one task; the first and last document of
    each partition, two rows per task, are matched afterwards.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    found = stored(rows.mapInArrow(_neighbours, f"{_REPORT}, last boolean, text string"), "fingerprints")
    edges = found.filter("last IS NOT NULL").select("doc_id", "text", "last")
    order = Window.orderBy("doc_id", "last")
    following = F.coalesce(F.lead("text").over(order), F.first("text").over(order))
    open_ends = edges.withColumn("following", following).filter("last").select("doc_id", "text", "following")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, own, following = (batch.column(c).slice(k, 1) for c in range(3))
                yield _compared(pa.concat_arrays([ids, ids]), pa.concat_arrays([own, following]))

    closed = found.filter("last IS NULL").drop("last", "text")
    return closed.unionByName(open_ends.mapInArrow(run, _REPORT))
