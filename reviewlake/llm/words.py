"""Words and word shingles of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a longest run of bytes other than the ASCII white space characters 0x20 and 0x09-0x0D;
A-Z are lower-cased first. Functions here run inside ``mapInArrow`` tasks. They read the UTF-8
buffers of a column directly, so no Python string is made per word, and they work through long
texts in blocks, so scratch memory does not grow with the longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19
PIECE_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers, so that sums and products become uniform hashes."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


def _powers(factor: int) -> np.ndarray:
    out = np.full(BLOCK + 1, factor, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


_VALUES, _UP, _DOWN = _byte_values(), _powers(_FACTOR), _powers(_INVERSE)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of at most ``limit`` text bytes, or one row where a text is longer."""
    for batch in batches:
        _, offsets = text_buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and the last one ends.
    A null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (one more at the end)."""
    word = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=word[1:-1])
    starts, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts[inner] = word[inner + 1]
    ends[inner - 1] = word[inner]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums of the byte values times growing powers; differences of them are hashes of spans."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _UP[: len(data)], out=out[1:])
    return out


def _long_word(data: np.ndarray) -> np.uint64:
    total = 0
    for at in range(0, len(data), BLOCK):
        total += int(_sums(data[at : at + BLOCK])[-1]) * pow(_FACTOR, at, 1 << 64)
    return np.uint64(total & _MASK)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, equal for equal bytes wherever they stand (A-Z as a-z)."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = int(np.searchsorted(ends, low + BLOCK, "right"))
        if to <= at:
            out[at] = _long_word(data[low : ends[at]])
            at += 1
            continue
        sums = _sums(data[low : ends[to - 1]])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * _DOWN[s]
        at = to
    return mix(out)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and for each text the index of its first word."""
    data, offsets = text_buffers(column)
    starts, ends, first = word_spans(data, offsets)
    return hash_spans(data, starts, ends), first


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words. A text with fewer words
    has its whole sequence as the only one; a text without words has none."""
    if len(hashes) >= width:
        joined = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
        for k in range(width):
            joined += hashes[k : k + len(joined)] * _UP[2 * k + 1]
        joined = mix(joined)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            found = np.sort(joined[a : b - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            short = (hashes[a:b] * _UP[1 : 2 * (b - a) : 2]).sum(dtype=np.uint64)
            yield mix(np.array([short ^ np.uint64(b - a)], dtype=np.uint64))
        else:
            yield hashes[:0]


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one numpy array per row."""
    ends = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum([len(a) for a in arrays], out=ends[1:])
    values = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values).cast(kind, safe=False))
