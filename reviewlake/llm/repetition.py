"""Quality rules on repetition: how many characters of a text lie inside repeated n-grams and lines.

Boilerplate, menus and text that a program got stuck on repeat themselves. Rolling hashes of several
n-gram lengths find every n-gram that a text holds twice or more; the characters of their words, each
counted once per length, are set against all characters of words. Long n-grams seldom repeat in
prose, so their limits are lower. Single words recur in all prose, so at length 1 only a word that
follows itself counts. Symbols in place of words have a limit of their own. Words keep their case here.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.words import hash_spans, lists, mix, pieces, text_buffers, word_spans

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
# Largest share, in percent, of a text's word characters that may lie inside repeated n-grams of each length.
LIMITS = {1: 30, 5: 30, 6: 28, 7: 26, 8: 24, 9: 22, 10: 20}
# Largest share, in percent, of a text's characters in copies of earlier lines, and of symbols to words.
LINE_LIMIT = 30
SYMBOL_LIMIT = 10

_CAPITAL = np.full(256, ord("0"), np.uint8)
_CAPITAL[65:91] = ord("1")
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS)] = True


def _cased_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans that tell A-Z from a-z: of the folded bytes and of where the capitals are."""
    return mix(hash_spans(data, starts, ends) + np.uint64(3) * hash_spans(_CAPITAL[data], starts, ends))


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring ``cuts``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[cuts])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def covered_words(hashes: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in an n-gram of ``length`` words that their own text (``owner``) holds twice or more,
    or, at length 1, equal the word before them."""
    count = len(hashes) - length + 1
    if count < 2:
        return np.zeros(len(hashes), dtype=bool)
    if length == 1:
        return np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])))
    keys = owner[:count] + np.uint64(1)
    for k in range(length):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    inside = owner[:count] == owner[length - 1 :]
    found = np.zeros(len(hashes), dtype=np.int8)
    found[:count][inside] = _repeated(mix(keys[inside]))
    steps = found.copy()
    steps[length:] -= found[:-length]
    return np.cumsum(steps, dtype=np.int8) > 0


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, first_byte_of_words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and text number of each line with a word that equals an earlier line of its text."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends -= data[ends - 1] == 0x0A if len(ends) else 0
    words = np.searchsorted(first_byte_of_words, ends) - np.searchsorted(first_byte_of_words, starts)
    starts, ends = starts[words > 0], ends[words > 0]
    owner = np.searchsorted(offsets, starts, "right") - 1
    keys = mix(_cased_hashes(data, starts, ends) + mix(owner.astype(np.uint64) + np.uint64(1)))
    later = np.ones(len(keys), dtype=bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return starts[later], ends[later], owner[later]


def _measured(lengths: tuple[int, ...]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, offsets = text_buffers(piece.column("text"))
            starts, ends, first = word_spans(data, offsets)
            heads = np.zeros(len(data) + 1, np.int64)
            np.cumsum((data & 0xC0) != 0x80, out=heads[1:])
            chars = heads[ends] - heads[starts]
            owner = np.repeat(np.arange(piece.num_rows, dtype=np.uint64), np.diff(first))
            hashes = _cased_hashes(data, starts, ends)
            covered = {n: covered_words(hashes, owner, n) for n in {WINDOW, *lengths}}
            from_, to, text = _repeated_lines(data, offsets, starts)
            line_chars = np.bincount(text, heads[to] - heads[from_], piece.num_rows).astype(np.int64)
            by_length = np.stack([_sums(chars * covered[n], first) for n in lengths], axis=1)
            numbers = [
                np.diff(first),
                _sums(chars, first),
                _sums(_SYMBOL[data], offsets),
                np.bincount(text, minlength=piece.num_rows),
                _sums(covered[WINDOW], first),
                line_chars,
                np.diff(heads[offsets]),
            ]
            columns = [*piece.columns[1:], *[pa.array(x, pa.int64()) for x in numbers], lists(list(by_length), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*piece.schema.names[1:], *_MEASURES, "repeated_chars"])

    return run


_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars", "n_chars")


def measures(docs: DataFrame, lengths: Iterable[int] = tuple(LIMITS)) -> DataFrame:
    """What the rules need to know of every row of ``docs (doc_id, text, ...)``; other columns are ignored.

    ``n_words``, ``word_chars`` (their code points), ``n_symbols`` (characters ``#*$%&|<>``), ``n_dup_lines``
    and ``dup_line_chars`` (lines with a word that equal an earlier line of the text), ``n_repeat_words``
    (words inside five-word runs that the text holds twice or more), ``n_chars``, and ``repeated_chars``: for
    each of ``lengths`` the word characters inside repeated n-grams. A null text counts as empty and has zeros
    throughout. Repeated rows are measured each by itself.
    """
    lengths = tuple(lengths)
    numbers = ", ".join(f"{name} long" for name in _MEASURES)
    rows = docs.select(F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("doc_id"))
    return rows.mapInArrow(_measured(lengths), f"doc_id long, {numbers}, repeated_chars array<long>")


def low_quality(
    limits: Mapping[int, int] = LIMITS, line_limit: int = LINE_LIMIT, symbol_limit: int = SYMBOL_LIMIT
) -> Column:
    """Whether a row of ``measures(docs, limits)`` breaks any of the limits. Texts without words don't."""
    rules = [100 * F.col("repeated_chars")[k] > limit * F.col("word_chars") for k, limit in enumerate(limits.values())]
    rules.append(100 * F.col("dup_line_chars") > line_limit * F.col("n_chars"))
    rules.append(100 * F.col("n_symbols") > symbol_limit * F.col("n_words"))
    return reduce(or_, rules)
