"""Exact token counts of a byte-pair tokenizer by a finite-state transducer.

The tokenizer file's merge list is compiled into a deterministic transducer that reads a word one symbol at a
time. Among the tokens that end at a symbol exactly one may follow the last token of what stands before it;
the step to it emits one token more than that earlier point had. Longest tokens are short, so a step
looks back a bounded way and every prefix is read once. No merge is replayed over a text.

White space ends every word, whatever the transducer has read so far. A chunk of a text therefore maps any
state to the same outcome but for the word it cuts at either end: :class:`Chunk` holds these two pieces and the
count between them. Chunks compose associatively, and a text's count is the scan of its chunks.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reviewlake.llm.words import hash_spans, pieces, text_buffers, word_spans

CHUNK_BYTES = 1 << 20
REMEMBERED = 600_000
# The split pattern of the tokenizer file; a line feed stands between words here.
PIECES = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def _byte_letters() -> dict[str, int]:
    """The letters by which tokenizer files write bytes: visible Latin-1 characters stand for themselves, all
    others for the code points from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(rest)}


class Transducer:
    """Counts the tokens of words. Symbols are bytes; the last one of a word is raised by 256."""

    def __init__(self, definition: dict):
        model, end = definition["model"], definition["model"]["end_of_word_suffix"]
        if model["type"] != "BPE" or not end:
            raise ValueError("the tokenizer file must hold a byte-pair model with an end-of-word suffix")
        letters = _byte_letters()

        def symbols(token: str) -> str:
            bare = token.removesuffix(end)
            text = "".join(chr(letters[c]) for c in bare)
            return text[:-1] + chr(ord(text[-1]) + 256) if bare != token else text

        self.special = [t["content"].encode() for t in definition["added_tokens"]]
        self.merges = {tuple(map(symbols, pair)): rank for rank, pair in enumerate(model["merges"])}
        tokens = {a + b for a, b in self.merges} | {chr(k) for k in range(512)}
        #: Every ending of a token, and whether it is a token itself.
        self.endings = {t[k:]: False for t in tokens for k in range(len(t))} | dict.fromkeys(tokens, True)
        self.following: dict[tuple[str, str], bool] = {}

    def _follows(self, before: str, token: str) -> bool:
        """Whether the merges leave ``before`` and ``token`` as they are when they stand side by side."""
        parts = list(before + token)
        while len(parts) > 1:
            ranks = [self.merges.get(pair, len(self.merges)) for pair in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == len(self.merges):
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [before, token]

    def counts(self, words: list[bytes]) -> list[int]:
        """The number of tokens of each word of the split pattern. ``words`` must be sorted: a word goes on from
        the state that it shares with the word before it."""
        endings, following = self.endings, self.following
        previous, last, emitted, out = "", [""], [0], []
        for word in words:
            text = word[:-1].decode("latin-1") + chr(word[-1] + 256)
            shared = 0
            for a, b in zip(previous, text, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], emitted[shared + 1 :]
            previous = text
            for end in range(shared + 1, len(text) + 1):
                start = end - 1
                while True:
                    token = text[start:end]
                    if endings[token]:
                        before = last[start]
                        fits = not before or following.get((before, token))
                        if fits is None:
                            if len(following) >= REMEMBERED // 2:
                                following.clear()
                            fits = following[before, token] = self._follows(before, token)
                        if fits:
                            last.append(token)
                            emitted.append(emitted[start] + 1)
                            break
                    start -= 1
            out.append(emitted[-1])
        return out


def _word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes by which counts of words are remembered. A-Z count as a-z, which changes no token of an ASCII word. With
    other characters it may, as a letter and a mark after it can be one character in one case only."""
    keys, wide = hash_spans(data, starts, ends), data >= 0x80
    if wide.any():
        before = np.append(0, np.cumsum(wide))
        mixed = np.flatnonzero(before[ends] > before[starts])
        capitals = ((data >= 65) & (data <= 90)).view(np.uint8)
        keys[mixed] += np.uint64(3) * hash_spans(capitals, starts[mixed], ends[mixed])
    return keys


class Chunk(NamedTuple):
    """What a stretch of text does: the word pieces it opens and ends with, and the tokens between them. A chunk
    without white space has its bytes in ``head`` and no ``tail``."""

    head: bytes
    count: int = 0
    tail: bytes | None = None


class TokenCounter:
    """Counts tokens of whole texts, remembering the counts of words it has met."""

    def __init__(self, definition: dict):
        self.transducer = Transducer(definition)
        self.words: dict[int, int] = {}
        self.parts: dict[str, int] = {"\n": 0}

    def _special_marked(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The texts with each special string, which is one token wherever it stands inside a text, as a word of
        0xFF bytes. These never occur in UTF-8 text."""
        raw, marked = data.tobytes(), None
        for special in self.transducer.special:
            at = raw.find(special)
            while at >= 0:
                end = at + len(special)
                inside = np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, end - 1, "right")
                if inside:
                    marked = data.copy() if marked is None else marked
                    marked[at:end] = 0xFF
                    marked[[at, end - 1]] = 0x20
                at = raw.find(special, end if inside else at + 1)
        return data if marked is None else marked

    def _spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token counts of all white-space separated words of some texts, and each text's first word."""
        data = self._special_marked(data, offsets)
        raw = data.tobytes()
        starts, ends, first = word_spans(data, offsets)
        hashes, at, place = np.unique(_word_keys(data, starts, ends), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        known = self.words
        missing = [k for k, key in enumerate(keys) if key not in known]
        if missing:
            if len(known) + len(missing) > REMEMBERED:
                known.clear()
                missing = range(len(keys))
            spans = zip(starts[at].tolist(), ends[at].tolist(), strict=True)
            spans = list(spans)
            words = [raw[spans[k][0] : spans[k][1]] for k in missing]
            known.update(zip((keys[k] for k in missing), self._counts(words), strict=True))
        return np.array([known[key] for key in keys], dtype=np.int64)[place], first

    def _counts(self, words: list[bytes]) -> list[int]:
        special = b"\xff"
        text = b"\n".join(b"" if w.startswith(special) else w for w in words).decode("utf-8")
        # Capital sigma is lowered on its own: str.lower() would look at its neighbours.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        found, parts = PIECES.findall(text), self.parts
        missing = {part for part in found if part not in parts}
        if len(parts) + len(missing) > REMEMBERED // 2:
            parts.clear()
            parts["\n"] = 0
            missing = set(found) - {"\n"}
        missing = sorted(part.encode() for part in missing)
        parts.update(zip((m.decode() for m in missing), self.transducer.counts(missing), strict=True))
        out, total = [], 0
        for part in found:
            if part == "\n":
                out.append(total)
                total = 0
            else:
                total += parts[part]
        out.append(total)
        return [1 if w.startswith(special) else n for w, n in zip(words, out, strict=True)]

    def _count(self, data: bytes) -> int:
        counts, _ = self._spans(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        return int(counts.sum())

    def chunk(self, data: np.ndarray) -> Chunk:
        """The outcome of a chunk that may begin and end inside a word."""
        space = np.flatnonzero((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
        if not len(space):
            return Chunk(data.tobytes())
        head, tail = data[: space[0]], data[space[-1] + 1 :]
        return Chunk(head.tobytes(), self._count(data[space[0] : space[-1]].tobytes()), tail.tobytes())

    def compose(self, left: Chunk, right: Chunk) -> Chunk:
        """The outcome of two chunks that follow each other."""
        if left.tail is None:
            return Chunk(left.head + right.head, right.count, right.tail)
        if right.tail is None:
            return Chunk(left.head, left.count, left.tail + right.head)
        return Chunk(left.head, left.count + right.count + self._count(left.tail + right.head), right.tail)

    def long_text(self, data: np.ndarray) -> int:
        """The tokens of a text read in chunks, whose outcomes are composed pairwise."""
        found = [self.chunk(data[k : k + CHUNK_BYTES]) for k in range(0, len(data), CHUNK_BYTES)]
        while len(found) > 1:
            pairs = zip(found[::2], found[1::2], strict=False)
            found = [self.compose(a, b) for a, b in pairs] + found[len(found) // 2 * 2 :]
        return self._count(found[0].head) + found[0].count + self._count(found[0].tail or b"")

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and tokens of every text."""
        data, offsets = text_buffers(column)
        sizes = np.diff(offsets)
        if len(sizes) == 1 and sizes[0] > CHUNK_BYTES:
            return sizes, np.array([self.long_text(data)])
        counts, first = self._spans(data, offsets)
        return sizes, np.diff(np.append(0, np.cumsum(counts))[first])


_COUNTERS: dict[int, TokenCounter] = {}


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every row of ``docs (doc_id, text, ...)``.

    ``tokenizer_path`` is a tokenizer definition in JSON, readable where the job is started. Counts are those of
    the whole text without begin, end or padding tokens; null and empty texts have none.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        content = source.read()
    shared, key = docs.sparkSession.sparkContext.broadcast(content), hash(content)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _COUNTERS:  # kept while the worker process lives, over all its tasks
            _COUNTERS.clear()
            _COUNTERS[key] = TokenCounter(json.loads(shared.value))
        for piece in pieces(batches, limit=8 * CHUNK_BYTES):
            sizes, counts = _COUNTERS[key].counts(piece.column("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
