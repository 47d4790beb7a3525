"""The production queries over a small folder of made-up tables, column by column against plain Python."""

import re
import zlib

import pytest

from reviewlake.llm import queries

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    texts = [None, "", "too short", "a b c d e " * 9, "| ".join(f"w{k}" for k in range(60)), "long " * 2100]
    texts += [" ".join(("vile" if k % 2 else "kind") + str(j * k % 37) for j in range(20 + k)) for k in range(60)]
    docs = [(k, text, "en", f"s{k % 4}", len(text or "")) for k, text in enumerate(texts)]
    labels = [(k, 1, k % 2) for k in range(6, len(texts))]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, {k: text or "" for k, text in enumerate(texts)}


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts == 2


def word_list(text):
    return re.findall(f"[^{SPACE}]+", text)


def test_toxicity_scores(spark, folder):
    root, texts = folder
    rows = queries.toxicity_scores(spark, root).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) and r.held_out == fold(r.doc_id, 4)


def test_language_model_scores(spark, folder):
    root, texts = folder
    rows = queries.language_model_scores(spark, root).collect()
    learned = [w.lower() for k, text in texts.items() if not fold(k, 7) for w in [*word_list(text), "\n"]]
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*word_list(texts[r.doc_id]), "\n"]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (fold(r.doc_id, 7), len(tokens), len(learned))
        assert r.n_known == sum(w.lower() in learned for w in tokens) and r.score <= 0


def test_source_mix(spark, folder):
    root, texts = folder
    rows = queries.source_mix(spark, root).collect()
    sizes = {k: len(word_list(text)) for k, text in texts.items()}
    taken = dict.fromkeys({r.source for r in rows}, 0)
    for r in rows:
        assert r["size"] == sizes[r.doc_id] and r.taken in {n * r["size"] for n in range(4)}
        assert r.source_size == sum(n for k, n in sizes.items() if k % 4 == r.doc_id % 4)
        taken[r.source] += r.taken
    assert sum(r["size"] for r in rows) == sum(sizes.values())
    assert all(abs(taken[r.source] - r.target) <= 2100 for r in rows)


def test_quality_verdicts(spark, folder):
    root, texts = folder
    rows = {r.doc_id: r for r in queries.quality_verdicts(spark, root).collect()}
    assert set(rows) == set(texts)
    assert [rows[k].base_failed for k in range(6)] == [True, True, True, True, False, True]
    assert not any(rows[k].kept for k in range(6)) and rows[20].kept
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in rows.values())


def test_shard_placement(spark, folder):
    root, texts = folder
    rows = queries.shard_placement(spark, root).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        k: (len(text.encode()) + 16, zlib.crc32(text.encode())) for k, text in texts.items()
    }
    assert all(0 <= r.shard < 40 and r.grown_shard in (r.shard, 40) and r.law == "key" for r in rows)
