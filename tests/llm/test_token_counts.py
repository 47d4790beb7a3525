import os
import random

import pytest

from reviewlake.llm import token_counts as tc

ODD = [None, "", " \n\t", "Hello, WORLD!!", "it's they'll ΣΑΣ ΟΔΟΣ", "naïve café é", "a<|endoftext|>b <|endoftext|>", "漢字かな 12345", "🙂🙃  x y", "x" * 3000]


@pytest.fixture
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def library_counts(path, texts):
    from tokenizers import Tokenizer

    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_neighbouring_texts_do_not_change_each_other(spark, path):
    rng = random.Random(6)
    marks = ["\u030c", "\u0301", "\u0327", "\u0345", "<|endof", "text|>", "<|endoftext|>", "\u00a0", " ", "İ", "ß", "ﬁ", "Σ", "Å"]
    texts = ["abc<|endof", "text|>def", "J\u030c", "j\u030c", "J\u030c j\u030c", "<|endof", "<|endoftext|>", "text|>"]
    texts += ["".join(rng.choice([*marks, *"JjWwTtYyEe12"]) for _ in range(rng.randrange(12))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0xD800), rng.randrange(0x300, 0x370)])) for _ in range(8)) for _ in range(2000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = [r.n_tokens for r in sorted(tc.token_counts(rows, path).collect())]
    assert found == library_counts(path, texts)


def test_counts_equal_the_tokenizer_library(spark, monkeypatch, path):
    texts = [*ODD, " ".join(t or "" for t in ODD) * 40]
    monkeypatch.setattr(tc, "CHUNK_BYTES", 1 << 12)
    rows = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = sorted(map(tuple, tc.token_counts(rows, path).collect()))
    expected = library_counts(path, [t or "" for t in texts])
    assert found == [(k, len((t or "").encode()), n) for k, (t, n) in enumerate(zip(texts, expected, strict=True))]
    assert tc.token_counts(rows.limit(0), path).collect() == []
