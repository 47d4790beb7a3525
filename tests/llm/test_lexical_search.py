import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from reviewlake.llm.lexical_search import presence_masks, search


def term_list(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in found]


def brute_force(docs, items, limit=10):
    counts = [(doc_id, Counter(term_list(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, own in counts:
            if not own:
                continue
            m = 25 + 75 * sum(own.values()) * n_docs // total
            score = 0
            for term in term_list(text):
                if own[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                    score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * m))
            if score > 0:
                scored.append((-score, math.inf if doc_id is None else doc_id, doc_id, len(set(term_list(text)) & set(own))))
        ranked = sorted(scored, key=lambda s: s[:2])[:limit]
        out += [(item_id, k, doc_id, -score, matched) for k, (score, _, doc_id, matched) in enumerate(ranked, 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("cells", [1 << 24, 2000])
def test_ranks_match_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr("reviewlake.llm.lexical_search.CELLS", cells)
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "abcdeéß" for b in ("x", "Y", "7", "zz", "ñ")]
    often = [1 / (k + 1) for k in range(len(vocabulary))]

    def text(length):
        return "".join(w + rng.choice([" ", "-", "_", ".\n", "\x00"]) for w in rng.choices(vocabulary, often, k=length))

    docs = [(5 * k % 701, text(rng.choice([1, 4, 30, 200]))) for k in range(400)]
    docs += [(900, None), (901, ""), (902, " --"), (None, "ax cx"), (903, "AX, cx"), (904, "ax cx"), (904, "ax cx"), (905, "ax " * 30000)]
    items = [(k, text(rng.choice([1, 3, 12, 90]))) for k in range(25)]
    items += [(50, None), (51, "?!"), (52, "unheard"), (None, "bx"), (53, "ax ax CX"), (53, " ".join(vocabulary) + " q".join(map(str, range(99))))]
    df = spark.createDataFrame([(a, b, 1) for a, b in docs], "doc_id long, text string, score long").repartition(5)
    found = search(df, spark.createDataFrame([(a, b, 1) for a, b in items], "item_id long, text string, rank int"))
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, items)


def test_many_items_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("reviewlake.llm.lexical_search.QUERY_TERMS", 5)
    docs = [(k, f"w{k % 7} v{k % 5} u{k}") for k in range(60)]
    items = [(k, f"w{k % 7} v{k % 3}") for k in range(9)]
    found = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 4)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, items, 4)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a")], "doc_id long, text string"), "long, text string"
    assert search(docs, spark.createDataFrame([], f"item_id {none}")).collect() == []
    assert search(spark.createDataFrame([], f"doc_id {none}"), docs.withColumnRenamed("doc_id", "item_id")).collect() == []


@pytest.mark.parametrize("terms", [1, 9, 64, 65, 200])
def test_masks_describe_each_document(terms):
    present = np.random.default_rng(terms).random((terms, 300)) < 0.02
    masks, group = presence_masks(present)
    assert (masks[group].T == present).all() and len(masks) == len({c.tobytes() for c in present.T})
