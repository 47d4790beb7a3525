import random

from reviewlake.llm import decontamination


def runs(text, width=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_leaks_match_brute_force_in_one_block_and_in_many(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(300)]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [(k, " ".join(prose(rng.choice([3, 5, 9, 30, 70])))) for k in range(30)] + [(90, None), (91, " "), (92, "One two")]
    docs = [(0, None), (1, ""), (2, "one TWO"), (3, "one two three")]
    for k in range(10, 90):
        words, passage = prose(400), rng.choice(items[:30])[1].split()
        for _ in range(rng.randrange(4)):
            passage[rng.randrange(len(passage))] = "changed"
        words[100:100] = passage
        docs.append((k, " ".join(words)))
    expected = []
    for doc_id, text in docs:
        for item_id, item in items:
            own = runs(item)
            if own and len(own & runs(text)) * 100 >= 80 * len(own):
                expected.append((doc_id, item_id, len(own), len(own & runs(text))))
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, containment string")
    items = spark.createDataFrame(items, "item_id long, text string")
    for block in (10**6, 100):
        monkeypatch.setattr(decontamination, "BLOCK_RUNS", block)
        assert sorted(tuple(r)[:4] for r in decontamination.leaks(docs, items).collect()) == sorted(expected)
        kept = decontamination.without_leaks(docs, items)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()} - {e[0] for e in expected}
    assert len(expected) > 20
    assert decontamination.leaks(docs, items.limit(0)).collect() == decontamination.leaks(docs.limit(0), items).collect() == []
