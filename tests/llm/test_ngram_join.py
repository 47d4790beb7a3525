import random

import pytest

from reviewlake.llm import ngram_join
from reviewlake.llm.ngram_join import similar_groups
from reviewlake.llm.storage import stored
from reviewlake.operators.components import components


def brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        count = len(words) - width + 1
        sets.append({tuple(words[i : i + width]) for i in range(count)} if count > 0 else {tuple(words)} - {()})
    top = list(range(len(rows)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if rows[i][0] == rows[j][0] or shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                top[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def edited(rng, words, share):
    return [rng.choice("stuvwxyz") * 3 if rng.random() < share else w for w in words]


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (2, 60)])
def test_groups_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one", "One", "two words", "Two\x0bWords", "naïve café Ä"]
    for length in (6, 40, 110, 125, 140, 240, 260, 500):
        base = [rng.choice(vocabulary) for _ in range(length)]
        texts += [" ".join(base)] * 2
        texts += [" ".join(edited(rng, base, rng.choice([0.005, 0.02, 0.04, 0.08]))) for _ in range(14)]
        texts += [" ".join(base[: int(length * cut)]) for cut in (0.8, 0.86, 0.93)]
    rng.shuffle(texts)
    rows = [(1000 - 3 * i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = sorted(tuple(r) for r in similar_groups(df, width, percent).collect())
    assert found == brute_force(rows, width, percent)
    assert len({c for _, _, c in found}) < len(found)


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    df = spark.createDataFrame([(2, "a b c d e"), (2, "a b c d e"), (None, "a b c d e"), (7, "A b c d E"), (7, "x")], schema)
    found = sorted(map(tuple, similar_groups(df).collect()), key=str)
    assert found == sorted([(2, 1, 2), (2, 1, 2), (None, 1, None), (7, 1, 2), (7, 1, 2)], key=str)
    assert similar_groups(spark.createDataFrame([], schema)).collect() == []


def test_large_cells_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr("reviewlake.llm.ngram_join.CELL_SHINGLES", 500)
    rng = random.Random(5)
    base = [f"w{rng.randrange(900)}" for _ in range(60)]
    rows = [(i, " ".join(edited(rng, base, 0.01))) for i in range(60)]
    found = sorted(map(tuple, similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert found == brute_force(rows, 5, 80)


@pytest.mark.parametrize("percent", [80, 60])
def test_a_phrase_that_many_texts_share_brings_few_together(spark, monkeypatch, percent):
    rng = random.Random(9)
    phrase = "all rights reserved by the owner of this page and its many friends"
    rows = []
    for k in range(600):
        own = " ".join(f"w{rng.randrange(5000)}" for _ in range(rng.choice([30, 60, 200])))
        rows.append((k, f"{own} {phrase}" if k % 3 else own))
    rows += [(600 + k, text + " more") for k, text in rows[:40]] + [(700 + k, phrase + f" {k} {k}") for k in range(8)]
    tables = {}
    monkeypatch.setattr(ngram_join, "stored", lambda df, name: tables.setdefault(name, stored(df, name)))
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), 5, percent)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5, percent)
    assert tables["ngram-cells"].count() < 150


def test_texts_of_unlike_documents_are_not_sent_to_the_search(spark, monkeypatch):
    rng = random.Random(3)
    quotes = [" ".join(f"q{rng.randrange(5000)}" for _ in range(12)) for _ in range(100)]
    rows = []
    for k in range(200):
        own = [f"w{rng.randrange(9000)}" for _ in range(rng.choice([70, 300]))]
        rows.append((k, " ".join([*own, rng.choice(quotes), *own[:9], rng.choice(quotes)])))
    rows += [(200 + k, text + " more") for k, text in rows[:10]]
    tables = {}
    monkeypatch.setattr(ngram_join, "stored", lambda df, name: tables.setdefault(name, stored(df, name)))
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5, 80)
    assert tables["ngram-cells"].select("node").distinct().count() > 60
    assert tables["ngram-near"].select("node").distinct().count() == 20


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 150)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (200, 201), (201, 202), (202, 200)], "a long, b long")
    found = dict(map(tuple, components(links).collect()))
    expected = {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 150)} | {i: 200 for i in (200, 201, 202)}
    assert found == expected
