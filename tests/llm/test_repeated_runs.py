import random

import pytest

from reviewlake.llm.repeated_runs import without_repeats


def brute_force(docs, least):
    """Marks every run of enough words that occurs earlier, of any length."""
    where = {}
    texts = {k: [line for line in t.split("\n")] for k, t in docs.items()}
    for k in sorted(texts):
        for i in range(len(texts[k])):
            for j in range(i + 1, len(texts[k]) + 1):
                where.setdefault(tuple(texts[k][i:j]), (k, i))
    out = {}
    for k, lines in texts.items():
        gone = set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                if len(" ".join(lines[i:j]).split()) >= least and where[tuple(lines[i:j])] < (k, i):
                    gone |= set(range(i, j))
        out[k] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


@pytest.mark.parametrize("least", [1, 8, 20])
def test_deletes_exactly_the_later_copies(spark, least):
    rng = random.Random(least)
    lines = [" ".join(rng.choice("abcdefgh") for _ in range(rng.choice([1, 2, 5, 9]))) for _ in range(30)]
    docs = {}
    for k in range(40):
        own = [rng.choice(lines) if rng.random() < 0.5 else f"only {k} {i}" for i in range(rng.randrange(1, 12))]
        if k > 5 and rng.random() < 0.6:
            other = docs[rng.randrange(k)].split("\n")
            own[1:1] = other[rng.randrange(len(other)) :]
        docs[k] = "\n".join(own)
    rows = spark.createDataFrame([(k, t, "x") for k, t in docs.items()], "doc_id long, text string, key string")
    found = without_repeats(rows, least)
    assert found.columns == ["doc_id", "text", "key", "removed_lines"]
    assert {r.doc_id: r.text for r in found.collect()} == brute_force(docs, least)


def test_odd_rows_stay_as_they_are(spark):
    schema = "doc_id long, text string"
    same = "one two three\nfour five six"
    rows = [(1, same), (1, same), (None, "a b c d e f"), (2, None), (3, ""), (4, "\n\n"), (5, "x\n\n" + same), (6, same)]
    found = sorted(map(tuple, without_repeats(spark.createDataFrame(rows, schema), 6).collect()), key=str)
    expected = [(*r, 0) for r in rows[:-2]] + [(5, "x\n", 2), (6, "", 2)]
    assert found == sorted(expected, key=str)
    assert without_repeats(spark.createDataFrame([], schema)).collect() == []


def test_copies_of_any_length_go_to_their_last_line(spark):
    long = [f"w{i}" for i in range(700)] + ["two words"] * 300
    docs = {1: long, 2: ["own", *long[3:], "end"], 3: ["common"] * 5 + long[650:699] + ["other"], 4: ["x", *long[650:705]]}
    docs |= {k: ["common", f"only {k}"] for k in range(10, 200)}
    rows = spark.createDataFrame([(k, "\n".join(t)) for k, t in docs.items()], "doc_id long, text string")
    found = {r.doc_id: r.text.split("\n") for r in without_repeats(rows).collect()}
    # Of 300 equal lines every run but the first one is a copy of the run a line before.
    assert found == docs | {1: long[:701], 2: ["own", "end"], 4: ["x"]}
