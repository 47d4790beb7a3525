"""Offsets, overlapping sets, close spellings, groups, numbering and recommendations against plain computations.
All rows are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from conftest import lines_df, review
from reviewlake.operators import overlap
from reviewlake.operators.components import components
from reviewlake.operators.effects import two_way_offsets
from reviewlake.operators.overlap import overlapping_sets
from reviewlake.operators.spelling import close_texts
from reviewlake.plans.places import same_place_groups
from reviewlake.plans.reviewers import adjusted_ratings
from test_plans import plan


def dense_solution(rows, penalty):
    lefts, rights = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(lefts) + len(rights)))
    for k, (left, right, _) in enumerate(rows):
        design[k, lefts.index(left)] = design[k, len(lefts) + rights.index(right)] = 1
    values = np.array([r[2] for r in rows])
    both = np.linalg.solve(design.T @ design + penalty * np.eye(design.shape[1]), design.T @ (values - values.mean()))
    return {key: values.mean() + offset for key, offset in zip(lefts, both, strict=False)}


@pytest.mark.parametrize("penalty", [5.0, 0.01])
def test_offsets_match_a_dense_solve(spark, penalty):
    rng = random.Random(4)
    rows = [(f"b{int(rng.paretovariate(0.7)) % 40}", f"u{rng.randrange(60)}", float(rng.randint(1, 5))) for _ in range(900)]
    rows += [("alone", "hermit", 1.0), ("b1", "u1", 5.0), ("b1", "u1", 5.0)]
    nulls = [(None, "u1", 5.0), ("b1", None, 5.0), ("b1", "u1", None)]
    df = spark.createDataFrame(rows + nulls, "l string, r string, v double")
    found = {r.l: r["mean"] + r.offset for r in two_way_offsets(df, "l", "r", "v", penalty).collect()}
    assert found == pytest.approx(dense_solution(rows, penalty), abs=1e-7)
    assert two_way_offsets(df.limit(0), "l", "r", "v").collect() == []
    with pytest.raises(ValueError):
        two_way_offsets(df, "l", "r", "v", 0)


def test_a_strict_reviewer_does_not_sink_a_business(spark):
    values = [review("good", "5", f"u{k}") for k in range(9)] + [review(f"b{k}", "1", "strict") for k in range(9)]
    values += [review("new", "1", "strict"), review("bad", "1", "u1")]
    found = {r.business_id: r for r in adjusted_ratings(lines_df(spark, values)).collect()}
    assert found["new"].adjusted_stars > found["bad"].adjusted_stars
    assert found["good"].n_reviews == 9


@pytest.mark.parametrize("threshold", [0.1, 0.5, 1.0])
def test_overlapping_sets_match_brute_force(spark, threshold):
    rng = random.Random(7)
    sets = {f"s{k:02d}": {f"i{int(rng.paretovariate(0.6)) % 300}" for _ in range(rng.choice([1, 3, 9, 40]))} for k in range(60)}
    sets |= {"huge": {f"i{k}" for k in range(290)}, "twin": set(sets["s03"]), "lone": {"nobody else"}}
    for own in sets.values():
        own.add("everywhere")
    rows = [(o, i) for o, own in sets.items() for i in own] * 2 + [(None, "i1"), ("s01", None)]
    found = overlapping_sets(spark.createDataFrame(rows, "o string, i string"), "o", "i", threshold)
    expected = {}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared / len(sets[a] | sets[b]) >= threshold:
            expected[a, b] = (shared, shared / len(sets[a] | sets[b]))
    assert {(r.a, r.b): (r.n_shared, r.overlap) for r in found.collect()} == expected
    assert len(expected) > 0


@pytest.mark.parametrize("threshold", [0.1, 0.5])
def test_frequent_items_count_in_overlaps(spark, monkeypatch, threshold):
    monkeypatch.setattr(overlap, "FREQUENT", 6)
    test_overlapping_sets_match_brute_force(spark, threshold)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_close_texts_match_brute_force(spark, edits):
    rng = random.Random(edits)
    texts = {"", "a", "ab", "abc", "ba", "zzzz", "Straße 5", "Strasse 5", "straße 5"}
    for _ in range(25):
        text = "".join(rng.choices("abcdé ", k=rng.choice([3, 7, 12, 30]))) + rng.choice(["", " Main St, Palo Alto"])
        for _ in range(4):
            texts.add(text)
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "x", "yé"]) + text[at + rng.choice([0, 1, 2]) :]
    found = close_texts(spark.createDataFrame([(t,) for t in [*texts, None, "ab"]], "t string"), "t", edits)
    expected = {(a, b) for a, b in combinations(sorted(texts, key=str.encode), 2) if distance(a, b) <= edits}
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_keys_of_texts_are_not_broadcast(spark):
    found = close_texts(spark.range(9).selectExpr("cast(id AS string) AS t"), "t")
    assert "Broadcast" not in plan(found) and "SortMergeJoin" in plan(found)


def test_place_groups_follow_chains_and_count_every_entry(spark):
    labels = ["Cafe Uno 1 Main St", "Cafe U 1 Main St", "Cafe 1 Main St", "Cafe Uno 1 Main St", "Bar 9 Side St", None, None, "", "x"]
    df = spark.createDataFrame([(f"e{k}", label) for k, label in enumerate(labels)], "entry_id string, label string")
    found = {r.entry_id: (r.group_id, r.n_entries) for r in same_place_groups(df).collect()}
    cafe = dict.fromkeys(["e0", "e1", "e2", "e3"], ("e0", 4))
    assert found == cafe | {"e4": ("e4", 1), "e5": ("e5", 1), "e6": ("e6", 1), "e7": ("e7", 2), "e8": ("e7", 2)}
    assert same_place_groups(df.limit(0)).collect() == []


def test_components_of_named_nodes(spark):
    links = spark.createDataFrame([("b", "a"), ("c", "b"), ("z", "y"), ("q", "q")], "a string, b string")
    assert dict(map(tuple, components(links).collect())) == {"a": "a", "b": "a", "c": "a", "y": "y", "z": "y"}
