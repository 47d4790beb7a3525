import pytest

from reviewlake.llm.mixing import mixed, mixing_plan, source_targets


def level_targets(sizes, weights, most=3):
    """Targets by raising a common level step by step."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        spent = sum(min(most * sizes[s], level * weight[s]) for s in names)
        low, high = (level, high) if spent < sum(sizes.values()) else (low, level)
    return {s: min(most * sizes[s], low * weight[s]) for s in names}


def test_targets_share_by_weight_and_stop_at_three_epochs(spark):
    sizes = {"b": 1000, "a": 50, "é": 4000, "Z": 0, None: 700, "c": 10, "d": 300}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1))
    expected = level_targets(sizes, (5, 2, 1))
    assert {r.source: round(r.target, 3) for r in found.collect()} == {s: round(t, 3) for s, t in expected.items()}


def test_each_source_comes_near_its_target(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), "big" if i % 3 else f"s{i % 5}", i) for i in range(3000)]
    rows += [(-1, None, None, 0), (-2, "", "big", 0), (-3, "a b\u00a0c", None, 0), (5, "w " * 36, "big", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    found = mixing_plan(df, (5, 2, 1)).collect()
    assert len(found) == len(rows) and {r["size"] for r in found if r.doc_id == -3} == {2}
    taken, target = {}, {}
    for r in found:
        assert 0 <= r.copies <= 3
        taken[r.source] = taken.get(r.source, 0) + r.copies * r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 45 for s in taken)
    assert sum(taken.values()) == pytest.approx(sum(r["size"] for r in found), abs=60)
    again = mixing_plan(df.repartition(7), (5, 2, 1)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    repeated = mixed(df, (5, 2, 1))
    assert repeated.columns == df.columns
    assert repeated.count() == sum(r.copies for r in found)


def test_every_prefix_of_the_mix_keeps_the_proportions(spark):
    rows = [(i, "w " * (1 + i * 7 % 20), "abc"[min(i % 7, 2)], "x") for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, `read at` string")
    found = mixed(df, (5, 2, 1), finish_time="read at")
    assert found.columns == df.columns
    found = sorted(found.collect(), key=lambda r: r["read at"])
    assert len(found) == mixed(df, (5, 2, 1)).count()
    targets = {r.source: r.target for r in mixing_plan(df, (5, 2, 1)).collect()}
    sent, everything = dict.fromkeys(targets, 0), sum(targets.values())
    for r in found:
        sent[r.source] += len(r.text.split())
        so_far = sum(sent.values())
        assert all(abs(sent[s] - so_far * targets[s] / everything) <= 60 for s in sent)


def test_tables_without_rows_or_words(spark):
    schema = "doc_id long, text string, source string"
    assert mixing_plan(spark.createDataFrame([], schema), (1,)).collect() == []
    found = mixing_plan(spark.createDataFrame([(1, "", "a"), (2, None, None)], schema), (1,)).collect()
    assert [(r["size"], r.target) for r in found] == [(0, 0.0), (0, 0.0)]
