import math
import random

import pytest
from pyspark.sql import functions as F

from reviewlake.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, is_anchor):
    kept = {}
    for vec_id, vector, label in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        kept[vec_id] = min(kept.get(vec_id, row), row)
    out = []
    for anchor, (label, vector) in kept.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, n == label) for i, (n, v) in kept.items() if i != anchor)
        for positive, p in [(i, -s) for s, i, same in scored if same][:5]:
            near = [(i, -s) for s, i, same in scored if not same and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(anchor, positive, k, i, p, s) for k, (i, s) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 20, 60])
def test_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("reviewlake.llm.hard_negatives.BLOCK_COMPONENTS", block)
    rng = random.Random(8)

    def near(center, spread):
        return [round((c + rng.gauss(0, spread)) * 16) / 16 for c in center]

    centers = [[rng.gauss(0, 0.4) for _ in range(6)] for _ in range(4)]
    rows = [(k, near(rng.choice(centers), 0.3), rng.choice([0, 0, 0, 1, 2, 3])) for k in range(500)]
    rows += [(1000 + k, list(rows[10][1]), k % 2) for k in range(40)]
    rows += [(30, [0.5] * 6, 1), (30, [0.5] * 6, 0), (None, [1.0] * 6, 0), (60, None, 0), (61, [1.0] * 6, None)]
    rows += [(62, [None] + [1.0] * 5, 0), (90, [math.nan] * 6, 0), (91, [math.inf] * 6, 0)]
    rows += [(1200, [0.0] * 6, 0), (1201, [0.0] * 6, 1), (1230, [], 0), (1231, [0.5, 0.25], 0), (1260, [0.25] * 9, 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(6)
    found = sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 30 == 0).collect()))
    assert found == brute_force(rows, lambda i: i % 30 == 0)
    assert len(found) > 100


def test_large_components_stay_exact(spark):
    rows = [(k, [float(2**21 + k), float(k % 5) * 2**20], k % 2) for k in range(40)]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert sorted(map(tuple, hard_negatives(df, F.col("vec_id") < 5).collect())) == brute_force(rows, lambda i: i < 5)


def test_tables_without_rows_or_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 2 == 0).collect() == []
    alone = spark.createDataFrame([(1, [1.0], 0, "x"), (2, [1.0], 1, "x")], SCHEMA)
    assert hard_negatives(alone, F.col("vec_id") > 5).collect() == []
    assert hard_negatives(alone, F.col("vec_id") > 0).collect() == []
