"""Generated dump lines: queries against a plain-Python brute force, and independence of the
partition count. The lines are made up by the strategies below."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import record
from reviewlake.plans import ratings, records, words


def java_split(s: str) -> list[str]:
    parts = s.split("::")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


line = st.one_of(
    st.builds(
        lambda b, s, t: record({2: b, 8: "u", 20: s, 22: t}),
        st.sampled_from(["b1", "b2", " b1", "b3"]),
        st.sampled_from(["1", "2.0", " 3", "4.5", "5"]),
        st.sampled_from(["review", "review", "business", "user", "Review", "review "]),
    ),
    st.builds(lambda t, w: "::".join(["x"] * w + [t]), st.sampled_from(["review", "user"]), st.integers(0, 24)),
    st.text(alphabet=": ab", max_size=8),
)


def frame(spark, values, partitions):
    df = spark.createDataFrame(
        [("f", i + 1, v) for i, v in enumerate(values)], "file_name STRING, line_no BIGINT, value STRING"
    ).selectExpr("file_name", "line_no", "TIMESTAMP'2024-01-01 00:00:00' AS landed_at", "value")
    return df.repartition(partitions)


@settings(max_examples=15, deadline=None)
@given(st.lists(line, min_size=1, max_size=40), st.integers(1, 6))
def test_counts_and_means_match_brute_force(spark, values, partitions):
    counts: Counter = Counter()
    stars = defaultdict(list)
    for v in values:
        f = java_split(v)
        if len(f) >= 24:
            if f[22] in ("business", "review", "user"):
                counts[f[22]] += 1
            if f[22] == "review":
                stars[f[2]].append(np.float32(float(f[20].strip())))
    dump = frame(spark, values, partitions)
    assert {r["record_type"]: r["n"] for r in records.entity_counts(dump).collect()} == dict(counts)
    got = {r["business_id"]: r["avg_stars"] for r in ratings.ratings_ranked(dump).collect()}
    assert got == {b: float(np.float32(np.mean(np.array(s, dtype=np.float64)))) for b, s in stars.items()}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet="ab  \t", max_size=10), min_size=1, max_size=30), st.integers(1, 6))
def test_word_count_independent_of_partitions(spark, values, partitions):
    df = spark.createDataFrame([("t", i, v) for i, v in enumerate(values)], "file_name STRING, line_no BIGINT, value STRING")
    one = {r["word"]: r["n"] for r in words.word_count(df.repartition(1)).collect()}
    many = {r["word"]: r["n"] for r in words.word_count(df.repartition(partitions)).collect()}
    assert one == many
    assert sum(one.values()) == sum(0 if v.rstrip(" ") == "" and v != "" else len((v.rstrip(" ") or "").split(" ")) for v in values)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.text(alphabet="ab :-_é", max_size=6), st.floats(min_value=0.5, max_value=5.0, width=32)),
        min_size=1,
        max_size=20,
    )
)
def test_key_value_report_round_trip(spark, tmp_path_factory, pairs):
    from reviewlake.sources.reports import read_key_values, write_key_values

    path = str(tmp_path_factory.mktemp("report") / "out")
    df = spark.createDataFrame(pairs, "k STRING, v FLOAT")
    write_key_values(df, path, "k", "v")
    back = Counter((r["key"], float(np.float32(r["value"]))) for r in read_key_values(spark, path).collect())
    assert back == Counter((k, float(np.float32(v))) for k, v in pairs)
