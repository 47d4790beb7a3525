"""Record splitting, trimming, tokens and number parsing against the rules they implement."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlake.functions import fields, numbers, text
from test_plans import plan


def java_split(s: str, sep: str = "::") -> list[str]:
    """Left-to-right, non-overlapping split with trailing empty pieces dropped; '' gives []."""
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_tokens(s: str) -> list[str]:
    if s == "":
        return [""]
    if s.rstrip(" ") == "":
        return []
    return s.rstrip(" ").split(" ")


def eval_col(spark, values, col_fn, schema="v STRING"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col_fn(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("a:::", ["a", ":"]),
        ("a::::", ["a"]),
        (":::", ["", ":"]),
        ("::::", []),
        ("", []),
        ("a::::b::", ["a", "", "b"]),
        ("a:::::", ["a", "", ":"]),
        ("::a", ["", "a"]),
        ("x:y::z", ["x:y", "z"]),
    ],
)
def test_split_record_edges(spark, line, expected):
    assert eval_col(spark, [line], fields.split_record) == [expected]


def test_split_record_null(spark):
    assert eval_col(spark, [None], fields.split_record) == [None]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=":ab ", max_size=12), min_size=1, max_size=12))
def test_split_record_matches_java_rule(spark, values):
    assert eval_col(spark, values, fields.split_record) == [java_split(v) for v in values]


def test_width_guard_counts_fields_after_dropping_trailing_empties(spark):
    full = "::".join(["x"] * 24)
    trailing_empty = "::".join(["x"] * 23 + [""])
    late_field = "::".join(["x"] * 23 + ["", "y"])
    got = eval_col(spark, [full, trailing_empty, late_field], lambda c: fields.is_complete(fields.split_record(c)))
    assert got == [True, False, True]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab \t ", max_size=10), min_size=1, max_size=12))
def test_tokens_match_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r[0] for r in df.select(F.when(text.has_tokens("v"), text.tokens("v")).otherwise(F.array())).collect()]
    assert got == [java_tokens(v) for v in values]


def test_trim_control_strips_u0000_to_u0020_only(spark):
    got = eval_col(spark, ["\t a \r\n", " a ", "\x00x\x1f"], text.trim_control)
    assert got == ["a", " a ", "x"]


def test_valid_number(spark):
    values = ["4", "4.0", " 4", "-1.5e3", ".5", "5.", "", "n/a", "4,5", "five", "NaN", "Infinity", None]
    assert eval_col(spark, values, numbers.valid_number) == [True] * 6 + [False] * 7


def test_parse_float_fails_on_bad_text(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    with pytest.raises((PySparkException, Py4JJavaError)):
        eval_col(spark, ["4", "oops"], lambda c: numbers.parse_float(c))
    assert eval_col(spark, ["4", "oops", " 3.5 "], lambda c: numbers.parse_float(c, malformed="null")) == [4.0, None, 3.5]


def test_float_text_is_shortest_round_trip(spark):
    df = spark.createDataFrame([(13 / 3,), (5.0,), (4.5,)], "v DOUBLE")
    got = [r[0] for r in df.select(numbers.float_text(F.col("v").cast("float"))).collect()]
    assert got == ["4.3333335", "5.0", "4.5"]


def test_parse_date_and_long(spark):
    assert eval_col(spark, ["2024-02-03", "2024-02-30", "", "24-1-1"], numbers.parse_date)[1:] == [None, None, None]
    assert eval_col(spark, ["12", "-3", "", "1.5", "x"], numbers.parse_long) == [12, -3, None, None, None]
    assert re.fullmatch(numbers.DECIMAL_NUMBER.removesuffix(r"\z"), "1e5")


def test_dates_are_read_without_a_timestamp(spark):
    days = ["0001-01-01", "1582-10-10", "2024-02-29", "9999-12-31"]
    assert [str(d) for d in eval_col(spark, days, numbers.parse_date)] == days
    assert "timestamp" not in plan(spark.range(1).select(numbers.parse_date(F.col("id").cast("string")))).lower()
