"""Column operators, text readers and the ordered side-table lookup on small made-up files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import business, review
from reviewlake.operators import aggregates, columns, filters, joins, sets
from reviewlake.sources import text


def write_text(path, lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_project_fields_modes(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["x"],)], "fields ARRAY<STRING>")
    assert [tuple(r) for r in columns.project_fields(df, {"one": 1, "two": 2}, malformed="drop").collect()] == [("b", "c")]
    assert [tuple(r) for r in columns.project_fields(df, {"one": 1}, malformed="null").collect()] == [("b",), (None,)]
    with pytest.raises(Exception):
        columns.project_fields(df, {"one": 1, "two": 2}).collect()


def test_parse_format_label_trim(spark):
    df = spark.createDataFrame([(" 4 ", "\tx ", None), ("n/a", "y", "z")], "s STRING, a STRING, b STRING")
    assert columns.parse_numbers(df, ["s"], malformed="drop").count() == 1
    assert [r["s"] for r in columns.parse_numbers(df, ["s"], malformed="null").collect()] == [4.0, None]
    floats = spark.createDataFrame([(13 / 3,)], "v DOUBLE").select(F.col("v").cast("float").alias("v"))
    assert columns.format_numbers(floats, ["v"]).first()["v"] == "4.3333335"
    labelled = columns.with_label(columns.trim_fields(df, ["a"]), "label", ["a", "b"], prefix="bus::")
    assert [r["label"] for r in labelled.collect()] == ["bus::x ", "bus::y z"]


def test_complete_records_and_types(spark):
    values = [(["a"] * 24, "review"), (["a"] * 23, "review"), ([], "user"), (["a"] * 30, "Review"), (["a"] * 24, "user "), (None, None)]
    df = spark.createDataFrame(values, "fields ARRAY<STRING>, record_type STRING")
    assert sorted(len(r.fields) for r in filters.keep_complete(df).collect()) == [24, 24, 30]
    assert filters.keep_complete(df, min_fields=23).count() == 4
    assert [len(r.fields) for r in filters.of_type(df, "review").collect()] == [24, 23]
    assert filters.of_type(df, "review", "user").count() == 3


def test_read_delimited_and_tokenize(spark, tmp_path):
    path = write_text(tmp_path / "dump.txt", [review("b1", "4"), '"quoted::still""::split', "a:::"])
    rows = {r["value"]: r["fields"] for r in text.read_delimited(spark, path).collect()}
    assert rows['"quoted::still""::split'] == ['"quoted', 'still""', "split"]
    assert rows["a:::"] == ["a", ":"]
    words = columns.tokenize(spark.createDataFrame([("a  b ",), ("   ",), ("",)], "v STRING"), "v")
    assert sorted(r["word"] for r in words.collect()) == ["", "", "a", "b"]


def test_read_ordered_last_line_wins_across_files(spark, tmp_path):
    first = write_text(tmp_path / "b1.txt", [business("b1", "Old St"), business("b2", "Two St")])
    second = write_text(tmp_path / "b2.txt", [business("b1", "New St, Stanford")])
    side = text.read_ordered(spark, [first, second]).withColumn("fields", F.split("value", "::"))
    side = side.select(F.get("fields", 2).alias("business_id"), F.get("fields", 3).alias("address"), "pos")
    latest = aggregates.latest_by_key(side, "business_id", ["pos"])
    assert {r["business_id"]: r["address"] for r in latest.collect()} == {"b1": "New St, Stanford", "b2": "Two St"}
    facts = spark.createDataFrame([("b1", "u1"), ("b3", "u2")], "business_id STRING, user_id STRING")
    looked_up = joins.lookup_join(facts, latest.select("business_id", "address"), "business_id")
    assert [tuple(r) for r in looked_up.collect()] == [("b1", "u1", "New St, Stanford")]


def test_reviews_by_address_from_text_files(spark, tmp_path):
    from reviewlake.plans import areas

    old = write_text(tmp_path / "b1.txt", [business("b1", "1 Quad, Stanford"), business("b2", "2 Elm, Stanford")])
    new = write_text(tmp_path / "b2.txt", [business("b1", "3 Oak, Menlo Park")])
    side = text.read_ordered(spark, [old, new])
    reviews = text.read_lines(spark, write_text(tmp_path / "r.txt", [review("b1", "5", user_id="u1"), review("b2", "4", user_id="u2")]))
    got = [tuple(r) for r in areas.reviews_by_address(reviews, side, order=["pos"]).collect()]
    assert got == [("u2", "good food")]


def test_counts_distinct_semi_and_anti_joins(spark):
    facts = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "k STRING, v INT")
    side = spark.createDataFrame([("a",), ("a",), (None,)], "k STRING")
    assert {r["k"]: r["n"] for r in aggregates.count_by(facts, "k").collect()} == {"a": 2, "b": 1, None: 1}
    assert aggregates.distinct_rows(facts, ["k", "v"]).count() == 3
    semi = joins.broadcast_semi_join(facts, side, "k")
    assert sorted(tuple(r) for r in semi.collect()) == [("a", 1), ("a", 1)]  # repeated side keys do not multiply facts
    anti = joins.anti_join(facts, side, "k")
    assert sorted((r["k"] or "", r["v"]) for r in anti.collect()) == [("", 3), ("b", 2)]  # a null key never matches


def test_latest_by_key_last_position_wins(spark):
    rows = [("b1", "f1", 2, "x"), ("b1", "f2", 1, "y"), ("b1", "f1", 9, "z"), ("b2", "f1", 1, "w")]
    df = spark.createDataFrame(rows, "k STRING, file_name STRING, line_no BIGINT, v STRING")
    got = {r["k"]: (r["v"], r["file_name"], r["line_no"]) for r in aggregates.latest_by_key(df, "k", ["file_name", "line_no"]).collect()}
    assert got == {"b1": ("y", "f2", 1), "b2": ("w", "f1", 1)}


@pytest.mark.parametrize("column", ["a", "c"])
def test_short_records_fail_whichever_column_is_read(spark, column):
    from reviewlake.operators.columns import project_fields

    df = spark.createDataFrame([(["x", "y", "z"],), (["x"],)], "fields ARRAY<STRING>")
    with pytest.raises(Exception, match="fewer than 3 fields"):
        project_fields(df, {"a": 0, "c": 2}).select(column).collect()
    with pytest.raises(Exception, match="fewer than 3 fields"):
        project_fields(df, {"a": 0, "c": 2}).count()


def test_distinct_estimate_counts_the_empty_string(spark):
    from reviewlake.operators.sketches import approx_distinct

    df = spark.createDataFrame([("",), ("",), (None,), ("a",)], "v STRING")
    assert df.agg(approx_distinct("v")).first()[0] == pytest.approx(2)
