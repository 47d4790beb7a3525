"""Small hand-built inputs with known answers for the record, rating, join and word queries.

All ids, texts and addresses below are made up for the tests.
"""

from __future__ import annotations

import pytest

from conftest import business, lines_df, record, review, rows
from reviewlake.plans import areas, businesses, categories, ratings, records, words

T = "2024-05-01 00:00:00"


def test_entity_counts_exact_types_and_width_guard(spark):
    dump = lines_df(
        spark,
        [
            review("b1", "4"),
            review("b1", "4"),  # a repeated line counts twice
            business("b1"),
            record({8: "u1", 22: "user"}),
            record({22: "Review"}),
            record({22: "review "}),
            record({22: "tip"}),
            "::".join(["x"] * 22 + ["review"]),  # 23 fields: incomplete
            "",
            "   ",
        ],
        landed_at=T,
    )
    assert rows(records.entity_counts(dump)) == rows(spark.createDataFrame([("review", 2), ("business", 1), ("user", 1)], "record_type STRING, n BIGINT"))
    profile = {r["record_type"]: (r["n"], r["known"]) for r in records.record_type_profile(dump).collect()}
    assert profile == {"review": (2, True), "business": (1, True), "user": (1, True), "Review": (1, False), "review ": (1, False), "tip": (1, False)}
    incomplete = records.incomplete_dump_lines(dump).collect()
    assert sorted(r["n_fields"] for r in incomplete) == [0, 1, 23]  # "   " is one non-empty field


def test_top_rated_ties_by_business_id_and_untrimmed_ids(spark):
    dump = lines_df(
        spark,
        [review("b2", "5"), review("b1", "5"), review("b3", "4"), review("b3", " 5"), review(" b1", "1.0"), review("b4", "4.0")],
        landed_at=T,
    )
    top = [(r["business_id"], r["avg_stars"]) for r in ratings.top_rated(dump, k=3).collect()]
    assert top == [("b1", 5.0), ("b2", 5.0), ("b3", 4.5)]
    ranked = [r["business_id"] for r in ratings.ratings_ranked(dump).collect()]
    assert ranked == ["b1", "b2", "b3", "b4", " b1"]


def test_bad_stars_fail_the_job(spark):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    dump = lines_df(spark, [review("b1", "4"), review("b1", "oops")], landed_at=T)
    with pytest.raises((PySparkException, Py4JJavaError)):
        ratings.top_rated(dump).collect()
    # Stars of other record types are never parsed.
    other = lines_df(spark, [review("b1", "4"), record({20: "oops", 22: "tip"})], landed_at=T)
    assert ratings.top_rated(other).count() == 1


def test_top_rated_details_joins_then_limits_and_breaks_ties_by_label_desc(spark):
    dump = lines_df(spark, [review("b1", "5"), review("b2", "5"), review("b3", "3"), review("b9", "5")], landed_at=T)
    side = lines_df(
        spark,
        [
            business("b1", "1 A St", categories="Food"),
            business("b1", "1 A St", categories="Food"),  # an identical line takes one slot
            business("b1", "2 B St", categories="Food"),  # a changed version takes another
            business("b2", "3 C St", categories="Bars"),
            business("b3", "4 D St", categories=""),
        ],
    )
    got = [(r["label"], r["avg_stars"]) for r in ratings.top_rated_details(dump, side, k=3).collect()]
    assert got == [("b2 3 C St Bars", 5.0), ("b1 2 B St Food", 5.0), ("b1 1 A St Food", 5.0)]
    everything = [(r["label"], r["avg_stars"]) for r in ratings.ratings_with_details(dump, side).collect()]
    assert everything[-1] == ("b3 4 D St ", 3.0) and len(everything) == 4


def test_reviews_in_area_and_by_address_differ(spark):
    side = lines_df(
        spark,
        [
            business("b1", "10 Campus Dr, Stanford", area="Stanford"),
            business("b1", "5 Elm St, Menlo Park", area=""),  # moved away: latest address has no match
            business("b2", "1 Oak St, Palo Alto", area="stanford flats"),
            business("b3", "\t7 Quad, Stanford ", area="Downtown"),
        ],
        file_name="business/00000-0001.txt",
    )
    extract = lines_df(
        spark,
        [
            "  " + review("b1", "5", user_id="u1", text="great"),
            review("b2", "4", user_id="u2"),
            review(" b3 ", "3", user_id=" u3 ", text=" tasty "),
            review("b3", "3", user_id="u4"),
        ],
        file_name="review/00000-0002.txt",
    )
    in_area = sorted((r["user_id"], r["review_text"]) for r in areas.reviews_in_area(extract, side).collect())
    assert in_area == [("u1", "great")]
    by_address = sorted((r["user_id"], r["review_text"]) for r in areas.reviews_by_address(extract, side).collect())
    assert by_address == [("u3", "tasty"), ("u4", "good food")]
    counts = {r["user_id"]: r["n_reviews"] for r in areas.area_reviewer_counts(extract, side).collect()}
    assert counts == {"u1": 1}


def test_latest_business_address_and_history(spark):
    side = lines_df(
        spark,
        [business("b1", "A", area="X"), business(" b1", "B", area="Y"), business("b2", "C"), business("b1", "A", area="Z")],
        file_name="business/00000-0001.txt",
    )
    latest = {r["business_id"]: (r["address"], r["area"], r["line_no"]) for r in businesses.latest_business_address(side).collect()}
    assert latest == {"b1": ("A", "Z", 4), "b2": ("C", "", 3)}
    history = [tuple(r) for r in businesses.address_change_history(side).collect()]
    assert history == [("b1", 3, 2, "A", "A")]


def test_businesses_by_address_label(spark):
    dump = lines_df(
        spark,
        [business("b1", "1 Palomar Rd", categories="Food, Bars"), business("b2", "palo alto"), business("b3", "Palo Alto", categories="")],
        landed_at=T,
    )
    got = sorted(tuple(r) for r in records.businesses_by_address(dump).collect())
    assert got == [("b1", "bus::Food, Bars 1 Palomar Rd"), ("b3", "bus:: Palo Alto")]


def test_word_count_tokens(spark):
    text = lines_df(spark, ["The the  cat", "", "   ", "cat\tdog ", "a b"])
    got = {r["word"]: r["n"] for r in words.word_count(text).collect()}
    assert got == {"The": 1, "the": 1, "": 2, "cat": 1, "cat\tdog": 1, "a b": 1}
    top = [tuple(r) for r in words.top_words(text, k=2).collect()]
    assert top == [("", 2), ("The", 1)]


def test_comma_to_pipe_dataframe_and_sql_agree(spark):
    df = spark.createDataFrame(
        [("b1", "Food, Bars"), ("b2", "Food"), ("b3", ""), ("b4", None), ("b5", ","), ("b6", "A,B,")],
        "business_id STRING, categories STRING",
    )
    expected = {"b1": "Food| Bars", "b2": "", "b3": "", "b4": None, "b5": "|", "b6": "A|B|"}
    assert {r["business_id"]: r["piped"] for r in categories.comma_to_pipe(df).collect()} == expected
    assert {r["business_id"]: r["piped"] for r in categories.comma_to_pipe_sql(spark, df).collect()} == expected


def test_orphans_and_pairs(spark):
    dump = lines_df(spark, [review("b1", "4"), review("b1", "2"), review(" b2", "3"), review("b9", "5")], landed_at=T)
    side = lines_df(spark, [business("b1", "A"), business("b1", "B"), business("b2", "C")])
    orphans = {r["business_id"]: r["n_reviews"] for r in businesses.orphan_reviews(dump, side).collect()}
    assert orphans == {" b2": 1, "b9": 1}
    assert businesses.reviews_with_business_rows(dump, side).count() == 4


def test_repeated_lines_and_dedup(spark):
    dump = spark.createDataFrame(
        [("f1", 1, "x"), ("f1", 1, "x"), ("f1", 2, "x"), ("f1", 3, "  "), ("f1", 4, "  "), ("f2", 1, "y")],
        "file_name STRING, line_no BIGINT, value STRING",
    ).selectExpr("file_name", "line_no", "TIMESTAMP'2024-01-01 00:00:00' AS landed_at", "value")
    assert [tuple(r) for r in records.repeated_lines(dump).collect()] == [("x", 3, 2)]
    once = records.dedup_dump_lines(dump)
    assert once.count() == 5 and records.dedup_dump_lines(once).count() == 5


def test_dedup_of_its_own_output_changes_nothing(spark, data_root):
    from reviewlake.plans import records
    from reviewlake.sources import tables

    once = records.dedup_dump_lines(tables.dump_lines(spark, f"{data_root}/sf0.001"))
    assert rows(records.dedup_dump_lines(once)) == rows(once)


@pytest.mark.parametrize("end", ["", "\r", "\n", "\u0085", "::\r"])
def test_every_line_is_complete_or_incomplete(spark, end):
    from reviewlake.plans import records

    dump = lines_df(spark, ["::".join([""] * 22 + ["review", ""]) + end], landed_at="2024-01-01")
    complete = sum(r["n"] for r in records.record_type_profile(dump).collect())
    assert complete == (end != "")
    assert complete + records.incomplete_dump_lines(dump).count() == 1
