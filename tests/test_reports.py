"""Report folders, the resumable two-stage ranking and the business dimension merge."""

from __future__ import annotations

import os
import uuid

import pytest

from conftest import business, lines_df, review, rows
from reviewlake.plans import dimension, ratings, reports
from reviewlake.plans.businesses import latest_business_address
from reviewlake.sources.reports import read_key_values, write_key_values

T = "2024-05-01 00:00:00"


def fresh(tmp_path) -> str:
    return str(tmp_path / uuid.uuid4().hex)


def test_key_values_round_trip_and_refuse_existing(spark, tmp_path):
    df = spark.createDataFrame([(" b1", 4.3333335), ("b2", 5.0), ("b3", None)], "k STRING, v FLOAT")
    path = fresh(tmp_path)
    write_key_values(df, path, "k", "v")
    back = sorted(tuple(r) for r in read_key_values(spark, path).collect())
    assert back == [(" b1", "4.3333335"), ("b2", "5.0"), ("b3", "")]
    with pytest.raises(Exception):
        write_key_values(df, path, "k", "v")


def test_read_key_values_ignores_extra_fields(spark, tmp_path):
    path = fresh(tmp_path)
    spark.createDataFrame([("a\t1\textra",), ("b",)], "value STRING").write.text(path)
    assert sorted(tuple(r) for r in read_key_values(spark, path).collect()) == [("a", "1"), ("b", None)]


def from_files(df, tmp_path):
    """``df`` written as Parquet and read back: resuming needs files to recognise its input by."""
    path = fresh(tmp_path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def test_resumable_ranking_resumes_and_refuses_incomplete(spark, tmp_path):
    dump = from_files(lines_df(spark, [review("b1", "5"), review("b2", "3"), review("b2", "4")], landed_at=T), tmp_path)
    side = lines_df(spark, [business("b1", "A"), business("b2", "B")])
    expected = rows(ratings.top_rated_details(dump, side))
    work = fresh(tmp_path)
    with pytest.raises(RuntimeError):
        reports.read_means_stage(spark, work)
    reports.write_means_stage(spark, dump, work)
    out = fresh(tmp_path)
    assert rows(reports.resumable_top_rated_details(spark, dump, side, work, output=out)) == expected
    assert sorted(tuple(r) for r in read_key_values(spark, out, "label", "avg").collect()) == [("b1 A Food", "5.0"), ("b2 B Food", "3.5")]
    with pytest.raises(Exception):
        reports.resumable_top_rated_details(spark, dump, side, work, output=out)


def test_means_of_another_input_are_refused(spark, tmp_path):
    side, work, inputs = lines_df(spark, [business("b1", "A")]), fresh(tmp_path), []
    for stars in ("5", "1"):
        inputs.append(fresh(tmp_path))
        lines_df(spark, [review("b1", stars)], landed_at=T).write.parquet(inputs[-1])
    first, second = map(spark.read.parquet, inputs)
    expected = rows(reports.resumable_top_rated_details(spark, first, side, work))
    assert rows(reports.resumable_top_rated_details(spark, first, side, work)) == expected
    with pytest.raises(RuntimeError, match="another input"):
        reports.resumable_top_rated_details(spark, second, side, work)


def test_means_of_a_rewritten_file_are_refused(spark, tmp_path):
    side = lines_df(spark, [business("b1", "A")])
    source, work = tmp_path / "a dump", fresh(tmp_path)
    for stars in ("5", "1"):
        source.write_text(review("b1", stars) + "\n", encoding="utf-8")
        os.utime(source, (1_700_000_000 + int(stars),) * 2)
        dump = spark.read.text(str(source))
        if stars == "5":
            assert reports.resumable_top_rated_details(spark, dump, side, work).first()["avg_stars"] == 5.0
            assert reports.resumable_top_rated_details(spark, dump, side, work).first()["avg_stars"] == 5.0
    with pytest.raises(RuntimeError, match="another input"):
        reports.resumable_top_rated_details(spark, dump, side, work)
    with pytest.raises(RuntimeError, match="can't tell"):
        reports.resumable_top_rated_details(spark, lines_df(spark, [review("b1", "5")]), side, work)


def test_half_written_markers_are_ignored(spark, tmp_path):
    dump, side = lines_df(spark, [review("b1", "5")], landed_at=T), lines_df(spark, [business("b1", "A")])
    work, table = fresh(tmp_path), fresh(tmp_path)
    for marker in (f"{work}/means.complete/means-stopped", f"{table}/commits/00000001-stopped"):
        os.makedirs(f"{marker}/_temporary/0")
    assert reports.resumable_top_rated_details(spark, dump, side, work).count() == 1
    assert dimension.merge_business_lines(spark, table, side) == 1
    assert dimension.read_business_table(spark, table).count() == 1


def test_dimension_merges_in_any_grouping_equal_latest(spark, tmp_path):
    lines = [
        ("business/00000-0001.txt", 1, business("b1", "A", area="X")),
        ("business/00000-0001.txt", 2, business("b2", "B")),
        ("business/00000-0002.txt", 1, business(" b1\t", "C", area="Y")),
        ("business/00000-0002.txt", 2, business("b3", "D")),
        ("business/00000-0003.txt", 1, business("b1", "A", area="X")),
    ]
    all_lines = spark.createDataFrame(lines, "file_name STRING, line_no BIGINT, value STRING")
    expected = rows(latest_business_address(all_lines))
    table = fresh(tmp_path)
    # Later files first, then earlier ones: earlier positions must not win.
    for group in ([lines[4]], [lines[2], lines[3]], [lines[0], lines[1]]):
        dimension.merge_business_lines(spark, table, spark.createDataFrame(group, all_lines.schema))
    assert rows(dimension.read_business_table(spark, table)) == expected
    version = dimension.committed_version(spark, table)
    dimension.merge_business_lines(spark, table, all_lines)
    assert rows(dimension.read_business_table(spark, table)) == expected
    assert dimension.committed_version(spark, table) == version + 1


def test_dimension_ignores_uncommitted_version(spark, tmp_path):
    table = fresh(tmp_path)
    first = spark.createDataFrame([("f1", 1, business("b1", "A"))], "file_name STRING, line_no BIGINT, value STRING")
    dimension.merge_business_lines(spark, table, first)
    # A merge that stopped after writing its version but before its commit marker.
    stray = spark.createDataFrame([("b9", "Z", "", "", "f9", 1)], dimension.SCHEMA)
    stray.write.parquet(f"{table}/versions/{2:08d}-stopped")
    assert [r["business_id"] for r in dimension.read_business_table(spark, table).collect()] == ["b1"]
    second = spark.createDataFrame([("f2", 1, business("b2", "B"))], first.schema)
    assert dimension.merge_business_lines(spark, table, second) == 2
    assert sorted(r["business_id"] for r in dimension.read_business_table(spark, table).collect()) == ["b1", "b2"]


def test_cli_writes_sorted_report_and_refuses_existing(spark, data_root, tmp_path):
    from reviewlake import cli

    tables_dir = f"{data_root}/sf0.001"
    out = fresh(tmp_path)
    cli.write_output(spark, "entity_counts", tables_dir, out)
    lines = [r["value"] for r in spark.read.text(out).collect()]
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys) and all(len(line.split("\t")) == 2 for line in lines)
    with pytest.raises(Exception):
        cli.write_output(spark, "entity_counts", tables_dir, out)
    ranked = fresh(tmp_path)
    cli.write_output(spark, "top_rated_details", tables_dir, ranked)
    assert len(spark.read.text(ranked).collect()) == 10
    typed = fresh(tmp_path)
    cli.write_output(spark, "typed_reviews", tables_dir, typed)
    assert spark.read.parquet(typed).count() > 0


def test_text_mode_matches_table_mode(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from reviewlake import cli
    from reviewlake.sources import tables

    tables_dir = f"{data_root}/sf0.001"

    def as_text(df):
        path = fresh(tmp_path)
        df.orderBy("file_name", "line_no").select("value").coalesce(1).write.text(path)
        return path

    dump = as_text(tables.dump_lines(spark, tables_dir))
    side = as_text(tables.business_file(spark, tables_dir))
    extract = as_text(tables.review_file(spark, tables_dir))
    text_lines = as_text(tables.text_lines(spark, tables_dir))
    cases = {
        "word_count": [text_lines],
        "entity_counts": [dump],
        "businesses_by_address": [dump],
        "ratings_ranked": [dump],
        "top_rated_details": [dump, side],
        "reviews_in_area": [side, extract],
        "reviews_by_address": [side, extract],
    }
    for name, inputs in cases.items():
        from_text, from_tables = fresh(tmp_path), fresh(tmp_path)
        cli.write_text_output(spark, name, inputs, from_text)
        cli.write_output(spark, name, tables_dir, from_tables)
        got = [r["value"] for r in spark.read.text(from_text).collect()]
        want = [r["value"] for r in spark.read.text(from_tables).collect()]
        assert sorted(got) == sorted(want), name
    assert spark.read.text(from_text).filter(F.col("value") == "").count() == 0


def test_cli_takes_needle_limit_and_several_business_files(spark, tmp_path):
    """The business and review lines are made up for the test."""
    from conftest import business, lines_df, review

    from reviewlake import cli

    def as_text(values):
        path = fresh(tmp_path)
        lines_df(spark, values).select("value").coalesce(1).write.text(path)
        return path

    old = as_text([business("b1", address="1 Elm, Menlo Park"), business("b2", address="2 Oak, Stanford")])
    new = as_text([business("b2", address="3 Ash, Menlo Park")])
    reviews = as_text([review("b1", "5", user_id="u1"), review("b2", "4", user_id="u2")])
    moved, stayed, best = fresh(tmp_path), fresh(tmp_path), fresh(tmp_path)
    cli.write_text_output(spark, "reviews_by_address", [old, new, reviews], moved, needle="Menlo")
    assert sorted(r["value"].split("\t")[0] for r in spark.read.text(moved).collect()) == ["u1", "u2"]
    cli.write_text_output(spark, "reviews_by_address", [new, old, reviews], stayed, needle="Menlo")
    assert [r["value"].split("\t")[0] for r in spark.read.text(stayed).collect()] == ["u1"]
    cli.write_text_output(spark, "top_rated", [reviews], best, k=1)
    assert [r["value"] for r in spark.read.text(best).collect()] == ["b1\t5.0"]
    with pytest.raises(ValueError, match="takes no needle"):
        cli.write_text_output(spark, "word_count", [reviews], fresh(tmp_path), needle="Menlo")
