"""Physical plans: top-k without a full sort, broadcast side tables, partial aggregation, no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from reviewlake import jobs


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


def test_top_k_is_take_ordered(spark, tables_dir):
    for run in (jobs.top_rated, jobs.top_words, jobs.top_rated_details):
        assert "TakeOrderedAndProject" in plan(run(spark, tables_dir))


def test_side_tables_are_broadcast(spark, tables_dir):
    for run in (jobs.reviews_in_area, jobs.reviews_by_address):
        text = plan(run(spark, tables_dir))
        assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_counts_aggregate_before_the_shuffle(spark, tables_dir):
    for run in (jobs.word_count, jobs.entity_counts, jobs.ratings_ranked, jobs.review_counts_by_business):
        text = plan(run(spark, tables_dir))
        assert "partial_" in text, run.__name__


def test_scans_read_only_needed_columns(spark, tables_dir):
    text = plan(jobs.word_count(spark, tables_dir))
    assert "ReadSchema: struct<value:string>" in text
    text = plan(jobs.review_counts_by_business(spark, tables_dir))
    assert "ReadSchema: struct<value:string>" in text


@pytest.mark.parametrize(
    "run",
    [
        jobs.word_count,
        jobs.entity_counts,
        jobs.top_rated_details,
        jobs.reviews_by_address,
        jobs.mean_rating_by_category,
        jobs.top_rated_per_area,
        jobs.comma_to_pipe,
        jobs.approx_top_words,
        jobs.address_change_history,
    ],
)
def test_no_python_evaluation(spark, tables_dir, run):
    text = plan(run(spark, tables_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_lookup_join_broadcasts_measured_side(spark):
    from reviewlake.operators import joins

    facts = spark.range(1000).selectExpr("cast(id % 7 as string) AS business_id", "id")
    side = spark.createDataFrame([("1", "a"), ("2", "b")], "business_id STRING, address STRING")
    text = plan(joins.lookup_join(facts, side, "business_id", broadcast=True))
    assert "BroadcastHashJoin" in text


def test_each_line_is_split_once(spark, tables_dir):
    for run in (jobs.review_counts_by_business, jobs.top_rated, jobs.typed_reviews, jobs.incomplete_dump_lines, jobs.load_audit_by_file):
        physical = plan(run(spark, tables_dir), mode="simple")
        assert physical.count("split(") == 1, run.__name__
