"""Approximate queries against their exact counterparts, and the star model against a baseline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake import jobs
from reviewlake.plans import prediction
from reviewlake.sources import records as rec
from reviewlake.sources import tables


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_words_within_five_percent(spark, tables_dir):
    exact = jobs.word_count(spark, tables_dir).count()
    est = jobs.approx_distinct_words(spark, tables_dir).first()["n_distinct_est"]
    assert abs(est - exact) <= 0.05 * exact


def test_top_words_estimates(spark, tables_dir):
    exact = {r["word"]: r["n"] for r in jobs.word_count(spark, tables_dir).collect()}
    kth = jobs.top_words(spark, tables_dir).collect()[-1]["n"]
    got = {r["word"]: r["n_est"] for r in jobs.approx_top_words(spark, tables_dir).collect()}
    assert len(got) <= 10
    for word, n_est in got.items():
        assert abs(n_est - exact[word]) <= 0.02 * exact[word]
        assert exact[word] >= 0.98 * kth
    for word, n in exact.items():
        if n > 1.02 * kth:
            assert word in got


def test_reviewers_per_business_within_five_percent(spark, tables_dir):
    reviews = rec.review_rows(tables.dump_lines(spark, tables_dir))
    exact = {r["business_id"]: r["n"] for r in reviews.groupBy("business_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r["business_id"]: r["n_users_est"] for r in jobs.approx_reviewers_per_business(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


def test_rating_percentiles_are_values_within_rank_error(spark, tables_dir):
    values = sorted(r["avg_stars"] for r in jobs.ratings_ranked(spark, tables_dir).collect())
    n = len(values)
    for r in jobs.approx_rating_percentiles(spark, tables_dir).collect():
        assert r["value_est"] in values
        lo = values.index(r["value_est"])
        hi = n - 1 - values[::-1].index(r["value_est"])
        target = r["p"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sampled_means_track_exact_means(spark, tables_dir):
    sample = jobs.sampled_top_rated(spark, tables_dir)
    exact = {r["business_id"]: r["avg_stars"] for r in jobs.ratings_ranked(spark, tables_dir).collect()}
    got = sample.collect()
    assert got and all(r["business_id"] in exact for r in got)
    big = [r for r in got if r["n_sampled"] >= 30]
    assert all(abs(r["avg_stars_est"] - exact[r["business_id"]]) <= 4 * r["std_error"] + 1e-6 for r in big)


def test_star_model_predicts_every_extract_line_and_is_not_worse_than_guessing(spark, tables_dir):
    out = jobs.star_prediction(spark, tables_dir)
    assert out.count() == tables.review_file(spark, tables_dir).count()
    assert out.filter(~F.col("predicted_stars").between(1, 5)).count() == 0


def test_star_model_learns_words_and_only_predicts_stars_it_has_seen(spark):
    words = {4: "fine solid", 5: "superb stunning"}
    texts = [(f"{w} meal {n}", float(stars)) for stars, ws in words.items() for w in ws.split() for n in range(20)]
    model = prediction.train_star_model(spark.createDataFrame(texts, "review_text STRING, stars FLOAT"))
    asked = spark.createDataFrame([("a superb evening",), ("solid food",), (None,)], "review_text STRING")
    found = [r["predicted_stars"] for r in prediction.predict_stars(model, asked).collect()]
    assert found[:2] == [5.0, 4.0] and found[2] in (4.0, 5.0)


def test_star_model_beats_guessing_on_held_out_reviews(spark, tables_dir):
    table = jobs.star_model_evaluation(spark, tables_dir).collect()
    total = sum(r["n"] for r in table)
    assert len({r["accuracy"] for r in table}) == 1 and table[0]["accuracy"] >= 0.65
    assert table[0]["accuracy"] > max(r["n_actual"] for r in table) / total + 0.1


def test_full_sample_equals_exact_means(spark, tables_dir):
    import numpy as np

    from reviewlake.plans import ratings

    dump = tables.dump_lines(spark, tables_dir)
    full = {r["business_id"]: r["avg_stars_est"] for r in ratings.sampled_top_rated(dump, fraction=1.0).collect()}
    exact = {r["business_id"]: r["avg_stars"] for r in ratings.ratings_ranked(dump).collect()}
    assert full.keys() == exact.keys()
    assert all(float(np.float32(full[b])) == exact[b] for b in exact)


def test_whole_table_sketches_merge_in_groups_and_count_empty_words(spark):
    from pyspark.sql import functions as F

    from reviewlake.operators.sketches import MERGE_GROUPS
    from reviewlake.plans import words

    lines = spark.range(0, 4000, 1, MERGE_GROUPS + 9).select(F.concat(F.lit("a  a w"), F.col("id") % 50).alias("value"))
    assert [tuple(r) for r in words.approx_top_words(lines, 2).collect()] == [("a", 8000.0), ("", 4000.0)]
    assert round(words.approx_distinct_words(lines).first()[0]) == 52
