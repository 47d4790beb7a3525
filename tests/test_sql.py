"""Every query with an exact result against its DuckDB statement, over the small and the odd tables."""

from __future__ import annotations

import pytest

from conftest import duck, rows
from reviewlake import jobs
from reviewlake.plans import areas, bursts, businesses, categories, ratings, records, reports, reviewers, words

CASES = {
    "word_count": (jobs.word_count, words.WORD_COUNT_SQL),
    "top_words": (jobs.top_words, words.TOP_WORDS_SQL),
    "review_word_count": (jobs.review_word_count, words.REVIEW_WORD_COUNT_SQL),
    "entity_counts": (jobs.entity_counts, records.ENTITY_COUNTS_SQL),
    "record_type_profile": (jobs.record_type_profile, records.RECORD_TYPE_PROFILE_SQL),
    "typed_reviews": (jobs.typed_reviews, records.TYPED_REVIEWS_SQL),
    "typed_users": (jobs.typed_users, records.TYPED_USERS_SQL),
    "typed_businesses": (jobs.typed_businesses, records.TYPED_BUSINESSES_SQL),
    "incomplete_dump_lines": (jobs.incomplete_dump_lines, records.INCOMPLETE_DUMP_LINES_SQL),
    "bad_rating_lines": (jobs.bad_rating_lines, records.BAD_RATING_LINES_SQL),
    "split_fields": (jobs.split_fields, records.SPLIT_FIELDS_SQL),
    "businesses_by_address": (jobs.businesses_by_address, records.BUSINESSES_BY_ADDRESS_SQL),
    "repeated_lines": (jobs.repeated_lines, records.REPEATED_LINES_SQL),
    "load_audit_by_file": (jobs.load_audit_by_file, records.LOAD_AUDIT_BY_FILE_SQL),
    "dedup_dump_lines": (jobs.dedup_dump_lines, records.DEDUP_DUMP_LINES_SQL),
    "top_rated": (jobs.top_rated, ratings.TOP_RATED_SQL),
    "ratings_ranked": (jobs.ratings_ranked, ratings.RATINGS_RANKED_SQL),
    "top_rated_details": (jobs.top_rated_details, ratings.TOP_RATED_DETAILS_SQL),
    "ratings_with_details": (jobs.ratings_with_details, ratings.RATINGS_WITH_DETAILS_SQL),
    "review_counts_by_business": (jobs.review_counts_by_business, ratings.REVIEW_COUNTS_BY_BUSINESS_SQL),
    "reviews_per_user": (jobs.reviews_per_user, ratings.REVIEWS_PER_USER_SQL),
    "star_histogram": (jobs.star_histogram, ratings.STAR_HISTOGRAM_SQL),
    "daily_review_counts": (jobs.daily_review_counts, ratings.DAILY_REVIEW_COUNTS_SQL),
    "tagged_union": (jobs.tagged_union, ratings.TAGGED_UNION_SQL),
    "monthly_business_ratings": (jobs.monthly_business_ratings, ratings.MONTHLY_BUSINESS_RATINGS_SQL),
    "latest_business_address": (jobs.latest_business_address, businesses.LATEST_BUSINESS_ADDRESS_SQL),
    "address_change_history": (jobs.address_change_history, businesses.ADDRESS_CHANGE_HISTORY_SQL),
    "orphan_reviews": (jobs.orphan_reviews, businesses.ORPHAN_REVIEWS_SQL),
    "reviews_with_business_rows": (jobs.reviews_with_business_rows, businesses.REVIEWS_WITH_BUSINESS_ROWS_SQL),
    "reviews_in_area": (jobs.reviews_in_area, areas.REVIEWS_IN_AREA_SQL),
    "area_reviewer_counts": (jobs.area_reviewer_counts, areas.AREA_REVIEWER_COUNTS_SQL),
    "reviews_by_address": (jobs.reviews_by_address, areas.REVIEWS_BY_ADDRESS_SQL),
    "top_rated_in_area": (jobs.top_rated_in_area, areas.TOP_RATED_IN_AREA_SQL),
    "mean_rating_by_area": (jobs.mean_rating_by_area, areas.MEAN_RATING_BY_AREA_SQL),
    "mean_rating_by_category": (jobs.mean_rating_by_category, areas.MEAN_RATING_BY_CATEGORY_SQL),
    "top_rated_per_area": (jobs.top_rated_per_area, areas.TOP_RATED_PER_AREA_SQL),
    "rating_subtotals": (jobs.rating_subtotals, areas.RATING_SUBTOTALS_SQL),
    "ratings_at_each_address": (jobs.ratings_at_each_address, businesses.RATINGS_AT_EACH_ADDRESS_SQL),
    "businesses_sharing_reviewers": (jobs.businesses_sharing_reviewers, reviewers.BUSINESSES_SHARING_REVIEWERS_SQL),
    "review_bursts": (jobs.review_bursts, bursts.REVIEW_BURSTS_SQL),
    "word_rating_trends": (jobs.word_rating_trends, words.WORD_RATING_TRENDS_SQL),
    "business_keywords": (jobs.business_keywords, words.BUSINESS_KEYWORDS_SQL),
    "comma_to_pipe": (jobs.comma_to_pipe, categories.COMMA_TO_PIPE_SQL),
    "rating_report_roundtrip": (jobs.rating_report_roundtrip, reports.RATING_REPORT_ROUNDTRIP_SQL),
    "resumable_top_rated_details": (jobs.resumable_top_rated_details, ratings.TOP_RATED_DETAILS_SQL),
    "business_dimension_upsert": (jobs.business_dimension_upsert, businesses.LATEST_BUSINESS_ADDRESS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    run, sql = CASES[name]
    tables_dir = f"{data_root}/{folder}"
    assert rows(run(spark, tables_dir)) == duck(tables_dir, sql)


def test_ranked_queries_are_ordered(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    ranked = [(r["avg_stars"], r["business_id"]) for r in jobs.ratings_ranked(spark, tables_dir).collect()]
    assert ranked == sorted(ranked, key=lambda t: (-t[0], t[1].encode()))
    details = [(r["avg_stars"], r["label"]) for r in jobs.ratings_with_details(spark, tables_dir).collect()]
    assert details == sorted(details, key=lambda t: (-t[0], [-b for b in t[1].encode()] + [1]))
