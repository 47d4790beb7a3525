"""Runners: every query over the Parquet tables of one folder, as ``run(spark, tables_dir) -> DataFrame``.

The runners only load tables and call the query functions in ``reviewlake.plans``; nothing runs
until the returned DataFrame is acted on (except the queries that must write a folder first).
Folders written by runners go under the session's checkpoint folder (``sources.paths``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.plans import areas, bursts, businesses, categories, dimension, prediction, ratings, recommendations, records, reports
from reviewlake.plans import reviewers, words
from reviewlake.sources import tables
from reviewlake.sources.paths import new_work_dir


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n``: occurrences of every token over all lines (repeated lines count each time). Reads
    text_lines."""
    return words.word_count(tables.text_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens, ties by word ascending; the empty token competes too. Reads
    text_lines."""
    return words.top_words(tables.text_lines(spark, tables_dir), k=k)


def review_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n`` over the texts (field 1) of the dump's review rows. Reads dump_lines."""
    return words.review_word_count(tables.dump_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_distinct_est``: HyperLogLog estimate of the number of distinct tokens. Reads text_lines."""
    return words.approx_distinct_words(tables.text_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``word, n_est``: the ``k`` most frequent tokens estimated with a frequent-items sketch. Reads
    text_lines."""
    return words.approx_top_words(tables.text_lines(spark, tables_dir), k=k)


def entity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_type, n``: complete lines of each known type (business, review, user). Reads
    dump_lines."""
    return records.entity_counts(tables.dump_lines(spark, tables_dir))


def record_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_type, n, known``: complete lines per exact field-22 value, known or not. Reads
    dump_lines."""
    return records.record_type_profile(tables.dump_lines(spark, tables_dir))


def typed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows of the dump with their file position; bad stars fail the job. Reads dump_lines."""
    return records.typed_reviews(tables.dump_lines(spark, tables_dir))


def typed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows of the dump: file_name, line_no, user_id, handle, member_since, review_count. Reads
    dump_lines."""
    return records.typed_users(tables.dump_lines(spark, tables_dir))


def typed_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every side-file line as typed columns, with no width or type check. Reads business_file."""
    return records.typed_businesses(tables.business_file(spark, tables_dir))


def incomplete_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing the width guard, with their field count (after dropping trailing empties). Reads
    dump_lines."""
    return records.incomplete_dump_lines(tables.dump_lines(spark, tables_dir))


def bad_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review-extract lines whose stars field (20, after trimming the line) is not a decimal number.
    Reads review_file."""
    return records.bad_rating_lines(tables.review_file(spark, tables_dir))


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, fields, n_fields``: each line as its list of positional fields. Reads
    review_file."""
    return records.split_fields(tables.review_file(spark, tables_dir))


def businesses_by_address(spark: SparkSession, tables_dir: str, needle: str = "Palo") -> DataFrame:
    """Complete business records whose address contains ``needle``, labelled ``'bus::' + categories + '
    ' + address``. Duplicates stay. Reads dump_lines."""
    return records.businesses_by_address(tables.dump_lines(spark, tables_dir), needle=needle)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``value, n_rows, n_positions`` for non-blank line values held by two or more rows. Reads
    dump_lines."""
    return records.repeated_lines(tables.dump_lines(spark, tables_dir))


def load_audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: landed_at, rows, distinct positions, complete rows and rows of each known type.
    Reads dump_lines."""
    return records.load_audit_by_file(tables.dump_lines(spark, tables_dir))


def dedup_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (file_name, line_no); re-delivered copies of a position are identical. Reads
    dump_lines."""
    return records.dedup_dump_lines(tables.dump_lines(spark, tables_dir))


def top_rated(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest mean ratings, ties by business_id ascending. Reads dump_lines."""
    return ratings.top_rated(tables.dump_lines(spark, tables_dir), k=k)


def ratings_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mean rating, ordered by avg_stars descending then business_id ascending. Reads dump_lines."""
    return ratings.ratings_ranked(tables.dump_lines(spark, tables_dir))


def top_rated_details(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Means joined to side-file labels, distinct, then the ``k`` best (join before limit). Reads
    dump_lines, business_file."""
    return ratings.top_rated_details(tables.dump_lines(spark, tables_dir), tables.business_file(spark, tables_dir), k=k)


def ratings_with_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct (label, avg_stars) pair, ranked, without a limit. Reads dump_lines,
    business_file."""
    return ratings.ratings_with_details(tables.dump_lines(spark, tables_dir), tables.business_file(spark, tables_dir))


def review_counts_by_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``business_id, n_reviews``: review rows per business id as written. Reads dump_lines."""
    return ratings.review_counts_by_business(tables.dump_lines(spark, tables_dir))


def reviews_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, n_reviews``: review rows per user id as written (the empty id included). Reads
    dump_lines."""
    return ratings.reviews_per_user(tables.dump_lines(spark, tables_dir))


def reviewer_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, month, n_reviews``: review rows per user and month of the review date. Reads dump_lines."""
    return ratings.reviewer_activity_by_month(tables.dump_lines(spark, tables_dir))


def word_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n_reviews, avg_stars``: mean stars of the reviews that use each word. Reads dump_lines."""
    return words.word_ratings(tables.dump_lines(spark, tables_dir))


def star_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``business_id, stars, n``: review rows per business and parsed star value. Reads dump_lines."""
    return ratings.star_histogram(tables.dump_lines(spark, tables_dir))


def daily_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``review_date, n_reviews``: review rows per review date, the null date included. Reads
    dump_lines."""
    return ratings.daily_review_counts(tables.dump_lines(spark, tables_dir))


def monthly_business_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``business_id, review_month, n_reviews, avg_stars``: review rows and mean stars (double) per
    business and calendar month of the review date, to follow how a business's rating moves. Reads
    dump_lines."""
    return ratings.monthly_business_ratings(tables.dump_lines(spark, tables_dir))


def approx_reviewers_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``business_id, n_users_est``: HyperLogLog estimate of distinct user ids per business. Reads
    dump_lines."""
    return ratings.approx_reviewers_per_business(tables.dump_lines(spark, tables_dir))


def approx_rating_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``p, value_est``: quantiles of the per-business mean ratings, each a value that occurs. Reads
    dump_lines."""
    return ratings.approx_rating_percentiles(tables.dump_lines(spark, tables_dir))


def sampled_top_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ratings estimated from a uniform random sample of review rows (Bernoulli, per row). Reads
    dump_lines."""
    return ratings.sampled_top_rated(tables.dump_lines(spark, tables_dir))


def tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``join_key, source, payload``: means tagged 'A' (payload = report text of the mean) and every
    side-file line tagged 'B' (payload = its detail label), duplicates kept. Reads dump_lines,
    business_file."""
    return ratings.tagged_union(tables.dump_lines(spark, tables_dir), tables.business_file(spark, tables_dir))


def latest_business_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trimmed business id: the last line by ``order`` wins (unique per line). Reads
    business_file."""
    return businesses.latest_business_address(tables.business_file(spark, tables_dir))


def address_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses with at least two distinct addresses: line and address counts, first and last
    address. Reads business_file."""
    return businesses.address_change_history(tables.business_file(spark, tables_dir))


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``business_id, n_reviews`` for review business ids that no side-file line names exactly. Reads
    dump_lines, business_file."""
    return businesses.orphan_reviews(tables.dump_lines(spark, tables_dir), tables.business_file(spark, tables_dir))


def reviews_with_business_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review row paired with every side-file line of the same (untrimmed) business id. Reads
    dump_lines, business_file."""
    return businesses.reviews_with_business_rows(tables.dump_lines(spark, tables_dir), tables.business_file(spark, tables_dir))


def reviews_in_area(spark: SparkSession, tables_dir: str, needle: str = "Stanford") -> DataFrame:
    """``user_id, review_text`` of extract lines whose field 2 names a business with any side-file line
    in the area. Repeated business lines add nothing; repeated review lines stay. Reads review_file,
    business_file."""
    return areas.reviews_in_area(
        tables.review_file(spark, tables_dir), tables.business_file(spark, tables_dir), needle=needle
    )


def area_reviewer_counts(spark: SparkSession, tables_dir: str, needle: str = "Stanford") -> DataFrame:
    """``user_id, n_reviews``: reviews each user wrote about businesses of the area. Reads review_file,
    business_file."""
    return areas.area_reviewer_counts(
        tables.review_file(spark, tables_dir), tables.business_file(spark, tables_dir), needle=needle
    )


def reviews_by_address(spark: SparkSession, tables_dir: str, needle: str = "Stanford") -> DataFrame:
    """``user_id, review_text`` (trimmed) of reviews whose business's latest address contains
    ``needle``. Reads review_file, business_file."""
    return areas.reviews_by_address(
        tables.review_file(spark, tables_dir), tables.business_file(spark, tables_dir), needle=needle
    )


def top_rated_in_area(spark: SparkSession, tables_dir: str, needle: str = "Stanford", k: int = 10) -> DataFrame:
    """The ``k`` best mean ratings among businesses with any side-file line in the area. Reads
    dump_lines, business_file."""
    return areas.top_rated_in_area(
        tables.dump_lines(spark, tables_dir), tables.business_file(spark, tables_dir), needle=needle, k=k
    )


def mean_rating_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``area, n_reviews, avg_stars`` over reviews joined to each business's latest area. Reads
    dump_lines, business_file."""
    return areas.mean_rating_by_area(tables.dump_lines(spark, tables_dir), tables.business_file(spark, tables_dir))


def mean_rating_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``category, n_reviews, avg_stars``: a review counts for every category of its business's latest
    category list. Reads dump_lines, business_file."""
    return areas.mean_rating_by_category(tables.dump_lines(spark, tables_dir), tables.business_file(spark, tables_dir))


def top_rated_per_area(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """``area, rank, business_id, avg_stars``: the ``k`` best businesses of every latest area. Reads
    dump_lines, business_file."""
    return areas.top_rated_per_area(tables.dump_lines(spark, tables_dir), tables.business_file(spark, tables_dir), k=k)


def comma_to_pipe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``business_id, piped`` for every row (repeated rows kept). Reads business_categories."""
    return categories.comma_to_pipe(tables.business_categories(spark, tables_dir))


def rating_report_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the rating report to a new folder under the checkpoint folder and reads it back."""
    folder = new_work_dir(spark, "rating-report")
    return reports.rating_report_roundtrip(spark, tables.dump_lines(spark, tables_dir), folder)


def resumable_top_rated_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs both stages in a new working folder under the checkpoint folder."""
    work = new_work_dir(spark, "top-rated-details")
    return reports.resumable_top_rated_details(
        spark, tables.dump_lines(spark, tables_dir), tables.business_file(spark, tables_dir), work
    )


def business_dimension_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the business side file into a new dimension table under the checkpoint folder, then
    merges it again (a re-run changes nothing), and returns the table."""
    table = new_work_dir(spark, "business-dimension")
    lines = tables.business_file(spark, tables_dir)
    dimension.merge_business_lines(spark, table, lines)
    dimension.merge_business_lines(spark, table, lines)
    return dimension.read_business_table(spark, table)


def adjusted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``business_id, n_reviews, adjusted_stars``: ratings freed of how generous or strict each business's users
    are. Reads dump_lines."""
    return reviewers.adjusted_ratings(tables.dump_lines(spark, tables_dir))


def businesses_sharing_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``business_a, business_b, n_shared, overlap``: pairs of businesses a tenth or more of whose users reviewed
    both. Reads dump_lines."""
    return reviewers.businesses_sharing_reviewers(tables.dump_lines(spark, tables_dir))


def business_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, rank, business_id, score``: ten businesses for every user that they have not reviewed. Reads
    dump_lines."""
    return recommendations.business_recommendations(tables.dump_lines(spark, tables_dir))


def review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``business_id, first_date, last_date, n_reviews, avg_stars``: series of reviews with gaps of at most 7 days.
    Reads dump_lines."""
    return bursts.review_bursts(tables.dump_lines(spark, tables_dir))


def rating_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ratings by area, category and month with every subtotal. Reads dump_lines, business_file."""
    return areas.rating_subtotals(tables.dump_lines(spark, tables_dir), tables.business_file(spark, tables_dir))


def word_rating_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, quarter, n_reviews, avg_stars``: mean stars of the reviews that use each word, per quarter. Reads
    dump_lines."""
    return words.word_rating_trends(tables.dump_lines(spark, tables_dir))


def business_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``business_id, rank, word, n_reviews, score``: the ten words each business is known for. Reads dump_lines."""
    return words.business_keywords(tables.dump_lines(spark, tables_dir))


def ratings_at_each_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``business_id, address, n_reviews, avg_stars``: mean stars of each business at each of its addresses. Reads
    dump_lines."""
    return businesses.ratings_at_each_address(tables.dump_lines(spark, tables_dir))


def star_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains on the dump's review rows, predicts the review extract's stars."""
    return prediction.star_prediction(tables.dump_lines(spark, tables_dir), tables.review_file(spark, tables_dir))


def star_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy and confusion counts of the star classifier. Reads opinion_lines."""
    return prediction.star_model_evaluation(tables.read_table(spark, tables_dir, "opinion_lines"))
