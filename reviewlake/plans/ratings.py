"""Mean ratings, rankings and per-business counts from the dump's review rows.

Every query here aggregates per business (or user, or date) first; partial aggregation combines
each key per input partition, so a business that owns a large share of the reviews costs one row
per partition in the shuffle. Joins to the business side file happen only after that, on one row
per business.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.aggregates import count_by, distinct_rows, mean_by
from reviewlake.operators.columns import format_numbers, with_label
from reviewlake.operators.ordering import sort_by_value, top_k, top_k_text
from reviewlake.operators.sets import union_tagged
from reviewlake.operators.sketches import approx_distinct, approx_quantiles
from reviewlake.sources import records as rec
from reviewlake.plans._sql import BUSINESS_FIELDS, DUMP_FIELDS, LABELS, MEANS, REVIEWS, with_ctes


def business_means(reviews: DataFrame) -> DataFrame:
    """``business_id, avg_stars``: 32-bit mean of stars per business id, from typed review rows."""
    return mean_by(reviews, "business_id", "stars", "avg_stars")


def dump_means(dump: DataFrame) -> DataFrame:
    """Mean rating per business id of the dump's review rows (bad stars fail the job)."""
    return business_means(rec.review_rows(dump).select("business_id", "stars"))


def ratings_ranked(dump: DataFrame) -> DataFrame:
    """Every mean rating, ordered by avg_stars descending then business_id ascending."""
    return sort_by_value(dump_means(dump), "avg_stars", "business_id")


def top_rated(dump: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest mean ratings, ties by business_id ascending."""
    return top_k(dump_means(dump), "avg_stars", "business_id", k)


def business_labels(business_lines: DataFrame) -> DataFrame:
    """``business_id, label`` for every side-file line (key untrimmed, no width check). The label is id, address
    and categories; a missing part stays an empty string between spaces."""
    b = rec.business_lines(business_lines)
    return with_label(b, "label", ["business_id", "address", "categories"]).select("business_id", "label")


def labelled_means(means: DataFrame, business_lines: DataFrame) -> DataFrame:
    """Distinct ``label, avg_stars`` pairs of means joined to every side-file line of their id."""
    joined = means.join(business_labels(business_lines), "business_id", "inner")
    return distinct_rows(joined, ["label", "avg_stars"])


def rank_labelled(pairs: DataFrame, k: int | None = None, order: str = "numeric") -> DataFrame:
    """Order label pairs by avg_stars descending, ties by label descending; keep ``k`` when given.

    ``order="text"`` compares avg_stars as report text, which is the same order for ratings from
    1 to 5 but puts '9.0' above '10.0'.
    """
    if order == "text":
        if k is None:
            return pairs.orderBy(F.col("avg_stars").cast("string").desc(), F.col("label").desc())
        return top_k_text(pairs, "avg_stars", "label", k)
    if order != "numeric":
        raise ValueError("order must be 'numeric' or 'text'")
    ordered = pairs.orderBy(F.col("avg_stars").desc(), F.col("label").desc())
    return ordered if k is None else ordered.limit(k)


def top_rated_details(dump: DataFrame, business_lines: DataFrame, k: int = 10, order: str = "numeric") -> DataFrame:
    """Means joined to side-file labels, distinct, then the ``k`` best (join before limit)."""
    return rank_labelled(labelled_means(dump_means(dump), business_lines), k, order)


def ratings_with_details(dump: DataFrame, business_lines: DataFrame) -> DataFrame:
    """Every distinct (label, avg_stars) pair, ranked, without a limit."""
    return rank_labelled(labelled_means(dump_means(dump), business_lines))


def review_counts_by_business(dump: DataFrame) -> DataFrame:
    """``business_id, n_reviews``: review rows per business id as written."""
    return count_by(rec.review_rows(dump).select("business_id"), "business_id", "n_reviews")


def reviews_per_user(dump: DataFrame) -> DataFrame:
    """``user_id, n_reviews``: review rows per user id as written (the empty id included)."""
    return count_by(rec.review_rows(dump).select("user_id"), "user_id", "n_reviews")


def reviewer_activity_by_month(dump: DataFrame) -> DataFrame:
    """``user_id, month, n_reviews``: review rows per user and calendar month; the month is null where the
    review has no valid date."""
    reviews = rec.review_rows(dump).select("user_id", F.trunc("review_date", "month").alias("month"))
    return count_by(reviews, ["user_id", "month"], "n_reviews")


def star_histogram(dump: DataFrame) -> DataFrame:
    """``business_id, stars, n``: review rows per business and parsed star value."""
    return count_by(rec.review_rows(dump).select("business_id", "stars"), ["business_id", "stars"], "n")


def daily_review_counts(dump: DataFrame) -> DataFrame:
    """``review_date, n_reviews``: review rows per review date, the null date included."""
    return count_by(rec.review_rows(dump).select("review_date"), "review_date", "n_reviews")


def monthly_business_ratings(dump: DataFrame) -> DataFrame:
    """``business_id, review_month, n_reviews, avg_stars``: review rows and mean stars (double) per
    business and calendar month of the review date, to follow how a business's rating moves.

    ``review_month`` is the first day of the month; rows without a valid date are left out. One
    partial aggregate per (business, month), so a business with a large share of reviews is combined
    per partition before the shuffle.
    """
    reviews = rec.review_rows(dump).select("business_id", "review_date", "stars").filter(F.col("review_date").isNotNull())
    monthly = reviews.withColumn("review_month", F.trunc("review_date", "month"))
    return monthly.groupBy("business_id", "review_month").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg(F.col("stars").cast("double")).alias("avg_stars")
    )


def approx_reviewers_per_business(dump: DataFrame) -> DataFrame:
    """``business_id, n_users_est``: HyperLogLog estimate of distinct user ids per business.

    The sketch stays exact for small businesses and has about 0.8% standard error for large ones,
    with memory per business bounded by the sketch size.
    """
    reviews = rec.review_rows(dump).select("business_id", "user_id")
    return reviews.groupBy("business_id").agg(approx_distinct("user_id").alias("n_users_est"))


def approx_rating_percentiles(dump: DataFrame, ps: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """``p, value_est``: quantiles of the per-business mean ratings, each a value that occurs."""
    q = dump_means(dump).agg(approx_quantiles("avg_stars", ps).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("q").alias("value_est"))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("value_est").cast("float"))


def sampled_top_rated(dump: DataFrame, fraction: float = 0.1, seed: int = 17, k: int | None = None) -> DataFrame:
    """Mean ratings estimated from a uniform random sample of review rows (Bernoulli, per row).

    ``business_id, n_sampled, avg_stars_est, std_error``, ordered by the estimate descending, then
    business_id; ``std_error`` is the sample standard deviation over sqrt(n) (null for one row).
    With ``k`` only the ``k`` best estimates are kept.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    reviews = rec.review_rows(dump).select("business_id", "stars")
    sample = reviews if fraction == 1.0 else reviews.sample(withReplacement=False, fraction=fraction, seed=seed)
    est = sample.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_sampled"),
        F.avg("stars").alias("avg_stars_est"),
        (F.stddev_samp("stars") / F.sqrt(F.count(F.lit(1)))).alias("std_error"),
    )
    ordered = est.orderBy(F.col("avg_stars_est").desc(), F.col("business_id").asc())
    return ordered if k is None else ordered.limit(k)


def tagged_union(dump: DataFrame, business_lines: DataFrame) -> DataFrame:
    """``join_key, source, payload``: means tagged 'A' (payload = report text of the mean) and every
    side-file line tagged 'B' (payload = its detail label), duplicates kept."""
    means = format_numbers(dump_means(dump), ["avg_stars"]).toDF("join_key", "payload")
    labels = business_labels(business_lines).select(F.col("business_id").alias("join_key"), F.col("label").alias("payload"))
    return union_tagged({"A": means, "B": labels})


# What the queries above return, stated in DuckDB SQL over the raw tables.
_MEANS = with_ctes(DUMP_FIELDS, REVIEWS, MEANS)

RATINGS_RANKED_SQL = _MEANS + "SELECT business_id, avg_stars FROM means ORDER BY avg_stars DESC, business_id ASC"

TOP_RATED_SQL = RATINGS_RANKED_SQL + " LIMIT 10"

RATINGS_WITH_DETAILS_SQL = with_ctes(DUMP_FIELDS, REVIEWS, MEANS, BUSINESS_FIELDS, LABELS) + (
    "SELECT DISTINCT label, avg_stars FROM means JOIN labels USING (business_id) ORDER BY avg_stars DESC, label DESC"
)

TOP_RATED_DETAILS_SQL = RATINGS_WITH_DETAILS_SQL + " LIMIT 10"

REVIEW_COUNTS_BY_BUSINESS_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + (
    "SELECT business_id, count(*) AS n_reviews FROM reviews GROUP BY business_id"
)

REVIEWS_PER_USER_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + "SELECT user_id, count(*) AS n_reviews FROM reviews GROUP BY user_id"

STAR_HISTOGRAM_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + (
    "SELECT business_id, stars, count(*) AS n FROM reviews GROUP BY business_id, stars"
)

DAILY_REVIEW_COUNTS_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + (
    "SELECT review_date, count(*) AS n_reviews FROM reviews GROUP BY review_date"
)

TAGGED_UNION_SQL = with_ctes(DUMP_FIELDS, REVIEWS, MEANS, BUSINESS_FIELDS, LABELS) + (
    "SELECT business_id AS join_key, 'A' AS source, CAST(avg_stars AS VARCHAR) AS payload FROM means "
    "UNION ALL SELECT business_id AS join_key, 'B' AS source, label AS payload FROM labels"
)

MONTHLY_BUSINESS_RATINGS_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + (
    "SELECT business_id, CAST(date_trunc('month', review_date) AS DATE) AS review_month, count(*) AS n_reviews, "
    "avg(CAST(stars AS DOUBLE)) AS avg_stars FROM reviews WHERE review_date IS NOT NULL GROUP BY business_id, review_month"
)

REVIEWER_ACTIVITY_BY_MONTH_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + (
    "SELECT user_id, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS n_reviews FROM reviews GROUP BY ALL"
)
