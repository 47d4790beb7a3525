"""What reviewers tell about businesses beyond plain means: fair ratings and shared audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.effects import two_way_offsets
from reviewlake.operators.overlap import overlapping_sets
from reviewlake.plans._sql import DUMP_FIELDS, REVIEWS, with_ctes
from reviewlake.sources import records as rec


def adjusted_ratings(dump: DataFrame, penalty: float = 5.0) -> DataFrame:
    """``business_id, n_reviews, adjusted_stars``: what a business's stars would be if an average user had given them.

    Each business and each user has an offset to the mean of all stars; together they explain the reviews with
    the least squared error. ``penalty`` draws the offsets of businesses and users with few reviews to 0.
    """
    reviews = rec.review_rows(dump).select("business_id", "user_id", "stars")
    found = two_way_offsets(reviews, "business_id", "user_id", "stars", penalty)
    return found.select("business_id", F.col("n").alias("n_reviews"), (F.col("mean") + F.col("offset")).alias("adjusted_stars"))


def businesses_sharing_reviewers(dump: DataFrame, threshold: float = 0.1) -> DataFrame:
    """``business_a, business_b, n_shared, overlap``: pairs of businesses of whose users at least ``threshold`` reviewed both."""
    pairs = overlapping_sets(rec.review_rows(dump).select("business_id", "user_id"), "business_id", "user_id", threshold)
    return pairs.select(F.col("a").alias("business_a"), F.col("b").alias("business_b"), "n_shared", "overlap")


# What businesses_sharing_reviewers returns, stated in DuckDB SQL over the raw table.
BUSINESSES_SHARING_REVIEWERS_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + """, members AS (
  SELECT DISTINCT business_id, user_id FROM reviews),
sizes AS (SELECT business_id, count(*) AS n FROM members GROUP BY business_id),
shared AS (
  SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS n_shared
  FROM members a JOIN members b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY ALL)
SELECT business_a, business_b, n_shared, n_shared / (s.n + t.n - n_shared) AS overlap
FROM shared JOIN sizes s ON s.business_id = business_a JOIN sizes t ON t.business_id = business_b
WHERE n_shared / (s.n + t.n - n_shared) >= 0.1"""
