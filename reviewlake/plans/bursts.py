"""Bursts of reviews: longest series of a business's reviews with no long gap between neighbouring dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.plans._sql import DUMP_FIELDS, REVIEWS, with_ctes
from reviewlake.sources import records as rec

GAP_DAYS = 7


def daily_ratings(dump: DataFrame) -> DataFrame:
    """``business_id, review_date, n_reviews, sum_stars`` of the dump's review rows with a valid date."""
    reviews = rec.review_rows(dump).select("business_id", "review_date", "stars").filter(F.col("review_date").isNotNull())
    return reviews.groupBy("business_id", "review_date").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum(F.col("stars").cast("double")).alias("sum_stars")
    )


def bursts_of_days(daily: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """``business_id, first_date, last_date, n_reviews, avg_stars``: one row per burst of :func:`daily_ratings` rows.

    Dates at most ``gap_days`` apart belong together. A business has at most one row per calendar day here, however
    many reviews it has, so going through its days in order stays small.
    """
    by_date = Window.partitionBy("business_id").orderBy("review_date")
    apart = F.datediff("review_date", F.lag("review_date").over(by_date)) > gap_days
    numbered = daily.withColumn("starts", apart.cast("int")).withColumn("burst", F.coalesce(F.sum("starts").over(by_date), F.lit(0)))
    return numbered.groupBy("business_id", "burst").agg(
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
        F.sum("n_reviews").cast("long").alias("n_reviews"),
        (F.sum("sum_stars") / F.sum("n_reviews")).alias("avg_stars"),
    ).drop("burst")


def review_bursts(dump: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """The bursts of all businesses, single reviews included."""
    return bursts_of_days(daily_ratings(dump), gap_days)


# What review_bursts returns, stated in DuckDB SQL over the raw table.
REVIEW_BURSTS_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + """, dated AS (
  SELECT business_id, review_date, stars, coalesce(review_date - lag(review_date) OVER w > 7, false) AS starts
  FROM reviews WHERE review_date IS NOT NULL WINDOW w AS (PARTITION BY business_id ORDER BY review_date)),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY business_id ORDER BY review_date) AS burst FROM dated)
SELECT business_id, min(review_date) AS first_date, max(review_date) AS last_date, count(*) AS n_reviews,
       avg(CAST(stars AS DOUBLE)) AS avg_stars
FROM numbered GROUP BY business_id, burst"""
