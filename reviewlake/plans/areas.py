"""Reviews and ratings by business area or address, against the business side file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.aggregates import count_by
from reviewlake.operators.joins import broadcast_semi_join
from reviewlake.operators.ordering import top_k, top_k_per_group
from reviewlake.plans.businesses import LINE_ORDER, latest_business_address
from reviewlake.plans.ratings import dump_means
from reviewlake.sources import records as rec
from reviewlake.plans._sql import BUSINESS_FIELDS, DUMP_FIELDS, LATEST, MEANS, REVIEW_EXTRACT, REVIEWS, ctl_trim, with_ctes


def area_business_ids(business_lines: DataFrame, needle: str) -> DataFrame:
    """Untrimmed field 2 of every side-file line whose area (field 4) contains ``needle``."""
    b = rec.business_lines(business_lines)
    return b.filter(F.col("area").contains(needle)).select("business_id")


def reviews_in_area(review_lines: DataFrame, business_lines: DataFrame, needle: str = "Stanford", broadcast: bool | None = True) -> DataFrame:
    """``user_id, review_text`` of extract lines whose field 2 names a business with any side-file
    line in the area. Repeated business lines add nothing; repeated review lines stay.

    The matching ids are few, so they are broadcast (after a size check) and the reviews are
    filtered where they are read, with no shuffle.
    """
    reviews = rec.extract_reviews(review_lines)
    hits = broadcast_semi_join(reviews, area_business_ids(business_lines, needle), "business_id", broadcast)
    return hits.select("user_id", "review_text")


def area_reviewer_counts(review_lines: DataFrame, business_lines: DataFrame, needle: str = "Stanford") -> DataFrame:
    """``user_id, n_reviews``: reviews each user wrote about businesses of the area."""
    return count_by(reviews_in_area(review_lines, business_lines, needle), "user_id", "n_reviews")


def reviews_by_address(
    review_lines: DataFrame,
    business_lines: DataFrame,
    needle: str = "Stanford",
    broadcast: bool | None = True,
    order: Sequence[str] = LINE_ORDER,
) -> DataFrame:
    """``user_id, review_text`` (trimmed) of reviews whose business's latest address contains ``needle``.

    The last version of each business is found first and only then matched, so an address the
    business has moved away from does not count.
    """
    latest = latest_business_address(business_lines, order)
    keys = latest.filter(F.col("address").contains(needle)).select("business_id")
    reviews = rec.extract_reviews(review_lines, trim_fields=True)
    return broadcast_semi_join(reviews, keys, "business_id", broadcast).select("user_id", "review_text")


def top_rated_in_area(dump: DataFrame, business_lines: DataFrame, needle: str = "Stanford", k: int = 10) -> DataFrame:
    """The ``k`` best mean ratings among businesses with any side-file line in the area."""
    means = broadcast_semi_join(dump_means(dump), area_business_ids(business_lines, needle), "business_id", None)
    return top_k(means, "avg_stars", "business_id", k)


def _business_sums(dump: DataFrame) -> DataFrame:
    reviews = rec.review_rows(dump).select("business_id", "stars")
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum(F.col("stars").cast("double")).alias("sum_stars")
    )


def mean_rating_by_area(dump: DataFrame, business_lines: DataFrame) -> DataFrame:
    """``area, n_reviews, avg_stars`` over reviews joined to each business's latest area.

    Reviews are reduced to (count, sum) per business before the join, and the per-area mean is
    merged from those partial sums.
    """
    areas = latest_business_address(business_lines).select("business_id", "area")
    joined = _business_sums(dump).join(areas, "business_id", "inner")
    return joined.groupBy("area").agg(
        F.sum("n_reviews").cast("long").alias("n_reviews"), (F.sum("sum_stars") / F.sum("n_reviews")).alias("avg_stars")
    )


def business_category_list(categories) -> F.Column:
    """Distinct non-empty categories of a comma list, each stripped of U+0020 at both ends."""
    pieces = F.transform(F.split(categories, ",", -1), lambda x: F.trim(x))
    return F.array_distinct(F.filter(pieces, lambda x: x != ""))


def mean_rating_by_category(dump: DataFrame, business_lines: DataFrame) -> DataFrame:
    """``category, n_reviews, avg_stars``: a review counts for every category of its business's
    latest category list."""
    cats = latest_business_address(business_lines).select(
        "business_id", F.explode(business_category_list(F.col("categories"))).alias("category")
    )
    joined = _business_sums(dump).join(cats, "business_id", "inner")
    return joined.groupBy("category").agg(
        F.sum("n_reviews").cast("long").alias("n_reviews"), (F.sum("sum_stars") / F.sum("n_reviews")).alias("avg_stars")
    )


def rating_subtotals(dump: DataFrame, business_lines: DataFrame) -> DataFrame:
    """``area, category, month, all_areas, all_categories, all_months, n_reviews, avg_stars``: mean ratings of every
    combination and of every subtotal.

    In a subtotal the columns that it sums over are null and flagged. A review counts under each category of its
    business but once in rows over all categories, so those rows are summed apart from the others. Reviews are
    reduced to one row per business and month before the join.
    """
    monthly = (
        rec.review_rows(dump)
        .select("business_id", F.trunc("review_date", "month").alias("month"), F.col("stars").cast("double").alias("stars"))
        .groupBy("business_id", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    )
    latest = latest_business_address(business_lines).select("business_id", "area", business_category_list(F.col("categories")).alias("cats"))
    joined = monthly.join(latest, "business_id")
    listed = joined.select("area", F.explode("cats").alias("category"), "month", "n", "s")

    def totals(rows: DataFrame, *fixed: str) -> DataFrame:
        area, month, own = F.col("area"), F.col("month"), [F.col(c) for c in fixed]
        sets = [[*own, area, month], [*own, area], [*own, month], own]
        return rows.groupingSets(sets, *own, area, month).agg(
            (F.grouping("area") == 1).alias("all_areas"),
            (F.grouping("month") == 1).alias("all_months"),
            F.sum("n").cast("long").alias("n_reviews"),
            (F.sum("s") / F.sum("n")).alias("avg_stars"),
        )

    by_category = totals(listed, "category").withColumn("all_categories", F.lit(False))
    overall = totals(joined).withColumns({"category": F.lit(None).cast("string"), "all_categories": F.lit(True)})
    return by_category.unionByName(overall).filter("n_reviews > 0").select(
        "area", "category", "month", "all_areas", "all_categories", "all_months", "n_reviews", "avg_stars"
    )


def top_rated_per_area(dump: DataFrame, business_lines: DataFrame, k: int = 3) -> DataFrame:
    """``area, rank, business_id, avg_stars``: the ``k`` best businesses of every latest area."""
    areas = latest_business_address(business_lines).select("business_id", "area")
    joined = dump_means(dump).join(areas, "business_id", "inner")
    ranked = top_k_per_group(joined, "area", "avg_stars", "business_id", k)
    return ranked.select("area", "rank", "business_id", "avg_stars")


# What the queries above return, stated in DuckDB SQL over the raw tables (needle 'Stanford').
_AREA_IDS = "SELECT b.f[3] FROM business_fields b WHERE contains(b.f[5], 'Stanford')"

REVIEWS_IN_AREA_SQL = with_ctes(BUSINESS_FIELDS, REVIEW_EXTRACT) + (
    f"SELECT e.f[9] AS user_id, e.f[2] AS review_text FROM extract e WHERE e.f[3] IN ({_AREA_IDS})"
)

AREA_REVIEWER_COUNTS_SQL = with_ctes(BUSINESS_FIELDS, REVIEW_EXTRACT) + (
    f"SELECT e.f[9] AS user_id, count(*) AS n_reviews FROM extract e WHERE e.f[3] IN ({_AREA_IDS}) GROUP BY e.f[9]"
)

REVIEWS_BY_ADDRESS_SQL = with_ctes(LATEST, REVIEW_EXTRACT) + (
    f"SELECT {ctl_trim('e.f[9]')} AS user_id, {ctl_trim('e.f[2]')} AS review_text FROM extract e "
    f"WHERE {ctl_trim('e.f[3]')} IN (SELECT business_id FROM latest WHERE contains(address, 'Stanford'))"
)

TOP_RATED_IN_AREA_SQL = with_ctes(DUMP_FIELDS, REVIEWS, MEANS, BUSINESS_FIELDS) + (
    f"SELECT business_id, avg_stars FROM means WHERE business_id IN ({_AREA_IDS}) "
    "ORDER BY avg_stars DESC, business_id ASC LIMIT 10"
)

TOP_RATED_PER_AREA_SQL = with_ctes(DUMP_FIELDS, REVIEWS, MEANS, LATEST) + (
    "SELECT area, rank, business_id, avg_stars FROM ("
    "SELECT l.area, CAST(row_number() OVER (PARTITION BY l.area ORDER BY m.avg_stars DESC, m.business_id ASC) AS INTEGER) AS rank, "
    "m.business_id, m.avg_stars FROM means m JOIN latest l ON m.business_id = l.business_id) WHERE rank <= 3"
)

MEAN_RATING_BY_AREA_SQL = with_ctes(DUMP_FIELDS, REVIEWS, LATEST) + (
    "SELECT l.area, count(*) AS n_reviews, avg(CAST(r.stars AS DOUBLE)) AS avg_stars "
    "FROM reviews r JOIN latest l ON r.business_id = l.business_id GROUP BY l.area"
)

MEAN_RATING_BY_CATEGORY_SQL = with_ctes(DUMP_FIELDS, REVIEWS, LATEST) + (
    ", cats AS (SELECT business_id, unnest(list_distinct(list_filter(list_transform(string_split(categories, ','), "
    "lambda x: trim(x, ' ')), lambda x: x <> ''))) AS category FROM latest WHERE categories IS NOT NULL)\n"
    "SELECT c.category, count(*) AS n_reviews, avg(CAST(r.stars AS DOUBLE)) AS avg_stars "
    "FROM reviews r JOIN cats c ON r.business_id = c.business_id GROUP BY c.category"
)

RATING_SUBTOTALS_SQL = with_ctes(DUMP_FIELDS, REVIEWS, LATEST) + """, placed AS (
  SELECT l.area, l.categories, CAST(date_trunc('month', r.review_date) AS DATE) AS month, CAST(r.stars AS DOUBLE) AS stars
  FROM reviews r JOIN latest l ON r.business_id = l.business_id),
listed AS (
  SELECT area, month, stars, unnest(list_distinct(list_filter(list_transform(string_split(categories, ','),
         lambda x: trim(x, ' ')), lambda x: x <> ''))) AS category FROM placed WHERE categories IS NOT NULL)
SELECT area, category, month, grouping(area) = 1 AS all_areas, false AS all_categories, grouping(month) = 1 AS all_months,
       count(*) AS n_reviews, avg(stars) AS avg_stars
FROM listed GROUP BY GROUPING SETS ((category, area, month), (category, area), (category, month), (category))
UNION ALL
SELECT area, NULL, month, grouping(area) = 1, true, grouping(month) = 1, count(*), avg(stars)
FROM placed GROUP BY GROUPING SETS ((area, month), (area), (month), ()) HAVING count(*) > 0"""
