"""The business side file: latest versions, address histories and checks against the dump."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.fields import field
from reviewlake.functions.text import trim_control
from reviewlake.operators.aggregates import count_by, latest_by_key
from reviewlake.operators.joins import anti_join, shuffle_join
from reviewlake.sources import records as rec
from reviewlake.plans._sql import BUSINESS_FIELDS, DUMP_FIELDS, LATEST, REVIEWS, ctl_trim, split_fields, with_ctes

LINE_ORDER = ("file_name", "line_no")


def trimmed_business_lines(business_lines: DataFrame, order: Sequence[str] = LINE_ORDER) -> DataFrame:
    """Side-file lines trimmed (U+0000..U+0020 at both ends) before splitting, with
    business_id = trim(field 2) and address = trim(field 3); area and categories untrimmed.

    ``order`` names the columns that order the lines (``file_name, line_no`` for the tables, or the
    ``pos`` column of ``sources.text.read_ordered`` for text files); they are carried through.
    """
    b = rec.with_fields(business_lines.select(*order, "value"), trim_line=True)
    return b.select(
        *order,
        trim_control(field("fields", rec.BUSINESS_ID)).alias("business_id"),
        trim_control(field("fields", rec.ADDRESS)).alias("address"),
        field("fields", rec.AREA).alias("area"),
        field("fields", rec.CATEGORIES).alias("categories"),
    )


def latest_business_address(business_lines: DataFrame, order: Sequence[str] = LINE_ORDER) -> DataFrame:
    """One row per trimmed business id: the last line by ``order`` wins (unique per line).

    ``business_id, address, area, categories`` and the order columns of the winning line.
    """
    latest = latest_by_key(trimmed_business_lines(business_lines, order), "business_id", list(order))
    return latest.select("business_id", "address", "area", "categories", *order)


def address_change_history(business_lines: DataFrame, order: Sequence[str] = LINE_ORDER) -> DataFrame:
    """Businesses with at least two distinct addresses: line and address counts, first and last address.

    One aggregation per business: the first and last address are the address of the least and the
    greatest ``(order..., address)`` struct, both combined per partition before the shuffle.
    """
    b = trimmed_business_lines(business_lines, order)
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.col("address").alias("v"))
    stats = b.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("address").alias("n_addresses"),
        F.min(packed)["v"].alias("first_address"),
        F.max(packed)["v"].alias("last_address"),
    )
    return stats.filter(F.col("n_addresses") >= 2)


def orphan_reviews(dump: DataFrame, business_lines: DataFrame) -> DataFrame:
    """``business_id, n_reviews`` for review business ids that no side-file line names exactly.

    Reviews are counted per id before the anti-join, so only one row per id is shuffled.
    """
    counts = count_by(rec.review_rows(dump).select("business_id"), "business_id", "n_reviews")
    known = rec.business_lines(business_lines).select("business_id")
    return anti_join(counts, known, "business_id")


def reviews_with_business_rows(dump: DataFrame, business_lines: DataFrame) -> DataFrame:
    """Every review row paired with every side-file line of the same (untrimmed) business id.

    The pairs cannot be aggregated away. Nothing follows the join that needs a business's rows together, so
    adaptive execution splits a business with a large share of the reviews over as many tasks as its
    size asks for.
    """
    reviews = rec.review_rows(dump).select(
        F.col("file_name").alias("review_file_name"),
        F.col("line_no").alias("review_line_no"),
        "business_id",
        "stars",
    )
    side = rec.business_lines(business_lines).select(
        F.col("file_name").alias("business_file_name"),
        F.col("line_no").alias("business_line_no"),
        "business_id",
        "address",
    )
    joined = shuffle_join(reviews, side, "business_id")
    return joined.select(
        "review_file_name", "review_line_no", "business_id", "stars", "business_file_name", "business_line_no", "address"
    )


def ratings_at_each_address(dump: DataFrame) -> DataFrame:
    """``business_id, address, n_reviews, avg_stars``: mean stars of each business at each address it had.

    A review belongs to the address of the last business row before it, in order of arrival, or to a null one.
    Business rows become spans between one address and the next, and each review is joined to the span it lies
    in, so a business's reviews are never sorted or gathered; those of a much reviewed one can be split over tasks.
    """
    arrival = F.struct("landed_at", "file_name", "line_no")
    reviews = rec.review_rows(dump).select("business_id", arrival.alias("at"), F.col("stars").cast("double").alias("stars"))
    moves = rec.business_records(dump).select("business_id", arrival.alias("since"), "address").distinct()
    by_arrival = Window.partitionBy("business_id").orderBy("since")
    spans = moves.withColumn("until", F.lead("since").over(by_arrival))
    first = moves.groupBy("business_id").agg(F.min("since").alias("until"))
    missing = {name: F.lit(None).cast(moves.schema[name].dataType) for name in ("since", "address")}
    spans = spans.unionByName(first.withColumns(missing)).withColumnRenamed("business_id", "moved_id")
    inside = (F.col("since").isNull() | (F.col("at") > F.col("since"))) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    placed = reviews.join(spans, (F.col("business_id") == F.col("moved_id")) & inside, "left")
    return placed.groupBy("business_id", "address").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars"))


# What the queries above return, stated in DuckDB SQL over the raw tables.
LATEST_BUSINESS_ADDRESS_SQL = with_ctes(LATEST) + (
    "SELECT business_id, address, area, categories, file_name, line_no FROM latest"
)

ADDRESS_CHANGE_HISTORY_SQL = (
    f"WITH lines AS (SELECT file_name, line_no, {split_fields(ctl_trim('value'))} AS f FROM business_file),\n"
    f"keyed AS (SELECT {ctl_trim('f[3]')} AS business_id, {ctl_trim('f[4]')} AS address, file_name, line_no FROM lines)\n"
    "SELECT business_id, count(*) AS n_lines, count(DISTINCT address) AS n_addresses, "
    "list(address ORDER BY file_name, line_no)[1] AS first_address, "
    "list(address ORDER BY file_name DESC, line_no DESC)[1] AS last_address "
    "FROM keyed GROUP BY business_id HAVING count(DISTINCT address) >= 2"
)

ORPHAN_REVIEWS_SQL = with_ctes(DUMP_FIELDS, REVIEWS, BUSINESS_FIELDS) + (
    "SELECT business_id, count(*) AS n_reviews FROM reviews r "
    "WHERE NOT EXISTS (SELECT 1 FROM business_fields b WHERE b.f[3] = r.business_id) GROUP BY business_id"
)

REVIEWS_WITH_BUSINESS_ROWS_SQL = with_ctes(DUMP_FIELDS, REVIEWS, BUSINESS_FIELDS) + (
    "SELECT r.file_name AS review_file_name, r.line_no AS review_line_no, r.business_id, r.stars, "
    "b.file_name AS business_file_name, b.line_no AS business_line_no, b.f[4] AS address "
    "FROM reviews r JOIN business_fields b ON r.business_id = b.f[3]"
)

RATINGS_AT_EACH_ADDRESS_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + """, moves AS (
  SELECT DISTINCT f[3] AS business_id, landed_at, file_name, line_no, f[4] AS address
  FROM dump_fields WHERE len(f) >= 24 AND f[23] = 'business'),
placed AS (
  SELECT r.business_id, CAST(r.stars AS DOUBLE) AS stars, (
    SELECT first(m.address ORDER BY m.landed_at DESC, m.file_name DESC, m.line_no DESC) FROM moves m
    WHERE m.business_id = r.business_id AND (m.landed_at, m.file_name, m.line_no) < (r.landed_at, r.file_name, r.line_no)
  ) AS address FROM reviews r)
SELECT business_id, address, count(*) AS n_reviews, avg(stars) AS avg_stars FROM placed GROUP BY business_id, address"""
