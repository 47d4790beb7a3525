"""Parsing and quality checks of record lines: typed tables, quarantines, profiles and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.fields import COMPLETE_FIELDS, n_fields
from reviewlake.functions.numbers import valid_number
from reviewlake.operators.aggregates import count_by
from reviewlake.operators.columns import with_label
from reviewlake.operators.filters import containing, of_type
from reviewlake.sources import records as rec
from reviewlake.plans._sql import BUSINESS_FIELDS, DUMP_FIELDS, NUMBER_PATTERN, REVIEWS, ctl_trim, date_of, split_fields as sql_split_fields, with_ctes


def entity_counts(dump: DataFrame) -> DataFrame:
    """``record_type, n``: complete lines of each known type (business, review, user)."""
    return count_by(of_type(rec.complete_records(dump), *rec.KNOWN_TYPES), "record_type", "n")


def record_type_profile(dump: DataFrame) -> DataFrame:
    """``record_type, n, known``: complete lines per exact field-22 value, known or not."""
    counts = count_by(rec.complete_records(dump), "record_type", "n")
    return counts.withColumn("known", F.coalesce(F.col("record_type").isin(*rec.KNOWN_TYPES), F.lit(False)))


def typed_reviews(dump: DataFrame) -> DataFrame:
    """Review rows of the dump with their file position; bad stars fail the job."""
    return rec.review_rows(dump, malformed="fail")


def typed_users(dump: DataFrame) -> DataFrame:
    """User rows of the dump: file_name, line_no, user_id, handle, member_since, review_count."""
    return rec.user_rows(dump)


def typed_businesses(business_lines: DataFrame) -> DataFrame:
    """Every side-file line as typed columns, with no width or type check."""
    return rec.business_lines(business_lines)


def incomplete_dump_lines(dump: DataFrame) -> DataFrame:
    """Rows failing the width guard, with their field count (after dropping trailing empties)."""
    parsed = rec.with_fields(dump).withColumn("n_fields", n_fields("fields"))
    return parsed.filter(F.col("n_fields") < COMPLETE_FIELDS).select("file_name", "line_no", "landed_at", "value", "n_fields")


def bad_rating_lines(review_lines: DataFrame) -> DataFrame:
    """Review-extract lines whose stars field (20, after trimming the line) is not a decimal number."""
    parsed = rec.with_fields(review_lines, trim_line=True).withColumn("stars_text", F.get("fields", rec.STARS))
    return parsed.filter(~valid_number("stars_text")).select("file_name", "line_no", "stars_text", "value")


def split_fields(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, fields, n_fields``: each line as its list of positional fields."""
    parsed = rec.with_fields(lines)
    return parsed.select("file_name", "line_no", "fields", n_fields("fields").alias("n_fields"))


def businesses_by_address(dump: DataFrame, needle: str = "Palo") -> DataFrame:
    """Complete business records whose address contains ``needle``, labelled
    ``'bus::' + categories + ' ' + address``. Duplicates stay."""
    hits = containing(rec.business_records(dump), "address", needle)
    return with_label(hits, "label", ["categories", "address"], prefix="bus::").select("business_id", "label")


def repeated_lines(dump: DataFrame) -> DataFrame:
    """``value, n_rows, n_positions``: lines with text that occur in two or more rows.

    The distinct count of positions is planned as two partial aggregates, so a value repeated very
    often is combined per partition and never gathered row by row in one task.
    """
    lines = dump.filter(F.rtrim("value") != "").select("value", "file_name", "line_no")
    counts = lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_name", "line_no").alias("n_positions")
    )
    return counts.filter(F.col("n_rows") >= 2)


def load_audit_by_file(dump: DataFrame) -> DataFrame:
    """Per landed file: landed_at, rows, distinct positions, complete rows and rows of each known type."""
    parsed = rec.with_head_fields(dump)
    complete = F.col("complete")
    rtype = F.get("fields", rec.RECORD_TYPE)

    def n_where(cond):
        return F.count(F.when(cond, F.lit(1)))

    return parsed.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("line_no").alias("n_positions"),
        n_where(complete).alias("n_complete"),
        n_where(complete & (rtype == rec.BUSINESS)).alias("n_business"),
        n_where(complete & (rtype == rec.REVIEW)).alias("n_review"),
        n_where(complete & (rtype == rec.USER)).alias("n_user"),
    )


def dedup_dump_lines(dump: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); re-delivered copies of a position are identical.

    One aggregate on the position at every size; copies in one partition collapse before the shuffle.
    Idempotent: running it on its own output returns the same rows.
    """
    return dump.dropDuplicates(["file_name", "line_no"]).select("file_name", "line_no", "landed_at", "value")


# What the queries above return, stated in DuckDB SQL over the raw tables.
_COMPLETE = "len(f) >= 24"

ENTITY_COUNTS_SQL = with_ctes(DUMP_FIELDS) + (
    f"SELECT f[23] AS record_type, count(*) AS n FROM dump_fields "
    f"WHERE {_COMPLETE} AND f[23] IN ('business', 'review', 'user') GROUP BY f[23]"
)

RECORD_TYPE_PROFILE_SQL = with_ctes(DUMP_FIELDS) + (
    f"SELECT f[23] AS record_type, count(*) AS n, f[23] IN ('business', 'review', 'user') AS known "
    f"FROM dump_fields WHERE {_COMPLETE} GROUP BY f[23]"
)

TYPED_REVIEWS_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + "SELECT * FROM reviews"

TYPED_USERS_SQL = with_ctes(DUMP_FIELDS) + (
    f"SELECT file_name, line_no, f[9] AS user_id, f[2] AS handle, {date_of('f[7]')} AS member_since, "
    "CASE WHEN regexp_matches(f[14], '^[+-]?[0-9]+$') THEN try_cast(f[14] AS BIGINT) END AS review_count "
    f"FROM dump_fields WHERE {_COMPLETE} AND f[23] = 'user'"
)

TYPED_BUSINESSES_SQL = with_ctes(BUSINESS_FIELDS) + (
    "SELECT file_name, line_no, f[3] AS business_id, f[4] AS address, f[5] AS area, f[11] AS categories, "
    "f[23] AS record_type, CAST(len(f) AS INTEGER) AS n_fields FROM business_fields"
)

INCOMPLETE_DUMP_LINES_SQL = with_ctes(DUMP_FIELDS) + (
    "SELECT file_name, line_no, landed_at, value, CAST(len(f) AS INTEGER) AS n_fields FROM dump_fields WHERE len(f) < 24"
)

BAD_RATING_LINES_SQL = (
    f"WITH extract AS (SELECT file_name, line_no, value, {sql_split_fields(ctl_trim('value'))} AS f FROM review_file)\n"
    f"SELECT file_name, line_no, f[21] AS stars_text, value FROM extract "
    f"WHERE NOT coalesce(regexp_matches({ctl_trim('f[21]')}, '{NUMBER_PATTERN}'), false)"
)

SPLIT_FIELDS_SQL = (
    f"SELECT file_name, line_no, {sql_split_fields('value')} AS fields, "
    f"CAST(len({sql_split_fields('value')}) AS INTEGER) AS n_fields FROM review_file"
)

BUSINESSES_BY_ADDRESS_SQL = with_ctes(DUMP_FIELDS) + (
    "SELECT f[3] AS business_id, 'bus::' || f[11] || ' ' || f[4] AS label FROM dump_fields "
    f"WHERE {_COMPLETE} AND f[23] = 'business' AND contains(f[4], 'Palo')"
)

REPEATED_LINES_SQL = (
    "SELECT value, count(*) AS n_rows, count(DISTINCT (file_name, line_no)) AS n_positions FROM dump_lines "
    "WHERE rtrim(value, ' ') <> '' GROUP BY value HAVING count(*) >= 2"
)

LOAD_AUDIT_BY_FILE_SQL = with_ctes(DUMP_FIELDS) + (
    "SELECT file_name, max(landed_at) AS landed_at, count(*) AS n_rows, count(DISTINCT line_no) AS n_positions, "
    f"count(*) FILTER ({_COMPLETE}) AS n_complete, "
    f"count(*) FILTER ({_COMPLETE} AND f[23] = 'business') AS n_business, "
    f"count(*) FILTER ({_COMPLETE} AND f[23] = 'review') AS n_review, "
    f"count(*) FILTER ({_COMPLETE} AND f[23] = 'user') AS n_user "
    "FROM dump_fields GROUP BY file_name"
)

DEDUP_DUMP_LINES_SQL = "SELECT DISTINCT file_name, line_no, landed_at, value FROM dump_lines"
