"""Typed views of record lines: the split fields, then reviews, users and business lines.

Every function takes a DataFrame with a ``value`` column of raw ``::`` lines (plus any position
columns such as ``file_name``, ``line_no`` and ``landed_at``, which are carried through) and
returns named, typed columns. Positions used (fields counted from 0):

========  ==================  ====================  ==================
Field     Review              Business              User
========  ==================  ====================  ==================
0         review id           business id           user id
1         review text                               handle
2         business id         business id
3                             address
4                             area
6         review date                               member since
8         user id                                   user id
10                            categories
13                                                  review count
20        stars
22        record type         record type           record type
========  ==================  ====================  ==================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.fields import (
    RECORD_SEPARATOR,
    drop_trailing_empty,
    field,
    head_fields,
    head_is_complete,
    n_fields,
    split_pieces,
)
from reviewlake.functions.numbers import parse_date, parse_float, parse_long
from reviewlake.functions.text import trim_control

POSITION_COLUMNS = ("file_name", "line_no", "landed_at")

REVIEW_ID, REVIEW_TEXT, BUSINESS_ID, ADDRESS, AREA = 0, 1, 2, 3, 4
DATE, USER_ID, CATEGORIES, USER_REVIEW_COUNT, STARS, RECORD_TYPE = 6, 8, 10, 13, 20, 22
HANDLE = 1

REVIEW, BUSINESS, USER = "review", "business", "user"
KNOWN_TYPES = (BUSINESS, REVIEW, USER)


def _positions(df: DataFrame) -> list[str]:
    return [c for c in POSITION_COLUMNS if c in df.columns]


def _once(lines: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per line.

    A one-element ``explode`` is a barrier: Catalyst does not inline a generator's output into the
    filters and projections above it, so the split is not repeated for every field or predicate that
    uses it (filter pushdown otherwise copies the whole split into each condition).
    """
    return lines.select(*lines.columns, F.explode(F.array(expr)).alias(name))


def with_fields(lines: DataFrame, value: str = "value", sep: str = RECORD_SEPARATOR, trim_line: bool = False) -> DataFrame:
    """Add ``fields`` (the split record, trailing empty fields dropped) to every line.

    ``trim_line`` strips U+0000..U+0020 from both ends of the line first.
    """
    v: Column = F.col(value)
    if trim_line:
        v = trim_control(v)
    pieces = _once(lines, split_pieces(v, sep), "_pieces")
    return pieces.select(*lines.columns, drop_trailing_empty("_pieces").alias("fields"))


def with_head_fields(lines: DataFrame, value: str = "value", sep: str = RECORD_SEPARATOR) -> DataFrame:
    """Add ``fields``: fields 0 to 22 of every line and, last, the rest of the line (see
    ``functions.fields.head_fields``), and ``complete``, the width guard."""
    head = _once(lines, head_fields(F.col(value), sep), "fields")
    return head.withColumn("complete", head_is_complete("fields", sep))


def complete_records(lines: DataFrame, sep: str = RECORD_SEPARATOR) -> DataFrame:
    """Complete lines (the width guard) with ``fields`` (0 to 22, then the rest) and ``record_type`` (field 22)."""
    head = _once(lines, head_fields(F.col("value"), sep), "fields")
    return head.filter(head_is_complete("fields", sep)).withColumn("record_type", field("fields", RECORD_TYPE))


def records_of_type(lines: DataFrame, record_type: str, sep: str = RECORD_SEPARATOR) -> DataFrame:
    """Complete lines whose field 22 equals ``record_type`` exactly, with ``fields`` (0 to 22, then the rest)."""
    head = _once(lines, head_fields(F.col("value"), sep), "fields")
    return head.filter(head_is_complete("fields", sep) & (field("fields", RECORD_TYPE) == record_type))


def review_rows(lines: DataFrame, malformed: str = "fail", sep: str = RECORD_SEPARATOR) -> DataFrame:
    """Typed review rows of a mixed dump: complete lines of type exactly ``review``.

    Columns: the position columns present, then review_id, review_text, business_id, review_date,
    user_id, stars (32-bit float). Ids and text are kept as written. A stars field that is not a
    number fails the job (``malformed="fail"``) or becomes null (``"null"``); the parse runs only
    when ``stars`` is selected.
    """
    r = records_of_type(lines, REVIEW, sep)
    return r.select(
        *_positions(lines),
        field("fields", REVIEW_ID).alias("review_id"),
        field("fields", REVIEW_TEXT).alias("review_text"),
        field("fields", BUSINESS_ID).alias("business_id"),
        parse_date(field("fields", DATE)).alias("review_date"),
        field("fields", USER_ID).alias("user_id"),
        parse_float(field("fields", STARS), malformed, "stars value").alias("stars"),
    )


def user_rows(lines: DataFrame, sep: str = RECORD_SEPARATOR) -> DataFrame:
    """Typed user rows: position columns, user_id, handle, member_since (date), review_count (bigint)."""
    u = records_of_type(lines, USER, sep)
    return u.select(
        *[c for c in _positions(lines) if c != "landed_at"],
        field("fields", USER_ID).alias("user_id"),
        field("fields", HANDLE).alias("handle"),
        parse_date(field("fields", DATE)).alias("member_since"),
        parse_long(field("fields", USER_REVIEW_COUNT)).alias("review_count"),
    )


def business_records(lines: DataFrame, sep: str = RECORD_SEPARATOR) -> DataFrame:
    """Complete lines of type exactly ``business`` from a mixed dump, fields as written."""
    b = records_of_type(lines, BUSINESS, sep)
    return b.select(
        *_positions(lines),
        field("fields", BUSINESS_ID).alias("business_id"),
        field("fields", ADDRESS).alias("address"),
        field("fields", AREA).alias("area"),
        field("fields", CATEGORIES).alias("categories"),
    )


def business_lines(lines: DataFrame, sep: str = RECORD_SEPARATOR, trim_line: bool = False) -> DataFrame:
    """Every line of a business side file, with no width or type check.

    Columns: the position columns present, business_id (field 2), address (3), area (4),
    categories (10), record_type (22), all as written (null past the end), and n_fields.
    ``trim_line`` strips U+0000..U+0020 from both ends of the line before splitting.
    """
    b = with_fields(lines, sep=sep, trim_line=trim_line)
    return b.select(
        *_positions(lines),
        field("fields", BUSINESS_ID).alias("business_id"),
        field("fields", ADDRESS).alias("address"),
        field("fields", AREA).alias("area"),
        field("fields", CATEGORIES).alias("categories"),
        field("fields", RECORD_TYPE).alias("record_type"),
        n_fields("fields").alias("n_fields"),
    )


def extract_reviews(lines: DataFrame, sep: str = RECORD_SEPARATOR, trim_fields: bool = False) -> DataFrame:
    """Lines of a review extract, each first stripped of U+0000..U+0020 at both ends, then split.

    Columns: the position columns present, business_id (field 2), user_id (8), review_text (1) and
    stars_text (20), untrimmed unless ``trim_fields``; null past the end of the line.
    """
    r = with_fields(lines, sep=sep, trim_line=True)

    def get(i: int) -> Column:
        c = field("fields", i)
        return trim_control(c) if trim_fields else c

    return r.select(
        *_positions(lines),
        get(BUSINESS_ID).alias("business_id"),
        get(USER_ID).alias("user_id"),
        get(REVIEW_TEXT).alias("review_text"),
        field("fields", STARS).alias("stars_text"),
    )
