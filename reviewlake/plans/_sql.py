"""Shared pieces of the DuckDB statements that state what the queries return.

The statements read the raw tables registered as views under their table names and spell out each
rule with plain SQL, independently of the Spark code; the tests run both and compare the rows.
Lists are 1-based in DuckDB, so field ``i`` (counted from 0) is ``f[i + 1]``.
"""

from __future__ import annotations

# U+0000..U+0020, the characters a Java-style trim removes, as a DuckDB string expression.
CONTROL_CHARS = "||".join(f"chr({i})" for i in range(0x21))

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def ctl_trim(expr: str) -> str:
    return f"trim({expr}, {CONTROL_CHARS})"


def split_fields(expr: str) -> str:
    """Fields of a ``::`` line with trailing empty fields dropped (an all-empty line gives [])."""
    parts = f"string_split({expr}, '::')"
    keep = (
        f"len({parts}) - coalesce(list_position(list_transform(list_reverse({parts}), lambda x: x <> ''), true), "
        f"len({parts}) + 1) + 1"
    )
    return f"({parts})[1:{keep}]"


def date_of(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({expr}, '%Y-%m-%d')::DATE END"


DUMP_FIELDS = f"dump_fields AS (SELECT file_name, line_no, landed_at, value, {split_fields('value')} AS f FROM dump_lines)"

REVIEWS = f"""reviews AS (
  SELECT file_name, line_no, landed_at, f[1] AS review_id, f[2] AS review_text, f[3] AS business_id,
         {date_of('f[7]')} AS review_date, f[9] AS user_id, CAST({ctl_trim('f[21]')} AS FLOAT) AS stars
  FROM dump_fields WHERE len(f) >= 24 AND f[23] = 'review')"""

MEANS = "means AS (SELECT business_id, CAST(avg(stars) AS FLOAT) AS avg_stars FROM reviews GROUP BY business_id)"

BUSINESS_FIELDS = f"business_fields AS (SELECT file_name, line_no, {split_fields('value')} AS f FROM business_file)"

LABELS = "labels AS (SELECT f[3] AS business_id, concat_ws(' ', coalesce(f[3], ''), coalesce(f[4], ''), coalesce(f[11], '')) AS label FROM business_fields)"

LATEST = f"""trimmed AS (
  SELECT file_name, line_no, {split_fields(ctl_trim('value'))} AS f FROM business_file),
latest AS (
  SELECT {ctl_trim('f[3]')} AS business_id, {ctl_trim('f[4]')} AS address, f[5] AS area, f[11] AS categories,
         file_name, line_no
  FROM trimmed
  QUALIFY row_number() OVER (PARTITION BY {ctl_trim('f[3]')} ORDER BY file_name DESC, line_no DESC) = 1)"""

REVIEW_EXTRACT = f"""extract AS (
  SELECT file_name, line_no, value, {split_fields(ctl_trim('value'))} AS f FROM review_file)"""


def tokens_of(table: str, col: str) -> str:
    """One row per token of ``col``: '' for an empty text, none for an all-space text, otherwise the
    text without trailing spaces cut at every single space."""
    return f"""tokens AS (
  SELECT unnest(CASE WHEN {col} = '' THEN [''] WHEN rtrim({col}, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim({col}, ' '), ' ') END) AS word
  FROM {table})"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
