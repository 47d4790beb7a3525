"""Strict number and date parsing, and report text for 32-bit floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.functions._columns import as_column
from reviewlake.functions.text import trim_control

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent. 'NaN', 'Infinity', '4,5' and the empty text are not numbers.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_NUMBER = r"^[+-]?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def valid_number(c: Column | str) -> Column:
    """True when the text, without surrounding U+0000..U+0020, is a decimal number; false for null."""
    return F.coalesce(F.regexp_like(trim_control(as_column(c)), F.lit(DECIMAL_NUMBER)), F.lit(False))


def parse_float(c: Column | str, malformed: str = "fail", what: str = "number") -> Column:
    """Text to a 32-bit float, surrounding whitespace allowed.

    ``malformed="fail"`` raises on text that is not a decimal number, failing the job;
    ``"null"`` returns null for it instead. The cast sits inside the ``when`` so that it is only
    evaluated on valid text whatever order Catalyst gives the predicates.
    """
    col = as_column(c)
    cleaned = trim_control(col)
    ok = valid_number(col)
    if malformed == "fail":
        bad = F.raise_error(F.concat(F.lit(f"not a {what}: '"), F.coalesce(col, F.lit("NULL")), F.lit("'")))
        return F.when(ok, cleaned.cast("float")).otherwise(bad.cast("float"))
    if malformed == "null":
        return F.when(ok, cleaned.cast("float"))
    raise ValueError("malformed must be 'fail' or 'null'")


def parse_long(c: Column | str) -> Column:
    """Text to a 64-bit integer; null when empty, not an integer or out of range."""
    col = as_column(c)
    return F.when(F.regexp_like(col, F.lit(INTEGER_NUMBER)), col.try_cast("bigint"))


def parse_date(c: Column | str) -> Column:
    """Text in the form YYYY-MM-DD to a date; null when empty, malformed or not a real date."""
    col = as_column(c)
    return F.when(F.regexp_like(col, F.lit(ISO_DATE)), col.try_cast("date"))


def float_text(c: Column | str) -> Column:
    """Report text of a 32-bit float: the shortest decimal that reads back as the same float,
    with at least one digit after the point ('5.0', '4.3333335')."""
    return as_column(c).cast("float").cast("string")
