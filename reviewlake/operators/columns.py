"""Whole-table column operators: positional projection, tokens, trims, numbers and labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.fields import field
from reviewlake.functions.numbers import float_text, parse_float
from reviewlake.functions.text import has_tokens, tokens, trim_control


def project_fields(df: DataFrame, positions: Mapping[str, int], fields: str = "fields", malformed: str = "fail") -> DataFrame:
    """Select fields by position as named columns.

    ``malformed="fail"`` raises when a row lacks a needed field (counted after trailing empty fields
    are dropped); ``"drop"`` skips such rows; ``"null"`` keeps them with nulls.
    """
    needed = max(positions.values()) + 1
    short = F.size(F.col(fields)) < needed
    cols = [field(fields, i).alias(name) for name, i in positions.items()]
    if malformed == "drop":
        return df.filter(~short).select(*cols)
    if malformed == "null":
        return df.select(*cols)
    if malformed != "fail":
        raise ValueError("malformed must be 'fail', 'drop' or 'null'")
    check = F.when(short, F.raise_error(F.concat(F.lit(f"record has fewer than {needed} fields: "), F.to_json(F.col(fields)))))
    # A filter is kept whichever columns are read later.
    return df.filter(F.coalesce(check.cast("boolean"), F.lit(True))).select(*cols)


def tokenize(df: DataFrame, col: str, name: str = "word") -> DataFrame:
    """One row per U+0020-separated token of ``col`` (see ``functions.text.tokens``)."""
    return df.filter(has_tokens(col)).select(F.explode(tokens(col)).alias(name))


def trim_fields(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip U+0000..U+0020 from both ends of the given string columns."""
    return df.withColumns({c: trim_control(c) for c in cols})


def parse_numbers(df: DataFrame, cols: Sequence[str], malformed: str = "fail") -> DataFrame:
    """Text columns to 32-bit floats; text that is not a number fails the job, or becomes null
    (``malformed="null"``), or drops the row (``"drop"``)."""
    if malformed == "drop":
        parsed = df.withColumns({c: parse_float(c, "null") for c in cols})
        keep = F.lit(True)
        for c in cols:
            keep = keep & (F.col(c).isNotNull() | df[c].isNull())
        return parsed.filter(keep)
    return df.withColumns({c: parse_float(c, malformed) for c in cols})


def format_numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Float columns to report text such as '5.0' or '4.3333335'."""
    return df.withColumns({c: float_text(c) for c in cols})


def with_label(df: DataFrame, name: str, cols: Sequence[str], prefix: str = "") -> DataFrame:
    """Add ``name`` = ``prefix`` + the columns joined by single spaces; a null part stays an empty string."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return df.withColumn(name, F.concat(F.lit(prefix), F.concat_ws(" ", *parts)))
