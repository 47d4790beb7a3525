"""Row filters on parsed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.fields import COMPLETE_FIELDS, is_complete


def keep_complete(df: DataFrame, fields: str = "fields", min_fields: int = COMPLETE_FIELDS) -> DataFrame:
    """Drop records with fewer than ``min_fields`` fields once trailing empty fields are dropped."""
    return df.filter(is_complete(fields, min_fields))


def of_type(df: DataFrame, *types: str, col: str = "record_type") -> DataFrame:
    """Keep rows whose type equals one of ``types`` exactly (case-sensitive, untrimmed)."""
    return df.filter(F.col(col).isin(*types))


def containing(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Keep rows whose ``col`` contains ``needle`` as a literal, case-sensitive substring.

    On Parquet columns Spark pushes this into the scan as a ``StringContains`` filter.
    """
    return df.filter(F.col(col).contains(needle))
