"""Key/value report folders: ``key<TAB>value`` text lines, and reading the first two tab fields back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from reviewlake.functions.numbers import float_text


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (FloatType, DoubleType)):
        col = float_text(col) if isinstance(dtype, FloatType) else col.cast("string")
    return F.coalesce(col.cast("string"), F.lit(""))


def key_value_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """One ``value`` column of ``key<TAB>value`` text; nulls become '' so every line has its tab.
    Floats are written as report text (shortest round-trip decimal)."""
    return df.select(F.concat_ws("\t", _as_text(df, key), _as_text(df, value)).alias("value"))


def write_key_values(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``key<TAB>value`` lines to a new folder; fails when the folder already exists.

    Line order follows the DataFrame's order: sort it first (for example with
    ``operators.ordering.sort_by_key``) to get a key-ordered report split into ordered part files.
    """
    key_value_lines(df, key, value).write.mode("errorifexists").text(path)


def read_key_values(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read a report folder: the text before the first tab is ``key``, the text between the first and
    second tab is ``value`` (null when the line has no tab); further fields are ignored."""
    parts = F.split(F.col("value"), "\t", 3)
    return spark.read.text(path).select(F.get(parts, 0).alias(key), F.get(parts, 1).alias(value))
