"""Comma lists rewritten with pipes, as a DataFrame column function and as a SQL function."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions._columns import as_column

SQL_FUNCTION_NAME = "comma_to_pipe"


def comma_to_pipe(c: Column | str) -> Column:
    """Replace every ',' with '|'. A value without any comma (a single category, or '') becomes '';
    null stays null."""
    col = as_column(c)
    return F.when(col.contains(","), F.translate(col, ",", "|")).when(col.isNotNull(), F.lit(""))


def register_comma_to_pipe(spark: SparkSession, name: str = SQL_FUNCTION_NAME) -> str:
    """Register the same rule as a SQL function of the session, evaluated by Spark's JVM.

    ``CREATE TEMPORARY FUNCTION ... RETURN`` is a SQL function: its body is inlined into the plan,
    so it runs inside whole-stage code generation with no Python round trip.
    """
    if not name.isidentifier():
        raise ValueError(f"invalid function name {name!r}")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(categories STRING) RETURNS STRING RETURN "
        "CASE WHEN contains(categories, ',') THEN translate(categories, ',', '|') "
        "WHEN categories IS NOT NULL THEN '' END"
    )
    return name
