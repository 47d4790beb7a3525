"""Category lists rewritten with pipes, from DataFrame code or from SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewlake.functions.categories import comma_to_pipe as comma_to_pipe_column
from reviewlake.functions.categories import register_comma_to_pipe


def comma_to_pipe(categories: DataFrame) -> DataFrame:
    """``business_id, piped`` for every row (repeated rows kept)."""
    return categories.select("business_id", comma_to_pipe_column("categories").alias("piped"))


def comma_to_pipe_sql(spark: SparkSession, categories: DataFrame) -> DataFrame:
    """The same result through the registered SQL function, as a SQL user would write it."""
    name = register_comma_to_pipe(spark)
    view = f"categories_{uuid.uuid4().hex}"
    categories.createOrReplaceTempView(view)
    return spark.sql(f"SELECT business_id, {name}(categories) AS piped FROM {view}")


# What comma_to_pipe returns, stated in DuckDB SQL over the raw table.
COMMA_TO_PIPE_SQL = (
    "SELECT business_id, CASE WHEN contains(categories, ',') THEN replace(categories, ',', '|') "
    "WHEN categories IS NOT NULL THEN '' END AS piped FROM business_categories"
)
