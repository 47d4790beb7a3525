"""Mergeable sketches for approximate answers with bounded memory per group.

Each sketch is built per partition and merged after the shuffle, so memory does not grow with the
number of rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog with 2^14 buckets: about 0.8% standard error; small sets stay exact in sparse mode.
HLL_LG_K = 14
# Frequent-items sketch size: errors are bounded by about 3.5 / FREQUENT_ITEMS of the total count.
FREQUENT_ITEMS = 200_000
# Rank error of quantile estimates is about 1 / QUANTILE_ACCURACY of the number of values.
QUANTILE_ACCURACY = 10_000
# Sketches of a whole table merge in this many groups before the last task merges the groups.
MERGE_GROUPS = 64


def approx_distinct(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values (HyperLogLog sketch), as a double.

    The sketch skips empty strings, so it is given a hash of each value: an empty one counts too."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), lg_k)).cast("double")


def _merged_in_steps(df: DataFrame, part: Column, whole: Column) -> DataFrame:
    """One row ``whole`` over the sketches ``part`` of groups of scan tasks.

    The last task reads ``MERGE_GROUPS`` sketches, however many tasks scan the table."""
    grouped = df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy("_group")
    return grouped.agg(part.alias("_sketch")).agg(whole)


def approx_distinct_overall(df: DataFrame, col: str, name: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row ``name``: :func:`approx_distinct` of a column over the whole of ``df``."""
    hashed = F.when(F.col(col).isNotNull(), F.xxhash64(col))
    merged = F.hll_sketch_estimate(F.hll_union_agg("_sketch"))
    return _merged_in_steps(df, F.hll_sketch_agg(hashed, lg_k), merged.cast("double").alias(name))


def approx_top_overall(df: DataFrame, col: str, k: int, max_items: int = FREQUENT_ITEMS) -> DataFrame:
    """``item, count``: the estimated ``k`` most frequent values of a column over the whole of ``df``."""
    part = F.call_function("approx_top_k_accumulate", F.col(col), F.lit(max_items))
    merged = F.call_function("approx_top_k_combine", F.col("_sketch"), F.lit(max_items))
    top = F.call_function("approx_top_k_estimate", merged, F.lit(k))
    return _merged_in_steps(df, part, top.alias("top")).select(F.inline("top"))


def approx_quantiles(col: Column | str, ps: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Values of ``col`` at ranks ``ps`` (no interpolation: each result occurs in the data)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, list(ps), accuracy)
