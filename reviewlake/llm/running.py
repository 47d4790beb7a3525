"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def hash_bucket(key: str | Column) -> Column:
    """The leading bits of a 64-bit hash: ``BUCKETS`` equal ranges, numbered in unsigned order of the hash."""
    return F.shiftrightunsigned(key, 64 - (BUCKETS - 1).bit_length()).cast("int")


def running_totals(
    df: DataFrame, by: Sequence[str], bucket: str, order: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """``df`` with a column for each of ``values``: its sum over the group's rows up to and including each row.

    Rows of a group follow each other by ``bucket``, then by ``order``. Each bucket is summed by itself
    and starts from the total of the buckets before it, so a group that holds most of the rows is
    spread over as many tasks as it has buckets. ``by`` and ``bucket`` must not be null.
    """
    keys = [*by, bucket]
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*keys).agg(*[F.sum(value).alias(f"_sum_{name}") for name, value in values.items()])
    starts = starts.select(
        *keys, *[F.coalesce(F.sum(f"_sum_{name}").over(before), F.lit(0)).alias(f"_start_{name}") for name in values]
    )
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {name: F.col(f"_start_{name}") + F.sum(value).over(within) for name, value in values.items()}
    return df.join(starts, keys).withColumns(totals).drop(*[f"_start_{name}" for name in values])


def running_total(
    df: DataFrame, by: Sequence[str], bucket: str, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """:func:`running_totals` of one value."""
    return running_totals(df, by, bucket, order, {name: value})
