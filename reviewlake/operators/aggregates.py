"""Grouped aggregates. All use partial (map-side) aggregation, so a hot key is reduced to one row
per input partition before the shuffle and never gathers its raw rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key (64-bit)."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: str | Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Integer sum of ``col`` per key, as a 64-bit integer."""
    return df.groupBy(*_keys(keys)).agg(F.sum(F.col(col)).cast("long").alias(name or col))


def float_mean(col: Column | str) -> Column:
    """Arithmetic mean accumulated in double precision, rounded to a 32-bit float.

    For ratings in half-star steps the double sum is exact, so the result equals a 32-bit
    sum-and-divide; beyond that it is the more accurate value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c).cast("float")


def mean_by(df: DataFrame, keys: str | Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Unweighted mean of ``col`` per key as a 32-bit float; null values are not averaged."""
    return df.groupBy(*_keys(keys)).agg(float_mean(col).alias(name or col))


def sum_count_by(df: DataFrame, keys: str | Sequence[str], col: str) -> DataFrame:
    """``sum_<col>`` (double) and ``n`` (rows with a value) per key: mergeable partial means."""
    return df.groupBy(*_keys(keys)).agg(
        F.sum(F.col(col).cast("double")).alias(f"sum_{col}"), F.count(F.col(col)).alias("n")
    )


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*cols).distinct()


def latest_by_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` wins (last one wins).

    ``order`` must be unique within a key. Implemented as ``max`` of a struct that starts with the
    order columns, which aggregates partially before the shuffle, so a key with many versions never
    gathers them in one task.
    """
    key_cols = _keys(keys)
    payload = [c for c in (cols if cols is not None else df.columns) if c not in key_cols and c not in order]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(c) for c in payload])
    best = df.groupBy(*key_cols).agg(F.max(packed).alias("_latest"))
    return best.select(
        *key_cols,
        *[F.col(f"_latest.{c}").alias(c) for c in payload],
        *[F.col(f"_latest.o{i}").alias(c) for i, c in enumerate(order)],
    )
