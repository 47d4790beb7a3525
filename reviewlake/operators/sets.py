"""Set operations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(inputs: Mapping[str, DataFrame], key: str = "join_key", value: str = "payload", source: str = "source") -> DataFrame:
    """UNION ALL of differently sourced ``(key, value)`` tables, each row tagged with its source name.

    Every input must have columns ``key`` and ``value``; duplicates are kept.
    """
    frames = [df.select(F.col(key).cast("string").alias(key), F.lit(tag).alias(source), F.col(value).cast("string").alias(value)) for tag, df in inputs.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
