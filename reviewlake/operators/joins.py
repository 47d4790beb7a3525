"""Equi-joins, with broadcasting only behind a measured size bound.

Broadcasting copies a table to every executor, so it is only safe for a side whose size is known.
:func:`checked_broadcast` measures the side with one aggregate (row count and payload bytes) and
returns it marked for broadcast only under the bounds; otherwise the join stays a shuffle join,
where adaptive execution still switches to a broadcast at run time if the shuffled side turns out
small, and splits skewed keys of a sort-merge join across several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from reviewlake.sources.paths import checkpoint_root

# Bounds for a side table that is copied to every executor.
DEFAULT_BROADCAST_ROWS = 5_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (StringType, BinaryType)):
            size = F.octet_length(c)
        elif isinstance(f.dataType, (ArrayType, MapType, StructType)):
            size = F.octet_length(F.to_json(c))
        else:
            size = F.lit(8)
        parts.append(F.coalesce(size, F.lit(0)) + F.lit(8))
    total = parts[0] if parts else F.lit(0)
    for p in parts[1:]:
        total = total + p
    return total.cast("long")


def measure(df: DataFrame) -> tuple[int, int]:
    """Row count and approximate in-memory payload bytes of ``df`` (one aggregate job)."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(_row_bytes(df)), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def fits_broadcast(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``side`` is measured under both broadcast bounds."""
    rows, size = measure(side)
    return rows <= max_rows and size <= max_bytes


def materialize(side: DataFrame) -> DataFrame:
    """``side`` written once to the session's checkpoint folder (``DataFrame.checkpoint``), so that
    measuring it and joining with it read the written copy instead of recomputing its plan."""
    checkpoint_root(side.sparkSession)
    return side.checkpoint(eager=True)


def checked_broadcast(
    side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``side`` marked for broadcast when it is measured under both bounds, else ``side`` unchanged."""
    return F.broadcast(side) if fits_broadcast(side, max_rows, max_bytes) else side


def _side(side: DataFrame, broadcast: bool | None) -> DataFrame:
    """``None`` leaves the choice to Spark; ``True`` computes the side once and broadcasts it when it
    measures small, else joins with the written copy by shuffle; ``False`` never broadcasts."""
    if not broadcast:
        return side
    written = materialize(side)
    return F.broadcast(written) if fits_broadcast(written) else written


def shuffle_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Many-to-many equi-join of two large tables (every pair per key); Spark picks the strategy.
    NULL keys do not match."""
    return left.join(right, on, how)


def broadcast_semi_join(
    facts: DataFrame, side: DataFrame, on: str | Sequence[str], broadcast: bool | None = True
) -> DataFrame:
    """Facts whose key occurs in ``side``; repeated side keys never multiply facts.

    With ``broadcast=True`` the distinct side keys are broadcast when measured small, so the facts
    are filtered in place with no shuffle; otherwise both sides are shuffled on the key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return facts.join(_side(side.select(*keys).distinct(), broadcast), keys, "left_semi")


def anti_join(facts: DataFrame, side: DataFrame, on: str | Sequence[str], broadcast: bool | None = None) -> DataFrame:
    """Facts whose key does not occur in ``side``."""
    keys = [on] if isinstance(on, str) else list(on)
    return facts.join(_side(side.select(*keys).distinct(), broadcast), keys, "left_anti")


def lookup_join(
    facts: DataFrame, side: DataFrame, on: str | Sequence[str], broadcast: bool | None = True
) -> DataFrame:
    """Attach side columns to facts by key; facts without a match are dropped.

    ``side`` must hold one row per key (see ``operators.aggregates.latest_by_key``), so every fact
    keeps at most one row.
    """
    return facts.join(_side(side, broadcast), on, "inner")
