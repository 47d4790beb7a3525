"""Plain text files as DataFrames of lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.fields import RECORD_SEPARATOR
from reviewlake.sources.records import with_fields


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line of a text file or folder: ``file_name``, ``value``.

    LF, CRLF and CR line ends are handled by Spark's text reader. ``file_name`` comes from the
    scan's file metadata, so it costs nothing unless selected.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_name"), "value")


def read_ordered(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines of several files in the order given, with a sortable ``pos`` that keeps file and line order.

    ``pos`` is a struct of (path index, file path, byte offset of the split, row id within the split).
    Spark reads each split in line order and row ids grow within a partition, so ``pos`` orders the
    lines of every file as written, even when one file is read as many splits. It is unique per line
    and is meant for last-one-wins lookups (see ``operators.aggregates.latest_by_key``).
    """
    frames = []
    for index, path in enumerate(paths):
        frames.append(
            spark.read.text(path).select(
                "value",
                F.col("_metadata.file_path").alias("file_name"),
                F.struct(
                    F.lit(index).alias("path_index"),
                    F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_block_start").alias("block_start"),
                    F.monotonically_increasing_id().alias("row_id"),
                ).alias("pos"),
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_delimited(spark: SparkSession, path: str | Sequence[str], sep: str = RECORD_SEPARATOR) -> DataFrame:
    """Record lines of text files as ``file_name, value, fields`` (split at every ``sep``, trailing
    empty fields dropped). Quotes are ordinary characters; lines are read whole, never as CSV."""
    return with_fields(read_lines(spark, path), sep=sep)
