"""Streaming readers of landing folders.

Spark's file source lists new files on every trigger and takes them oldest first (by modification
time), so files are processed in the order they landed. A micro-batch takes as many files as have
``BATCH_BYTES`` together, at least one, so that a backlog of many small files needs few micro-batches.
``files_per_batch`` bounds their number instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlake.sources.tables import DUMP_LINES_SCHEMA, SIDE_FILE_SCHEMA

BATCH_BYTES = 512 * 1024 * 1024


def landed_parquet(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming DataFrame of the Parquet files landing at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def landed_dump(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Dump lines as they land: file_name, line_no, landed_at, value."""
    return landed_parquet(spark, path, DUMP_LINES_SCHEMA, files_per_batch)


def landed_lines(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Text, review or business lines as they land: file_name, line_no, value."""
    return landed_parquet(spark, path, SIDE_FILE_SCHEMA, files_per_batch)
