"""Intermediate results written once to the session's shared checkpoint folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewlake.sources.paths import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder under ``spark.checkpoint.dir``.

    Later steps read the written copy: they don't repeat the work behind it, see the same rows every
    time, and don't depend on executors that have been lost since.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
