"""Restartable sinks for streaming jobs.

* :func:`start_update_log` writes the rows a running aggregate changed in each micro-batch to a
  new folder ``<output>/batch_id=<n>/attempt=<id>``. A micro-batch replayed after a failure writes
  a second attempt holding the same rows (Spark replays a batch over the same input and state), so
  the current value of every key, its row from the highest batch id (:func:`read_update_log`), is
  the same whichever attempt it is read from. Nothing is ever overwritten.
  :func:`write_snapshot` condenses the micro-batches so far, so that readers need only the later ones;
  :func:`compact_log` replaces them by their newest rows in the log itself.
* :func:`start_append` uses Spark's file sink, whose commit log in the output folder makes every
  micro-batch appear exactly once, even after a restart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.operators.aggregates import latest_by_key
from reviewlake.sources.paths import made, remove_made, subfolders

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"

# Every micro-batch commits a state file per partition, changed or not, so more partitions than cores cost time.
STATE_PARTITIONS = 24


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Holds Spark settings for a streaming query started inside, which keeps them; then the session's values return."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _start(spark: SparkSession, writer, available_now: bool, interval: str | None, state_partitions: int | None) -> StreamingQuery:
    """Start with at most ``state_partitions`` partitions of state, or the session's number of shuffle partitions.

    The number is fixed once a query has a checkpoint; a restart keeps that of the first start.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {"spark.sql.shuffle.partitions": str(min(partitions, state_partitions or partitions))}
    with session_settings(spark, settings):
        return writer.start()


def _new_attempt(output_dir: str, batch_id: int) -> str:
    return made(f"{output_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}=a{uuid.uuid4().hex}")


def start_update_log(
    updates: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
    name: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    state_partitions: int | None = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start writing the changed rows of a streaming aggregate, one folder per micro-batch; with ``prepare``
    what it makes of them."""
    out = output_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch if prepare is None else prepare(batch)
        changed.write.mode("errorifexists").parquet(_new_attempt(out, batch_id))

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    return _start(updates.sparkSession, writer, available_now, interval, state_partitions)


def _changes(spark: SparkSession, output_dir: str, snapshot: str | None) -> DataFrame:
    """The rows of a log; with a snapshot its rows and those of later micro-batches."""
    log = spark.read.parquet(output_dir).drop(ATTEMPT_COLUMN)
    log = log.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))
    if snapshot is None:
        return log
    known = spark.read.parquet(snapshot)
    covered = known.agg(F.max(BATCH_COLUMN)).first()[0]
    later = log if covered is None else log.filter(F.col(BATCH_COLUMN) > covered)
    return later.unionByName(known)


def read_update_log(spark: SparkSession, output_dir: str, keys: Sequence[str], snapshot: str | None = None) -> DataFrame:
    """The current row of every key: its row from the latest micro-batch that changed it. With a ``snapshot``
    only the micro-batches after it are read from the log."""
    return latest_by_key(_changes(spark, output_dir, snapshot), list(keys), [BATCH_COLUMN]).drop(BATCH_COLUMN)


def write_snapshot(
    spark: SparkSession, output_dir: str, keys: Sequence[str], target: str, previous: str | None = None
) -> None:
    """Write the current row of every key, with its micro-batch, to the new folder ``target``.

    The newest micro-batch may still be growing, so it is left to the next snapshot. ``previous`` is an
    earlier snapshot to start from.
    """
    changes = _changes(spark, output_dir, previous)
    newest = changes.agg(F.max(BATCH_COLUMN)).first()[0]
    settled = changes.filter(F.col(BATCH_COLUMN) < F.lit(newest))
    latest_by_key(settled, list(keys), [BATCH_COLUMN]).write.mode("errorifexists").parquet(target)


def write_log(entries: DataFrame, output_dir: str) -> None:
    """Write a new log at once from ``entries``, whose ``batch_id`` says which micro-batch each row belongs to."""
    attempt = f"a{uuid.uuid4().hex}"
    rows = entries.withColumn(ATTEMPT_COLUMN, F.lit(attempt))
    rows.repartition(BATCH_COLUMN).write.partitionBy(BATCH_COLUMN, ATTEMPT_COLUMN).parquet(output_dir)
    for batch in subfolders(entries.sparkSession, output_dir):
        made(f"{output_dir.rstrip('/')}/{batch}/{ATTEMPT_COLUMN}={attempt}")


def compact_log(spark: SparkSession, output_dir: str, keys: Sequence[str], closed: bool = False) -> list[str]:
    """Replace the log's micro-batches by the newest row of every key; readers see the same as before.

    The newest micro-batch may still be growing, so it is left alone unless the log is ``closed``, with no stream
    writing to it. The newest rows are written first, as another attempt of the last micro-batch they cover; only
    then are superseded folders deleted. A stop in between leaves every newest row in place, at worst twice, and
    streams can go on adding to the log.

    Only folders that this process wrote are deleted. The others are returned, for whoever keeps the storage
    to delete; they hold nothing that readers need.
    """
    out = output_dir.rstrip("/")
    batches = sorted(int(name.partition("=")[2]) for name in subfolders(spark, out) if name.startswith(BATCH_COLUMN))
    covered = batches if closed else batches[:-1]
    attempts = [f"{out}/{BATCH_COLUMN}={b}/{a}" for b in covered for a in subfolders(spark, f"{out}/{BATCH_COLUMN}={b}")]
    if len(attempts) < 2:
        return []
    rows = spark.read.option("basePath", out).parquet(*attempts).drop(ATTEMPT_COLUMN)
    newest = latest_by_key(rows, list(keys), [BATCH_COLUMN]).select(*[c for c in rows.columns if c != BATCH_COLUMN])
    newest.write.mode("errorifexists").parquet(_new_attempt(out, covered[-1]))
    return [folder for folder in attempts if not remove_made(spark, folder)]


def start_append(
    rows: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
    name: str | None = None,
    state_partitions: int | None = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start appending a row stream to a Parquet folder with exactly-once commits."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", output_dir).option(
        "checkpointLocation", checkpoint_dir
    )
    if name:
        writer = writer.queryName(name)
    return _start(rows.sparkSession, writer, available_now, interval, state_partitions)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``available_now`` to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
