"""The streaming jobs: running counts, running ratings, late-aware daily counts, area matches,
de-duplicated pass-through and incremental ingest of typed reviews.

Every ``start_*`` function takes a streaming DataFrame from ``reviewlake.streaming.sources`` and
the output and checkpoint folders, and returns the started query; every ``read_*`` function reads
the current result back as a batch DataFrame, where given from a snapshot on (``sinks.write_snapshot``). The plans are the batch queries' own plans applied
to a stream, so a job's result over all landed files equals its batch query over the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.operators.joins import broadcast_semi_join
from reviewlake.plans import bursts, records, words
from reviewlake.plans._sql import DUMP_FIELDS, REVIEWS, with_ctes
from reviewlake.plans.areas import area_business_ids
from reviewlake.sources import records as rec
from reviewlake.sources.paths import path_exists, stored
from reviewlake.streaming.sinks import read_update_log, start_append, start_update_log

# Spark's watermark drops an event when event_time <= max_event_time - delay. Review dates are whole
# days, so a delay of lateness + 1 day drops exactly the dates earlier than (latest date - lateness).
_DAY = 1


def start_entity_counts(dump: DataFrame, output_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Running count of complete records per known type."""
    return start_update_log(records.entity_counts(dump), output_dir, checkpoint_dir, **trigger)


def read_entity_counts(spark: SparkSession, output_dir: str, snapshot: str | None = None) -> DataFrame:
    return read_update_log(spark, output_dir, ["record_type"], snapshot).select("record_type", "n")


def start_word_count(lines: DataFrame, output_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Running token frequencies of landing text lines."""
    return start_update_log(words.word_count(lines), output_dir, checkpoint_dir, **trigger)


def read_word_count(spark: SparkSession, output_dir: str, snapshot: str | None = None) -> DataFrame:
    return read_update_log(spark, output_dir, ["word"], snapshot).select("word", "n")


def start_ratings(dump: DataFrame, output_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Running review count and star sum (double) per business; the mean is derived on read."""
    reviews = rec.review_rows(dump).select("business_id", "stars")
    sums = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum(F.col("stars").cast("double")).alias("sum_stars")
    )
    return start_update_log(sums, output_dir, checkpoint_dir, **trigger)


def read_ratings(spark: SparkSession, output_dir: str, snapshot: str | None = None) -> DataFrame:
    """``business_id, n_reviews, avg_stars`` (32-bit mean) from the running sums."""
    sums = read_update_log(spark, output_dir, ["business_id"], snapshot)
    return sums.select("business_id", "n_reviews", (F.col("sum_stars") / F.col("n_reviews")).cast("float").alias("avg_stars"))


def daily_reviews_with_lateness(dump: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Streaming count of review rows per file and review date, dropping rows whose date is earlier than the
    greatest date seen before their micro-batch minus ``lateness_days``. ``landed_at`` is the file's first.

    Event time is the start of the date in UTC, so that every day has 24 hours in any session time zone.
    Spark keeps one counter per file and date and drops a date's state once the watermark has passed it.
    Rows with no valid date are dropped.
    """
    reviews = rec.review_rows(dump).select("file_name", "landed_at", "review_date").filter(F.col("review_date").isNotNull())
    timed = reviews.withColumn("review_time", F.timestamp_seconds(F.unix_date("review_date") * F.lit(86_400).cast("long")))
    watermarked = timed.withWatermark("review_time", f"{lateness_days + _DAY} days")
    return watermarked.groupBy("review_time", "file_name").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n_reviews")
    )


def without_late_days(counts: DataFrame, lateness_days: int = 7) -> DataFrame:
    """The :func:`daily_reviews_with_lateness` rows of one micro-batch that are not late within it: not more than
    ``lateness_days`` earlier than the greatest date of the files that landed before theirs."""
    counts = stored(counts, "daily-counts")
    earlier = Window.orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = counts.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"), F.max("review_time").alias("newest"))
    marks = files.select("file_name", (F.unix_seconds(F.max("newest").over(earlier)) - lateness_days * 86_400).alias("mark"))
    marked = counts.join(marks.withColumnRenamed("file_name", "_file"), F.col("file_name").eqNullSafe(F.col("_file")))
    return marked.filter(F.col("mark").isNull() | (F.unix_seconds("review_time") >= F.col("mark"))).select(*counts.columns)


def start_daily_reviews_late(
    spark: SparkSession, dump: DataFrame, output_dir: str, checkpoint_dir: str, lateness_days: int = 7, **trigger
) -> StreamingQuery:
    """Start the late-aware daily count. A row is late by the dates of the files that landed before its own, however
    many files a micro-batch takes.

    Files of earlier micro-batches count by the watermark in force before the row's own. Spark 4 judges
    them one batch later by default so that stateful operators can be chained; this query has a single
    stateful operator, so it is started with chaining off (the setting is captured by the query at start
    and the session's value is restored).
    """
    key = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        counts = daily_reviews_with_lateness(dump, lateness_days)
        prepare = partial(without_late_days, lateness_days=lateness_days)
        return start_update_log(counts, output_dir, checkpoint_dir, prepare=prepare, **trigger)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def read_daily_reviews_late(spark: SparkSession, output_dir: str, snapshot: str | None = None) -> DataFrame:
    counts = read_update_log(spark, output_dir, ["review_time", "file_name"], snapshot)
    date = F.date_from_unix_date(F.floor(F.unix_seconds("review_time") / 86_400).cast("int"))
    return counts.groupBy(date.alias("review_date")).agg(F.sum("n_reviews").alias("n_reviews"))


def start_reviews_in_area(
    review_lines: DataFrame, business_lines: DataFrame, output_dir: str, checkpoint_dir: str, needle: str = "Stanford", **trigger
) -> StreamingQuery:
    """Append ``user_id, review_text`` of landing review lines whose business has a side-file line in
    the area. The side file is static: its matching ids are measured and broadcast to the stream."""
    reviews = rec.extract_reviews(review_lines)
    hits = broadcast_semi_join(reviews, area_business_ids(business_lines, needle), "business_id", True)
    return start_append(hits.select("user_id", "review_text"), output_dir, checkpoint_dir, **trigger)


def start_dedup_dump(dump: DataFrame, output_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Append dump rows, dropping copies of a (file_name, line_no) already passed on.

    Seen positions are kept in the query's state store (partitioned by position across tasks; use the
    RocksDB state store provider for large streams), so they are remembered across restarts.
    """
    first = dump.dropDuplicates(["file_name", "line_no"]).select("file_name", "line_no", "landed_at", "value")
    return start_append(first, output_dir, checkpoint_dir, **trigger)


def _first_deliveries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row of each position that landed first."""
    held = list(batches)
    if held:
        rows = pa.Table.from_batches(held).sort_by("landed_at")
        at = rows.select(["file_name", "line_no"]).append_column("at", pa.array(range(len(rows)), pa.int64()))
        first = at.group_by(["file_name", "line_no"]).aggregate([("at", "min")])
        yield from rows.take(first["at_min"]).to_batches()


def start_dedup_dump_bounded(
    dump: DataFrame, output_dir: str, checkpoint_dir: str, remember: str = "72 hours", **trigger
) -> StreamingQuery:
    """Like :func:`start_dedup_dump` for an endless stream: a position is forgotten once the newest ``landed_at`` is
    ``remember`` later than its first delivery.

    Copies must land within that time, and rows in order of ``landed_at`` up to that delay; later ones may be passed
    on again or dropped. Of copies in one micro-batch the first delivery is passed on: each task looks for it among
    its positions, so it holds its part of a micro-batch in memory. Remembered positions survive a restart.
    """
    dump = dump.select("file_name", "line_no", "landed_at", "value")
    once = dump.repartition("file_name", "line_no").mapInArrow(_first_deliveries, dump.schema)
    first = once.withWatermark("landed_at", remember).dropDuplicatesWithinWatermark(["file_name", "line_no"])
    first = first.select("file_name", "line_no", "landed_at", "value")
    return start_append(first, output_dir, checkpoint_dir, **{"state_partitions": None} | trigger)


def start_review_bursts(dump: DataFrame, output_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Running review count and star sum per business and date; bursts are found on read, so that a review that
    comes late still joins two of them. State grows with the days that businesses have reviews on."""
    return start_update_log(bursts.daily_ratings(dump), output_dir, checkpoint_dir, **trigger)


def read_review_bursts(
    spark: SparkSession, output_dir: str, snapshot: str | None = None, gap_days: int = bursts.GAP_DAYS
) -> DataFrame:
    """The bursts of all reviews so far, as ``plans.bursts.review_bursts`` gives them."""
    return bursts.bursts_of_days(read_update_log(spark, output_dir, ["business_id", "review_date"], snapshot), gap_days)


def start_incremental_ingest(
    dump: DataFrame, table_dir: str, checkpoint_dir: str, known: DataFrame | None = None, **trigger
) -> StreamingQuery:
    """Append newly landed review rows, typed as ``plans.records.typed_reviews``, to a Parquet table.

    A position already ingested (kept in the query's state) is skipped, so re-delivered copies never
    double a row; the file sink's commit log makes each micro-batch land exactly once. A stars value
    that is not a number fails the micro-batch that holds it.

    Readers of a table that this job writes see only rows in its commit log. A folder with rows of another
    writer is therefore refused: keep it, ingest into a new folder and pass the old rows as ``known``, whose
    positions ``(file_name, line_no)`` are then skipped too. The two tables together hold every row once.
    """
    spark = dump.sparkSession
    if path_exists(spark, table_dir) and not path_exists(spark, f"{table_dir.rstrip('/')}/_spark_metadata"):
        if spark.read.text(table_dir).inputFiles():
            raise ValueError(f"{table_dir} holds rows of another writer; use a new folder and pass them as known")
    position = ["file_name", "line_no"]
    typed = records.typed_reviews(dump)
    if known is not None:
        typed = typed.join(known.select(*position), position, "left_anti")
    return start_append(typed.dropDuplicates(position), table_dir, checkpoint_dir, **trigger)


def read_appended(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows committed by an append job (Spark reads the file sink's commit log, skipping uncommitted files)."""
    return spark.read.parquet(output_dir)


# What the jobs' final results over all landed files are, stated in DuckDB SQL over the raw tables.
# Running counts, area matches and de-duplicated rows equal their batch queries' statements.
STREAMING_RATINGS_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + (
    "SELECT business_id, count(*) AS n_reviews, CAST(avg(stars) AS FLOAT) AS avg_stars FROM reviews GROUP BY business_id"
)

# Files arrive one per micro-batch in (landed_at, file_name) order; a file's rows are judged against
# the greatest review date of all earlier files minus seven days.
STREAMING_DAILY_REVIEWS_LATE_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + """, files AS (
  SELECT file_name, min(landed_at) AS landed_at FROM dump_lines GROUP BY file_name),
dated AS (SELECT file_name, review_date FROM reviews WHERE review_date IS NOT NULL),
file_max AS (
  SELECT f.file_name, f.landed_at, max(d.review_date) AS max_date
  FROM files f LEFT JOIN dated d ON d.file_name = f.file_name GROUP BY f.file_name, f.landed_at),
marks AS (
  SELECT file_name, CAST(max(max_date) OVER (ORDER BY landed_at, file_name
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 7 DAY AS DATE) AS wm
  FROM file_max)
SELECT d.review_date, count(*) AS n_reviews FROM dated d JOIN marks m ON d.file_name = m.file_name
WHERE m.wm IS NULL OR d.review_date >= m.wm GROUP BY d.review_date"""

INCREMENTAL_DUMP_INGEST_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + "SELECT DISTINCT * FROM reviews"

DEDUP_DELIVERIES_SQL = """SELECT file_name, line_no, min(landed_at) AS landed_at, first(value) AS value
FROM dump_deliveries GROUP BY file_name, line_no"""

# The newest running rating of each business, with the file that brought it.
NEWEST_RUNNING_RATINGS_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + """, files AS (
  SELECT file_name, min(landed_at) AS landed_at FROM dump_lines GROUP BY file_name)
SELECT r.business_id, count(*) AS n_reviews, CAST(avg(r.stars) AS FLOAT) AS avg_stars,
       first(f.file_name ORDER BY f.landed_at DESC, f.file_name DESC) AS file_name, max(f.landed_at) AS landed_at
FROM reviews r JOIN files f ON r.file_name = f.file_name GROUP BY r.business_id"""
