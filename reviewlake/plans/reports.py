"""Tab-separated rating reports: writing them, reading them back, and the resumable two-stage ranking."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.plans._sql import DUMP_FIELDS, MEANS, REVIEWS, with_ctes
from reviewlake.plans.ratings import dump_means, labelled_means, rank_labelled
from reviewlake.sources.paths import path_exists
from reviewlake.sources.reports import read_key_values, write_key_values

MEANS_FOLDER = "means"
COMPLETE_MARKER = "means.complete"


def write_rating_report(dump: DataFrame, path: str) -> None:
    """Write every mean rating as ``business_id<TAB>avg_stars`` lines, in rank order; refuses an
    existing folder."""
    means = dump_means(dump).orderBy(F.col("avg_stars").desc(), F.col("business_id").asc())
    write_key_values(means, path, "business_id", "avg_stars")


def read_rating_report(spark: SparkSession, path: str) -> DataFrame:
    """``business_id, avg_stars_text``: the first two tab fields of every report line."""
    return read_key_values(spark, path, "business_id", "avg_stars_text")


def rating_report_roundtrip(spark: SparkSession, dump: DataFrame, path: str) -> DataFrame:
    """Write the rating report to ``path`` (a new folder) and return it as read back."""
    write_rating_report(dump, path)
    return read_rating_report(spark, path)


def _input_id(dump: DataFrame) -> str:
    """Tells inputs apart by the files that they are read from: names, sizes and times of change. Rows that are
    not read from files have no identity and give ''."""
    files = [unquote(name) for name in dump.inputFiles()]
    if not files:
        return ""
    found = dump.sparkSession.read.format("binaryFile").load(files)
    listed = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "-".join(str(v) for v in found.agg(F.count(F.lit(1)), F.sum(listed)).first())


def write_means_stage(spark: SparkSession, dump: DataFrame, work_dir: str) -> str:
    """Stage one: write all means as text to a new folder under ``work_dir``, then mark it complete.

    Each attempt writes its own folder (``means-<id>``) and its own marker under ``means.complete``, which
    holds the folder, the number of lines written and the identity of the input. A stop while either is
    written leaves files that are never read. Returns the folder name.
    """
    folder = f"{MEANS_FOLDER}-{uuid.uuid4().hex}"
    means_dir = f"{work_dir}/{folder}"
    write_rating_report(dump, means_dir)
    n = read_key_values(spark, means_dir).count()
    marker = spark.createDataFrame([(f"{folder}\t{n}\t{_input_id(dump)}",)], "value STRING").coalesce(1)
    marker.write.mode("errorifexists").text(f"{work_dir}/{COMPLETE_MARKER}/{folder}")
    return folder


def _marker(spark: SparkSession, work_dir: str) -> list[str] | None:
    path = f"{work_dir}/{COMPLETE_MARKER}"
    if not path_exists(spark, path):
        return None
    row = spark.read.option("recursiveFileLookup", "true").text(path).orderBy("value").first()
    return row["value"].split("\t") if row else None


def means_stage_complete(spark: SparkSession, work_dir: str) -> bool:
    return _marker(spark, work_dir) is not None


def read_means_stage(spark: SparkSession, work_dir: str, dump: DataFrame | None = None) -> DataFrame:
    """``business_id, avg_stars`` read back from the folder named by the completion marker.

    Fails when the marker is missing, when the folder holds a different number of lines than the marker
    recorded, or when the means were made from another input than ``dump``.
    """
    marker = _marker(spark, work_dir)
    if marker is None:
        raise RuntimeError(f"intermediate means in {work_dir} are not marked complete")
    folder, expected, source = marker
    if dump is not None and source != _input_id(dump):
        raise RuntimeError(f"intermediate means in {work_dir} were made from another input; use a new folder")
    kv = read_key_values(spark, f"{work_dir}/{folder}", "business_id", "avg_stars_text")
    if kv.count() != int(expected):
        raise RuntimeError(f"intermediate means in {work_dir}/{folder} do not hold the {expected} lines recorded")
    return kv.select("business_id", F.col("avg_stars_text").cast("float").alias("avg_stars"))


def resumable_top_rated_details(
    spark: SparkSession,
    dump: DataFrame,
    business_lines: DataFrame,
    work_dir: str,
    k: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Means-then-join ranking that resumes from a complete intermediate.

    Stage one runs only when ``work_dir`` holds no complete means; stage two always reads the
    written means back, so a rerun after a stop between the stages gives the same rows. Means that were
    made from other input files, or from files that have changed since, are refused, and so is resuming with
    a ``dump`` that isn't read from files. With ``output`` the final ``label<TAB>avg_stars`` report is written to
    that new folder.
    """
    if not means_stage_complete(spark, work_dir):
        write_means_stage(spark, dump, work_dir)
    elif not dump.inputFiles():
        raise RuntimeError(f"can't tell whether the intermediate means in {work_dir} are of this dump; use a new folder")
    ranked = rank_labelled(labelled_means(read_means_stage(spark, work_dir, dump), business_lines), k)
    if output is not None:
        write_key_values(ranked, output, "label", "avg_stars")
    return ranked


# What rating_report_roundtrip returns, stated in DuckDB SQL over the raw table.
RATING_REPORT_ROUNDTRIP_SQL = with_ctes(DUMP_FIELDS, REVIEWS, MEANS) + (
    "SELECT business_id, CAST(avg_stars AS VARCHAR) AS avg_stars_text FROM means"
)
