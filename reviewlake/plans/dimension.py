"""A business dimension table kept current by merging batches of side-file lines.

The table is a folder of versions: every merge writes the whole table to a new folder
``versions/<k>-<id>`` and only then writes the commit marker ``commits/<k>-<id>`` naming that folder.
Readers use the folder named by the highest marker. The marker is one file that Spark moves into place
when it is complete, so a merge that stopped before or while writing it left nothing that is read;
the next merge writes fresh folders for the same version. A restart neither loses nor doubles rows
and nothing is overwritten. A table takes one merge at a time. :func:`remove_old_versions` cleans up.

Each row is the last line of its business by (file_name, line_no), so merging the same lines again,
or lines at or before a business's merged position, changes nothing, and any grouping of the side
file into batches ends in the same table as ``latest_business_address`` over the whole file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.aggregates import latest_by_key
from reviewlake.plans.businesses import LINE_ORDER, latest_business_address
from reviewlake.sources.paths import made, path_exists, remove_made, subfolders

COLUMNS = ("business_id", "address", "area", "categories", "file_name", "line_no")
SCHEMA = "business_id STRING, address STRING, area STRING, categories STRING, file_name STRING, line_no BIGINT"


def _versions(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/versions"


def _commits(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/commits"


def _latest_commit(spark: SparkSession, table_dir: str) -> tuple[int, str | None]:
    if not path_exists(spark, _commits(table_dir)):
        return 0, None
    parts = F.split(F.col("value"), "\t")
    latest = (
        spark.read.option("recursiveFileLookup", "true").text(_commits(table_dir))
        .select(F.get(parts, 0).cast("int").alias("version"), F.get(parts, 1).alias("folder"))
        .orderBy(F.col("version").desc(), "folder")
        .first()
    )
    return (0, None) if latest is None else (int(latest["version"]), latest["folder"])


def committed_version(spark: SparkSession, table_dir: str) -> int:
    """Number of the latest committed version, 0 for a table with none."""
    return _latest_commit(spark, table_dir)[0]


def read_business_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as of its latest committed version (empty before the first merge)."""
    version, folder = _latest_commit(spark, table_dir)
    if version == 0:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.parquet(f"{_versions(table_dir)}/{folder}").select(*COLUMNS)


def merge_business_lines(spark: SparkSession, table_dir: str, business_lines: DataFrame) -> int:
    """Merge a batch of side-file lines (file_name, line_no, value); returns the new version number."""
    version = committed_version(spark, table_dir)
    current = read_business_table(spark, table_dir)
    incoming = latest_business_address(business_lines).select(*COLUMNS)
    merged = latest_by_key(current.unionByName(incoming), "business_id", list(LINE_ORDER)).select(*COLUMNS)
    target = version + 1
    folder = f"{target:08d}-{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(made(f"{_versions(table_dir)}/{folder}"))
    marker = spark.createDataFrame([(f"{target}\t{folder}",)], "value STRING").coalesce(1)
    marker.write.mode("errorifexists").text(made(f"{_commits(table_dir)}/{folder}"))
    return target


def remove_old_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Deletes what only older versions of the table use and what unfinished merges left.

    Markers go before the folders that they name, so a stop at any point leaves the newest version readable and
    a later call goes on. Only folders that this process wrote are deleted. The others are returned, for
    whoever keeps the storage to delete; nothing reads them any more. Don't call it during a merge.
    """
    newest = _latest_commit(spark, table_dir)[1]
    old = [f"{part}/{name}" for part in (_commits(table_dir), _versions(table_dir)) for name in subfolders(spark, part) if name != newest]
    return [folder for folder in old if not remove_made(spark, folder)]
