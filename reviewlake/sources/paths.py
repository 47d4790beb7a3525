"""Working folders for jobs that write intermediate results or streaming state.

They live under the session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster is a
shared file system that survives the loss of executors. A local session with no such folder gets a
fresh temporary folder; a cluster session without one is refused, since a machine-local folder is
not visible to other nodes.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local temporary folder for a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for jobs that keep intermediate results")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlake-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark can read a text dataset at ``path`` (file or folder)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.text(path).schema
        return True
    except AnalysisException:
        return False


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder under the checkpoint folder.

    Later steps read the written copy: they don't repeat the work behind it, see the same rows every
    time, and don't depend on executors that have been lost since.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_made: set[str] = set()


def made(path: str) -> str:
    """Notes that this process is about to create the folder ``path``, and returns it."""
    _made.add(path.rstrip("/"))
    return path


def remove_made(spark: SparkSession, path: str) -> bool:
    """Deletes a folder that this process created (see :func:`made`) and returns whether it did.

    Any other folder is left alone: what an earlier run wrote is for the operator to delete.
    """
    path = path.rstrip("/")
    if path not in _made:
        return False
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _made.discard(path)
    return True


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path``, in order; none where it doesn't exist."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(target) if s.isDirectory())
