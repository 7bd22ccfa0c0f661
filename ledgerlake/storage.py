"""Where jobs keep intermediate and scratch data.

Jobs that cut lineage or stage files use the shared folder that the cluster names
in ``spark.checkpoint.dir``. Only when that setting is absent and Spark runs in
local mode does a job pick a local temporary folder of its own and register it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder, unique to this call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ledgerlake/{name}-{uuid.uuid4().hex[:12]}"


def stable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint and return the checkpointed frame.

    Used where a result is read twice and both reads must see identical
    partitions, and to cut long lineages so lost executors do not recompute them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def rebalanced(df: DataFrame, column: str) -> DataFrame:
    """``df`` dealt out by ``column`` for a partitioned write; a value with many rows gets several tasks."""
    return df.hint("rebalance", F.col(column))


def hadoop_fs(spark: SparkSession, path: str):
    """(FileSystem, Path) for ``path`` from the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI string Spark reports in file metadata."""
    fs, p = hadoop_fs(spark, path)
    return fs.makeQualified(p).toString()


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """While it lasts, Spark lists files in two tasks per core.

    By default each file or folder is a task of its own, which takes longer than its listing and
    sends the driver a report larger than the list.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]] | None:
    """(name, length) of the visible files directly in ``path``; None if it does not exist.

    Names starting with ``_`` or ``.`` (commit markers, checksums) are left out.
    Listing is metadata only and runs on the driver, as Spark's own file index does.
    """
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append((name, int(status.getLen())))
    return out


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in ``root`` whose write finished (Spark's completion mark is there), sorted."""
    fs, p = hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    return sorted(name for name in names if exists(spark, f"{root}/{name}/_SUCCESS"))
