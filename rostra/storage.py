"""Where incremental jobs keep their tables and checkpoints.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Java compiles no method of more than 8000 bytes, and Spark would run longer ones, such as
#: that of a wide row's derivation, uncompiled.  With this limit it splits them.
COMPILED = {"spark.sql.codegen.hugeMethodLimit": "8000"}
#: Folders of the tables that this process has published and not yet discarded.
_published: set[str] = set()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for what is planned, or which stream is started, meanwhile."""
    before = {k: spark.conf.get(k) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def commit_dir(spark: SparkSession, staged: str, target: str) -> bool:
    """Publish a fully written folder under its final name with one rename, so
    readers see all of it or none of it.  False if ``target`` already exists."""
    jvm = spark.sparkContext._jvm
    fs, src = _fs_path(spark, staged)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(dst):
        return False
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))


def write_committed(df, spark: SparkSession, target: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` to a fresh staging folder beside ``target`` and rename it into
    place.  Nothing is overwritten or deleted: an attempt that failed part-way
    leaves only its own staging folder, and a target that exists is kept.  The
    staging folder's name starts with a dot, which Spark's file listing skips, so
    neither batch readers nor file streams ever see a half-written folder."""
    if path_exists(spark, target):
        return False
    parent, base = target.rstrip("/").rsplit("/", 1)
    staged = f"{parent}/.staging-{base}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staged)
    return commit_dir(spark, staged, target)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def last_sink_batch(spark: SparkSession, path: str) -> int:
    """Number of the latest micro-batch that a file sink committed to ``path``."""
    fs, p = _fs_path(spark, f"{path}/_spark_metadata")
    return max(int(n) for st in fs.listStatus(p) if (n := st.getPath().getName().split(".")[0]).isdigit())


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints of incremental jobs."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="rostra-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under :func:`work_root`."""
    return f"{work_root(spark)}/rostra/{name}-{uuid.uuid4().hex[:12]}"


def publish(df, spark: SparkSession, name: str, partition_by: list[str] | None = None):
    """Write ``df`` as a new table under :func:`work_root` and return it read back.

    The table takes the place of the shuffle files behind it, so executors delete
    those at once rather than when the session happens to collect its garbage."""
    path = new_run_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with settings(spark, {SHUFFLE_CLEANUP: "true", **COMPILED}):
        writer.parquet(path)
    _published.add(path)
    return spark.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, *paths: str) -> None:
    """Delete tables that :func:`publish` made in this process, once all that was to be
    made of them is stored itself.  Any other path is an error."""
    for path in paths:
        if path not in _published:
            raise ValueError(f"not a table published by this process: {path}")
        fs, p = _fs_path(spark, path)
        fs.delete(p, True)
        _published.discard(path)
