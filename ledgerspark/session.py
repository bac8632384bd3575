"""Session construction and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, ANSI arithmetic (overflow fails
# instead of wrapping), adaptive execution for skewed joins and partition
# coalescing, and Arrow for the few pandas hand-offs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "ledgerspark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the warehouse's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every job keeps its tables, stream checkpoints and exported files below
    it, so that they survive the loss of any executor. The setting is read
    from the session; only a local-mode session without one gets a folder on
    its own disk, which is the only disk it has.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        # A single-machine session has no cluster folder; its own disk is shared.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerspark-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example an HDFS or object-store path)")
    return path.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the files and folders directly under ``path``; none if it is absent."""
    if not path_exists(spark, path):
        return set()
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {s.getPath().getName() for s in fs.listStatus(p)}


def write_new_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Create ``path`` holding ``data``; fails if it already exists."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def commit_new_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Create ``path`` with all of ``data`` or not at all; fails if it already exists.

    The bytes are written under another name in the same folder, beginning with a dot,
    and then renamed, so a writer that stops half-way leaves nothing under ``path``.
    """
    folder, _, name = path.rpartition("/")
    pending = f"{folder}/.{name}.{uuid.uuid4().hex}"
    write_new_file(spark, pending, data)
    rename_new(spark, pending, path)


def rename_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file; fails if ``target`` exists."""
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    to = hadoop.Path(target)
    context = hadoop.FileContext.getFileContext(to.toUri(), sc._jsc.hadoopConfiguration())
    keep_existing = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    context.rename(hadoop.Path(source), to, keep_existing)
