"""Session settings and the shared working folder.

Jobs that must cut lineage or stage output use the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting falls
back to a fresh temp folder of the machine; on a cluster the setting is required.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; it must be configured."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            current = spark.sparkContext.getCheckpointDir()
    if not current and spark.sparkContext.master.startswith("local"):
        # Local mode: driver and executors share this machine, so its temp folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-"))
        current = spark.sparkContext.getCheckpointDir()
        log.warning("spark.checkpoint.dir is not set; using %s for this local session", current)
    if not current:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder (HDFS, object store) "
            "that every executor can reach"
        )
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read from a new folder under the shared checkpoint folder: for rows that
    several later steps need, which would each derive them again."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def stored_state(spark: SparkSession, path: str) -> tuple[int, int]:
    """Length in bytes and time of the last change of a table's file or folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hadoop_path).getLength(), fs.getFileStatus(hadoop_path).getModificationTime()


def partitions_for(df: DataFrame, rows: int) -> int:
    """Partition count for a frame: one per ``rows`` of its rows, and at least the default
    parallelism. Stored bytes would tell little of the memory that a task needs, as repeated
    values hardly take any room in a file."""
    return max(1, df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))
