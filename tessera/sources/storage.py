"""Where jobs keep what they write.

Jobs write their tables, checkpoints and reports under the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private temporary folder, which is then registered as the
session's checkpoint directory so later calls agree.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """A stable location for a named table (jobs that replace it reuse it)."""
    return f"{shared_dir(spark)}/tables/{name}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh location for one run's output (landing folders, checkpoints)."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (staging
    output). Never call it on a path that came from an argument or the data."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether anything exists that ``pattern``, a path with wildcards, names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hadoop_path))


def cut_lineage(df):
    """``df.checkpoint()`` into the session's shared folder, registering that
    folder as the checkpoint directory first if the session has none."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
