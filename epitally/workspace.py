"""Where jobs put the datasets they write when the caller names no output.

Output goes under the session's checkpoint folder (``spark.checkpoint.dir``), the
storage every executor shares. Each call takes a new, uniquely named sub-folder,
so a job never overwrites data it did not write in the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster this must be set (``spark.checkpoint.dir``). In local mode,
    where the machine is the cluster, a fresh folder is created when unset.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            # Named in the session but not yet given to the context: checkpoint() needs it there.
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder on storage shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="epitally-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """Fully qualified Hadoop ``Path`` and its file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.makeQualified(p), fs


def qualified(spark: SparkSession, path: str) -> str:
    return hadoop_path(spark, path)[0].toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the plain files directly inside ``folder`` (not recursive)."""
    p, fs = hadoop_path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
