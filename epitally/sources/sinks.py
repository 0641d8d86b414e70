"""Writing datasets: Parquet with a per-file row ceiling, overwrite or append, path checks.

Output files are written through Spark's output committer, so a failed or retried
task never leaves a partial or duplicated file behind, and each job names its
files uniquely (a job id in every file name), so appends never clash with
existing files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epitally.workspace import qualified

# Default rows per batch; a written file holds at most 100 batches.
DEFAULT_BATCH_SIZE = 100_000
BATCHES_PER_FILE = 100
# A partitioned write sorts each task's rows to write one file after the other. With few
# partitions it is cheaper to keep their files open side by side and hold no rows at all.
OPEN_FILES = {"spark.sql.optimizer.plannedWrite.enabled": "false", "spark.sql.maxConcurrentOutputFileWriters": "64"}


def file_ceiling(batch_size: int = DEFAULT_BATCH_SIZE) -> int:
    """Most rows one output file may hold for a given batch size."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    return batch_size * BATCHES_PER_FILE


def check_disjoint(spark: SparkSession, inputs: Iterable[str], output: str) -> None:
    """Raise if ``output`` equals or is nested with any input path.

    Overwriting a dataset that the same job reads deletes the input before it is
    read, so this runs before anything is written.
    """
    out = qualified(spark, output) + "/"
    for src in inputs:
        if src is None:
            continue
        s = qualified(spark, src) + "/"
        if out.startswith(s) or s.startswith(out):
            raise ValueError(f"output {output!r} overlaps input {src!r}")


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    batch_size: int = DEFAULT_BATCH_SIZE,
    rebalance: bool = False,
    partition_by: list[str] | None = None,
    dynamic_partitions: bool = False,
) -> int:
    """Write ``df`` as Parquet under ``path`` and return the number of rows written.

    * ``mode``: ``"overwrite"`` (default) replaces the dataset; ``"append"`` adds
      new files and leaves existing ones untouched.
    * No file holds more than ``100 * batch_size`` rows.
    * ``rebalance`` evens out partition sizes first (one extra shuffle), so few
      files fall below ``batch_size`` rows.
    * ``partition_by`` writes one folder per value; with ``dynamic_partitions``
      an overwrite replaces only the partitions present in ``df``.

    An empty ``df`` still writes a readable zero-row dataset.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported write mode {mode!r}")
    if rebalance:
        df = df.hint("rebalance", *(partition_by or []))
    obs = Observation()
    df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = df.write.mode(mode).option("maxRecordsPerFile", file_ceiling(batch_size))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    spark = df.sparkSession
    changed = {k: spark.conf.get(k) for k in OPEN_FILES} if partition_by and not rebalance else {}
    try:
        for name in changed:
            spark.conf.set(name, OPEN_FILES[name])
        writer.parquet(path)
    finally:
        for name, value in changed.items():
            spark.conf.set(name, value)
    return int(obs.get.get("rows", 0))
