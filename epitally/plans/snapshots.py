"""Bringing a stored dataset in line with a newly published full snapshot.

Datasets are compared as multisets: records are matched by their id, and a record may have
several equal copies. What is compared first is narrow, the id, a hash of the row and the
number of copies; only records that differ have their columns looked at.

The stored dataset is partitioned by report month. A sync replaces just the months that hold
a difference, with the snapshot's rows. It compares what is there, not what was done before,
so one that stopped half-way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.operators.relational import content_hash, mark_possible
from epitally.sources.sinks import check_disjoint, write_parquet
from epitally.workspace import fresh_dir, path_exists, shared_root

KEY = "record_id"
PART = "report_month"
CHANGE_COLUMNS = [KEY, "change", "changed_columns", "old_copies", "new_copies"]


def dataset_changes(stored: DataFrame, snapshot: DataFrame, key: str = KEY, part: str | None = None) -> DataFrame:
    """One row for each record that differs between a stored dataset and a snapshot of the same columns.

    ``change`` is 'added' (only in the snapshot), 'removed' (only stored) or 'changed'.
    ``changed_columns`` names the columns whose values differ, in ascending order; it is empty
    for added and removed records and where only the number of copies differs. NULL equals
    NULL and NaN equals NaN; NULL differs from 0 and ''. ``old_copies`` and ``new_copies``
    count the record's rows. With ``part``, a column of both, ``parts`` lists its values there.
    """
    shared_root(stored.sparkSession)
    values = sorted(c for c in snapshot.columns if c not in (key, part))
    narrow = lambda rows, new: rows.select(key, content_hash(values).alias("content"), F.lit(new).alias("new"))
    sums = narrow(stored, 0).unionByName(narrow(snapshot, 1)).groupBy(key).agg(
        F.sum(1 - F.col("new")).alias("old_copies"),
        F.sum("new").alias("new_copies"),
        (F.min("content") != F.max("content")).alias("differs"),
    )
    found = sums.where("differs or old_copies <> new_copies").checkpoint()

    # The rows of one record are copies, so any one of them has its values.
    place = F.coalesce(F.col(part) if part else F.lit(None), F.lit(""))

    def rows_of(side: DataFrame, name: str) -> DataFrame:
        near = mark_possible(side, F.xxhash64(key), found.select(F.xxhash64(key)), "__near").where("__near")
        near = near.join(found.select(F.col(key).alias("__key")), F.col(key).eqNullSafe(F.col("__key")), "left_semi")
        return near.groupBy(F.col(key).alias(f"{name}_key")).agg(F.max(F.struct(*values)).alias(name), F.collect_set(place).alias(f"{name}_parts"))

    for side, name in ((stored, "old"), (snapshot, "new")):
        found = found.join(rows_of(side, name), F.col(key).eqNullSafe(F.col(f"{name}_key")) & (F.col(f"{name}_copies") > 0), "left")
    names = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values)))
    change = F.when(F.col("old_copies") == 0, "added").when(F.col("new_copies") == 0, "removed").otherwise("changed")
    none = F.array().cast("array<string>")
    edited = (change == "changed") & F.col("differs") & F.col(key).isNotNull()
    parts = F.array_union(F.coalesce("old_parts", none), F.coalesce("new_parts", none))
    return found.select(key, change.alias("change"), F.when(edited, names).otherwise(none).alias("changed_columns"), "old_copies", "new_copies", parts.alias("parts"))


def _with_part(rows: DataFrame) -> DataFrame:
    return rows.withColumn(PART, F.coalesce(F.date_format("date_rep", "yyyy-MM"), F.lit("none")))


def write_stored(rows: DataFrame, path: str, replace_only_present: bool = False) -> None:
    """Writes raw rows partitioned by report month, as ``sync_snapshot`` keeps them."""
    write_parquet(_with_part(rows), path, partition_by=[PART], dynamic_partitions=replace_only_present)


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored raw rows under the columns of ``like``."""
    return spark.read.schema(_with_part(like).schema).parquet(path).drop(PART)


def sync_snapshot(spark: SparkSession, snapshot_path: str, stored_path: str, report_path: str | None = None) -> DataFrame:
    """Makes the stored dataset equal to the published snapshot and returns what differed.

    The report is written before the dataset is touched, so it is there whenever the dataset
    has changed. Months without a difference keep their files.
    """
    check_disjoint(spark, [snapshot_path], stored_path)
    report_path = report_path or fresh_dir(spark, "snapshot-changes")
    check_disjoint(spark, [snapshot_path, stored_path], report_path)
    snapshot = spark.read.parquet(snapshot_path)
    stored = read_stored(spark, stored_path, snapshot) if path_exists(spark, stored_path) else snapshot.limit(0)
    write_parquet(dataset_changes(_with_part(stored), _with_part(snapshot), part=PART), report_path)
    report = spark.read.parquet(report_path)

    months = report.select(F.explode("parts").alias(PART)).distinct()
    left = _with_part(snapshot).select(PART).distinct()
    if not months.join(left, PART, "left_anti").isEmpty():
        # A month that the snapshot no longer has cannot be replaced by rows of its own.
        write_stored(snapshot, stored_path)
    elif not months.isEmpty():
        rows = _with_part(snapshot).join(months, PART, "left_semi").select(*snapshot.columns)
        write_stored(rows, stored_path, replace_only_present=True)
    return report.select(*CHANGE_COLUMNS)
