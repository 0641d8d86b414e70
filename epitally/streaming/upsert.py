"""Upserting rows into a partitioned Parquet table by key.

Rows replace stored rows with the same key (NULL matching NULL). Only the
partitions that the new rows fall into are read and rewritten, using dynamic
partition overwrite; the merged rows are checkpointed first so that the stored
files being replaced are no longer part of the plan that writes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.sources.sinks import write_parquet
from epitally.workspace import path_exists, shared_root

FILES_PER_PARTITION = 8


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def latest_rows(rows: DataFrame, keys: Sequence[str], latest_by: Sequence[str]) -> DataFrame:
    """Per key the row with the greatest values in ``latest_by``."""
    rest = [*latest_by, *(c for c in rows.columns if c not in keys and c not in latest_by)]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("best"))
    return best.select(*(c if c in keys else F.col(f"best.{c}").alias(c) for c in rows.columns))


def upsert_partitions(
    rows: DataFrame, target: str, keys: Sequence[str], partition_by: Sequence[str], latest_by: Sequence[str] | None = None
) -> None:
    """Merge ``rows`` into ``target``: same key replaces, new key inserts, others stay.

    With ``latest_by`` a stored row is only replaced by one with greater values there, so
    merging the same rows twice, or late ones after newer ones, changes nothing.
    """
    spark = rows.sparkSession
    shared_root(spark)
    # Materialize the micro-batch once, on reliable storage, before it is used
    # several times below.
    rows = rows.checkpoint()
    if rows.limit(1).count() == 0:
        return
    if path_exists(spark, target):
        stored = spark.read.schema(rows.schema).parquet(target).select(*rows.columns)
        touched = rows.select(*partition_by).distinct()
        in_touched = stored.join(touched, _null_safe(stored, touched, partition_by), "left_semi")
        if latest_by:
            merged = latest_rows(in_touched.unionByName(rows), keys, latest_by).checkpoint()
        else:
            batch_keys = rows.select(*keys)
            kept = in_touched.join(batch_keys, _null_safe(in_touched, batch_keys, keys), "left_anti")
            merged = kept.unionByName(rows).checkpoint()
    else:
        merged = rows
    cols = [c for c in merged.columns if c not in partition_by] + list(partition_by)
    # Each touched partition gets a few files, written by as many tasks. Streams run without
    # adaptive execution, so a hint to rebalance would do nothing here.
    spread = merged.select(*cols).repartition(*partition_by, F.pmod(F.xxhash64(*keys), F.lit(FILES_PER_PARTITION)))
    write_parquet(spread, target, partition_by=list(partition_by), dynamic_partitions=True)
