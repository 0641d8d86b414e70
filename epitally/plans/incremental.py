"""Incrementally maintained monthly territory totals.

The stored target holds cleaned totals per (year, country_territory_code, month),
partitioned by year (the table has one row per territory and month, so a year is
a small partition however large the raw data). An update reads only the raw rows
loaded after the recorded cut-off, totals them, and rewrites just the year
partitions they touch, adding the new totals to the stored ones; all other
partitions stay as they are. Each update appends its new cut-off to a state dataset, so a rerun
finds no new rows and changes nothing. Stored totals also carry the load time up to which
they include rows, so an update that stopped before recording its cut-off can be run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitally.functions import cleaned_record_columns
from epitally.sources.parquet import scan_parquet
from epitally.sources.sinks import check_disjoint, write_parquet
from epitally.workspace import path_exists, shared_root

KEYS = ["year", "country_territory_code", "month"]
TARGET_SCHEMA = T.StructType(
    [
        T.StructField("country_territory_code", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("sum_cases", T.LongType()),
        T.StructField("sum_deaths", T.LongType()),
        T.StructField("loaded_to", T.TimestampType()),
        T.StructField("year", T.LongType()),
    ]
)
STATE_SCHEMA = T.StructType([T.StructField("cutoff", T.TimestampType())])


def monthly_totals(reports: DataFrame) -> DataFrame:
    """Cleaned totals and latest load time per (year, code, month), NULL a value of its own."""
    c = cleaned_record_columns(reports)
    return reports.groupBy(
        c["year"].alias("year"), c["country_territory_code"].alias("country_territory_code"), c["month"].alias("month")
    ).agg(
        F.sum(c["cases"]).alias("sum_cases"),
        F.sum(c["deaths"]).alias("sum_deaths"),
        F.max("load_date").alias("loaded_to"),
    )


def _write_target(df: DataFrame, target: str) -> None:
    write_parquet(
        df.select("country_territory_code", "month", "sum_cases", "sum_deaths", "loaded_to", "year"),
        target,
        partition_by=["year"],
        dynamic_partitions=True,
        rebalance=True,
    )


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(TARGET_SCHEMA).parquet(target).select(*KEYS, "sum_cases", "sum_deaths")


def current_cutoff(spark: SparkSession, state_path: str):
    """The latest recorded cut-off, or None when nothing was recorded yet."""
    if not path_exists(spark, state_path):
        return None
    return spark.read.schema(STATE_SCHEMA).parquet(state_path).agg(F.max("cutoff")).first()[0]


def _record_cutoff(spark: SparkSession, state_path: str, cutoff) -> None:
    row = spark.createDataFrame([(cutoff,)], STATE_SCHEMA)
    write_parquet(row.coalesce(1), state_path, mode="append")


def build_monthly_totals(
    spark: SparkSession, reports_path: str, target: str, state_path: str, cutoff: dt.datetime
) -> None:
    """Initial load: totals of the rows loaded at or before ``cutoff``, and the cut-off recorded."""
    check_disjoint(spark, [reports_path], target)
    reports = scan_parquet(spark, reports_path).where(F.col("load_date") <= F.lit(cutoff))
    _write_target(monthly_totals(reports), target)
    _record_cutoff(spark, state_path, cutoff)


def update_monthly_totals(spark: SparkSession, reports_path: str, target: str, state_path: str) -> int:
    """Add the rows loaded after the recorded cut-off to the stored totals.

    Returns the number of year partitions rewritten (0 when no rows are new).
    """
    check_disjoint(spark, [reports_path], target)
    cutoff = current_cutoff(spark, state_path)
    reports = scan_parquet(spark, reports_path)
    new = reports if cutoff is None else reports.where(F.col("load_date") > F.lit(cutoff))
    shared_root(spark)
    stats = new.agg(F.max("load_date").alias("latest")).first()
    if stats["latest"] is None:
        return 0
    if path_exists(spark, target):
        stored = spark.read.schema(TARGET_SCHEMA).parquet(target)
        included = stored.groupBy(F.col("year").alias("stored_year")).agg(F.max("loaded_to").alias("included_to"))
        year = cleaned_record_columns(new)["year"]
        new = new.join(included, year.eqNullSafe(F.col("stored_year")), "left")
        new = new.where("included_to is null or load_date > included_to").drop("stored_year", "included_to")
    else:
        stored = spark.createDataFrame([], TARGET_SCHEMA)
    delta = monthly_totals(new).checkpoint()
    touched = delta.select("year").distinct()
    affected = stored.join(touched, "year", "left_semi")
    merged = (
        affected.unionByName(delta)
        .groupBy(*KEYS)
        .agg(
            F.sum("sum_cases").alias("sum_cases"),
            F.sum("sum_deaths").alias("sum_deaths"),
            F.max("loaded_to").alias("loaded_to"),
        )
        .checkpoint()
    )
    _write_target(merged, target)
    _record_cutoff(spark, state_path, stats["latest"])
    return touched.count()
