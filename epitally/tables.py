"""Declared schemas of the case-report datasets and helpers to load them by name.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). Every job in this package takes such a folder
as an argument and reads only the tables it needs, so Catalyst can prune columns
and push filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 17 columns of a raw case-report row, in published order.
RAW_FIELDS = [
    ("record_id", T.LongType()),
    ("date_rep", T.DateType()),
    ("day", T.LongType()),
    ("month", T.StringType()),
    ("year", T.LongType()),
    ("cases", T.LongType()),
    ("deaths", T.LongType()),
    ("countries_and_territories", T.StringType()),
    ("geo_id", T.StringType()),
    ("country_territory_code", T.StringType()),
    ("pop_data_2019", T.LongType()),
    ("continent_exp", T.StringType()),
    ("area_code", T.StringType()),
    ("area_name", T.StringType()),
    ("notification_rate", T.DoubleType()),
    ("load_date", T.TimestampType()),
    ("source_file_id", T.LongType()),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

TERRITORY_SCHEMA = T.StructType(
    [
        T.StructField("country_territory_code", T.StringType(), True),
        T.StructField("geo_id", T.StringType(), True),
        T.StructField("countries_and_territories", T.StringType(), True),
        T.StructField("continent_exp", T.StringType(), True),
        T.StructField("pop_data_2019", T.LongType(), True),
    ]
)

SOURCE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("byte_size", T.LongType(), True),
    ]
)

INGEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType(), True),
        T.StructField("file_id", T.LongType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("finished_at", T.TimestampType(), True),
        T.StructField("message", T.StringType(), True),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one table of a tables folder with the schema stored in its footers."""
    return spark.read.parquet(table_path(tables_dir, name))


def case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_reports")


def territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "territories")


def source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_files")


def ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_log")


def case_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_revisions")
