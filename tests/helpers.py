"""Shared test helpers: DuckDB oracle runs and order-free row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

TABLES = ["case_reports", "territories", "source_files", "ingest_log", "case_revisions"]


def tables_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def duck(sql: str, folder: str, names=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in names:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(df, digits=9):
    return Counter(tuple(norm(x, digits) for x in r) for r in df.collect())


def plain(rows, digits=9):
    return Counter(tuple(norm(x, digits) for x in r) for r in rows)


def assert_same(df, expected_rows, digits=9):
    got = rows_of(df, digits)
    exp = plain(expected_rows, digits)
    if got != exp:
        extra = list((got - exp).items())[:5]
        missing = list((exp - got).items())[:5]
        raise AssertionError(
            f"rows differ: got {sum(got.values())} expected {sum(exp.values())}\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )


def write_table(folder: str, name: str, rows: list[dict], schema: pa.Schema) -> str:
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(rows, schema=schema)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    return path


RAW_ARROW = pa.schema(
    [
        ("record_id", pa.int64()),
        ("date_rep", pa.date32()),
        ("day", pa.int64()),
        ("month", pa.string()),
        ("year", pa.int64()),
        ("cases", pa.int64()),
        ("deaths", pa.int64()),
        ("countries_and_territories", pa.string()),
        ("geo_id", pa.string()),
        ("country_territory_code", pa.string()),
        ("pop_data_2019", pa.int64()),
        ("continent_exp", pa.string()),
        ("area_code", pa.string()),
        ("area_name", pa.string()),
        ("notification_rate", pa.float64()),
        ("load_date", pa.timestamp("us", tz="UTC")),
        ("source_file_id", pa.int64()),
    ]
)


def raw_row(**kw):
    base = {f.name: None for f in RAW_ARROW}
    base.update(kw)
    if base["load_date"] is None:
        base["load_date"] = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    if base["source_file_id"] is None:
        base["source_file_id"] = 1
    return base


def last_write_plan(spark) -> str:
    """The physical plan of the write that ran last."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    return [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p][-1]
