"""File jobs on folders the tests build: scans, sinks, ingest, chain, resume, rewrites."""

import datetime as dt
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import RAW_ARROW, raw_row

from epitally import tables
from epitally.plans import incremental
from epitally.sources.parquet import scan_parquet
from epitally.sources.sinks import write_parquet

UTC = dt.timezone.utc


def _rows(n, start=0, **kw):
    out = []
    for i in range(start, start + n):
        base = dict(
            record_id=i,
            date_rep=dt.date(2020, 3, 1) + dt.timedelta(days=i % 40),
            month=str((dt.date(2020, 3, 1) + dt.timedelta(days=i % 40)).month),
            year=2020,
            cases=i % 7,
            deaths=i % 3,
            country_territory_code=["GBR", "NLD", "FRA"][i % 3],
            continent_exp="Europe",
            area_code=f"A{i % 5}",
            load_date=dt.datetime(2020, 5, 1, tzinfo=UTC) + dt.timedelta(hours=i),
            source_file_id=1 + i % 3,
        )
        base.update(kw)
        out.append(raw_row(**base))
    return out


def _write(path, rows, schema=RAW_ARROW):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    return path


def _file_rows(folder):
    return [
        pq.ParquetFile(os.path.join(folder, f)).metadata.num_rows
        for f in os.listdir(folder)
        if f.endswith(".parquet")
    ]


def test_scan_reads_only_direct_parquet_files(spark, scratch):
    _write(f"{scratch}/in/a.parquet", _rows(3))
    _write(f"{scratch}/in/sub/b.parquet", _rows(4))
    with open(f"{scratch}/in/notes.txt", "w") as fh:
        fh.write("made-up note for the test\n")
    assert scan_parquet(spark, f"{scratch}/in", tables.RAW_SCHEMA).count() == 3
    with pytest.raises(FileNotFoundError):
        scan_parquet(spark, f"{scratch}/missing")


def test_drift_tolerant_scan(spark, scratch):
    untyped = pa.table({"k": pa.array([1], pa.int64()), "c": pa.nulls(1, pa.null())})
    typed = pa.table({"k": pa.array([2], pa.int64()), "c": pa.array(["x"], pa.string())})
    narrow = pa.table({"k": pa.array([3], pa.int16()), "c": pa.array(["y"], pa.string())})
    os.makedirs(f"{scratch}/d")
    pq.write_table(untyped, f"{scratch}/d/1.parquet")
    pq.write_table(typed, f"{scratch}/d/2.parquet")
    pq.write_table(narrow, f"{scratch}/d/3.parquet")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("c", T.StringType())])
    got = sorted(tuple(r) for r in scan_parquet(spark, f"{scratch}/d", schema, drift_tolerant=True).collect())
    assert got == [(1, None), (2, "x"), (3, "y")]


def test_file_ceiling(spark, scratch):
    df = spark.createDataFrame([(i,) for i in range(250)], "x long").coalesce(1)
    n = write_parquet(df, f"{scratch}/out", batch_size=1)
    sizes = _file_rows(f"{scratch}/out")
    assert n == 250 and sum(sizes) == 250 and max(sizes) <= 100


def _manifest(spark, scratch, groups):
    listed = []
    for fid, rows in groups.items():
        path = _write(f"{scratch}/published/f{fid}.parquet", rows)
        listed.append((fid, "file://" + path + (" " if fid % 2 else "")))
    return spark.createDataFrame(listed, "file_id long, url string")


def test_incremental_update_equals_full_totals(spark, scratch):
    rows = _rows(40) + _rows(5, start=100, month="", year=None, cases=None)
    src = os.path.dirname(_write(f"{scratch}/src/a.parquet", rows))
    cutoff = dt.datetime(2020, 5, 1, 20, tzinfo=UTC)
    incremental.build_monthly_totals(spark, src, f"{scratch}/t", f"{scratch}/s", cutoff)
    assert incremental.update_monthly_totals(spark, src, f"{scratch}/t", f"{scratch}/s") > 0
    totals = incremental.monthly_totals(spark.read.parquet(src)).drop("loaded_to")
    full = sorted(tuple(r) for r in totals.fillna("~").collect())
    got = sorted(tuple(r) for r in incremental.read_target(spark, f"{scratch}/t").fillna("~").collect())
    assert got == full
    assert incremental.update_monthly_totals(spark, src, f"{scratch}/t", f"{scratch}/s") == 0
    again = sorted(tuple(r) for r in incremental.read_target(spark, f"{scratch}/t").fillna("~").collect())
    assert again == full


def test_comparison_needs_all_columns(spark, scratch):
    from epitally.plans.comparison import compare_table

    spark.createDataFrame([(2020, "3", "GBR", 1)], "year long, month string, country_territory_code string, cases long").write.parquet(f"{scratch}/in")
    with pytest.raises(ValueError, match="deaths"):
        compare_table(spark, f"{scratch}/in", f"{scratch}/out")


def _staged(folder):
    return [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
