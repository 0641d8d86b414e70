"""Reports that take calendar dates of instants give the same rows in any session time zone."""

import pytest
from helpers import rows_of

from epitally.plans import records, totals
from epitally.streaming.jobs import daily_totals_with_watermark

QUERIES = [
    totals.ingest_attempt_stats,
    totals.late_arrivals_by_country_month,
    totals.reporting_delay_histogram,
    totals.weekly_country_totals,
    records.snapshot_changes,
]


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_same_rows_in_another_zone(spark, data_root, fn):
    d = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of(fn(spark, d))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = rows_of(fn(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other


def test_watermark_days_are_utc_days(spark, data_root):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.read.parquet(f"{data_root}/sf0.001/case_reports.parquet")
        got = daily_totals_with_watermark(df.where("date_rep IS NOT NULL"), "1 day")
        dates = {r["date_rep"] for r in got.select("date_rep").distinct().collect()}
        source = {r["date_rep"] for r in df.where("date_rep IS NOT NULL").select("date_rep").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert dates <= source
