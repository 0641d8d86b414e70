"""Quality reports and daily-series reports agree with their DuckDB texts."""

import datetime as dt
import random

import pytest
from helpers import RAW_ARROW, assert_same, duck, raw_row, write_table
from pyspark.sql import functions as F

from epitally.plans import quality as q
from epitally.plans import timeseries as ts

CASES = [
    (q.exact_duplicate_rows, q.EXACT_DUPLICATE_ROWS_SQL),
    (q.dedupe_exact, q.DEDUPE_EXACT_SQL),
    (q.unknown_territory_codes, q.UNKNOWN_TERRITORY_CODES_SQL),
    (q.area_reporting_coverage, q.AREA_REPORTING_COVERAGE_SQL),
    (q.preview_raw, q.PREVIEW_RAW_SQL),
    (q.validate_reports, q.VALIDATE_REPORTS_SQL),
    (q.null_profile, q.NULL_PROFILE_SQL),
    (q.territory_registry_drift, q.REGISTRY_DRIFT_SQL),
    (q.reporting_gaps, q.REPORTING_GAPS_SQL),
    (ts.cumulative_cases_by_country, ts.CUMULATIVE_SQL),
    (ts.rolling_7day_mean, ts.ROLLING_7DAY_SQL),
    (ts.notification_rate_14d, ts.NOTIFICATION_RATE_SQL),
    (ts.month_over_month_change, ts.MONTH_OVER_MONTH_SQL),
    (ts.top_countries_per_month, ts.TOP_COUNTRIES_SQL),
    (ts.area_rank_within_country, ts.AREA_RANK_SQL),
    (ts.peak_day_by_country, ts.PEAK_DAY_SQL),
    (ts.first_case_date_by_country, ts.FIRST_CASE_DATE_SQL),
    (ts.spike_days, ts.SPIKE_DAYS_SQL),
    (ts.area_daily_series_filled, ts.AREA_DAILY_FILLED_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, fn, sql):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), duck(sql, d))


def test_null_profile_counts(spark, data_root):
    d = f"{data_root}/odd"
    rows = {r["column_name"]: r for r in q.null_profile(spark, d).collect()}
    assert len(rows) == 17
    for name in ["cases", "month", "notification_rate"]:
        n = duck(f"SELECT count(*), count(*) FILTER (WHERE {name} IS NULL) FROM case_reports", d)[0]
        assert rows[name]["total_rows"] == n[0] and rows[name]["null_rows"] == n[1]
    assert rows["month"]["blank_rows"] == duck("SELECT count(*) FILTER (WHERE month = '') FROM case_reports", d)[0][0]
    assert rows["cases"]["blank_rows"] is None and rows["cases"]["nan_rows"] is None
    nan = duck("SELECT count(*) FILTER (WHERE isnan(notification_rate)) FROM case_reports", d)[0][0]
    assert rows["notification_rate"]["nan_rows"] == nan


def _brute_absorb(values):
    vals = list(values)
    out = list(vals)
    for i, v in enumerate(vals):
        if v < 0:
            need = -v
            out[i] = 0
            for j in range(i - 1, -1, -1):
                if need == 0:
                    break
                take = min(max(out[j], 0), need)
                out[j] -= take
                need -= take
    return out


def test_absorb_matches_brute_force(spark, scratch):
    rng = random.Random(7)
    series = {f"A{n}": [rng.randint(-15, 10) for _ in range(rng.randint(1, 30))] for n in range(300)}
    series |= {"X": [5, 0, 3, -4, 2, -10], "Y": [5, 0, 3, -4]}
    start = dt.date(2021, 3, 1)
    rows = [
        raw_row(record_id=i, area_code=area, date_rep=start + dt.timedelta(days=i), cases=v)
        for area, values in series.items()
        for i, v in enumerate(values)
    ]
    write_table(scratch, "case_reports", rows, RAW_ARROW)
    got = {}
    for r in ts.absorb_negative_corrections(spark, scratch).sort("area_code", "date_rep").collect():
        got.setdefault(r.area_code, []).append(r.adjusted_cases)
    assert got == {area: _brute_absorb(values) for area, values in series.items()}
    assert got["X"] == [0, 0, 0, 0, 0, 0] and got["Y"] == [4, 0, 0, 0]


def test_spikes_of_very_large_totals(spark, scratch):
    start, big = dt.date(2021, 3, 1), 4_000_000_000
    values = [big, -big, 0, 0, 0, 0, 0, 10]
    rows = [raw_row(record_id=i, area_code="A", date_rep=start + dt.timedelta(days=i), cases=v) for i, v in enumerate(values)]
    rows += [raw_row(record_id=50 + i, area_code="B", date_rep=start + dt.timedelta(days=i), cases=v) for i, v in enumerate([1, 2] * 4 + [90])]
    write_table(scratch, "case_reports", rows, RAW_ARROW)
    assert [(r.area_code, r.cases) for r in ts.spike_days(spark, scratch).collect()] == [("B", 90)]


def test_absorb_negative_corrections_job(spark, scratch):
    def day(i):
        return dt.date(2021, 3, 1) + dt.timedelta(days=i)

    rows = [
        raw_row(record_id=1, area_code="A", date_rep=day(0), cases=5),
        raw_row(record_id=2, area_code="A", date_rep=day(1), cases=3),
        raw_row(record_id=2, area_code="A", date_rep=day(1), cases=3),
        raw_row(record_id=3, area_code="A", date_rep=day(2), cases=-4),
        raw_row(record_id=4, area_code="A", date_rep=day(3), cases=None),
        raw_row(record_id=5, area_code="B", date_rep=day(0), cases=-2),
        raw_row(record_id=6, area_code=None, date_rep=day(0), cases=9),
        raw_row(record_id=7, area_code="B", date_rep=None, cases=9),
    ]
    write_table(scratch, "case_reports", rows, RAW_ARROW)
    got = {(r[0], r[1]): (r[2], r[3]) for r in ts.absorb_negative_corrections(spark, scratch).collect()}
    assert got == {
        ("A", day(0)): (5, 5),
        ("A", day(1)): (6, 2),
        ("A", day(2)): (-4, 0),
        ("A", day(3)): (0, 0),
        ("B", day(0)): (-2, 0),
    }


def test_absorb_on_odd_table_never_negative(spark, data_root):
    d = f"{data_root}/odd"
    out = ts.absorb_negative_corrections(spark, d)
    assert out.where("adjusted_cases < 0").count() == 0
    expected = duck(
        "SELECT count(*) FROM (SELECT DISTINCT area_code, date_rep FROM case_reports "
        "WHERE area_code IS NOT NULL AND date_rep IS NOT NULL)",
        d,
    )[0][0]
    assert out.count() == expected


def test_rows_without_a_copy_are_not_moved(spark):
    nan = float("nan")
    rows = [(i, float(i), None if i % 2 else "") for i in range(300)] + [(7, nan, None), (7, nan, None), (8, 0.0, ""), (8, -0.0, "")]
    rows = spark.createDataFrame(rows, "k long, x double, t string").repartitionByRange(3, "k").withColumn("part", F.spark_partition_id())
    out = q.drop_repeats(rows).withColumn("now", F.spark_partition_id())
    assert out.count() == 302
    places = out.where("k >= 10").select("part", "now").distinct().groupBy("part").count()
    assert {r["count"] for r in places.collect()} == {1}


def test_repeats_are_counted_without_shuffling_whole_rows(spark, data_root):
    plan = q.exact_duplicate_rows(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    exchange = next(line for line in plan.splitlines() if "Exchange" in line)
    assert "record_id" in exchange and "area_name" not in exchange
