"""Estimates checked against exact answers computed by brute force over the same tables."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from helpers import RAW_ARROW, duck, raw_row, write_table

from epitally import tables
from epitally.plans import estimates as est
from epitally.plans import quality


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_areas_within_five_percent(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    exact = {r[0]: (r[1], r[2]) for r in duck(est.APPROX_DISTINCT_EXACT_SQL, d)}
    got = {r[0]: (r[1], r[2]) for r in est.approx_distinct_areas_per_country(spark, d).collect()}
    assert got.keys() == exact.keys()
    for code, (estimate, rows) in got.items():
        areas, exact_rows = exact[code]
        assert rows == exact_rows
        assert abs(estimate - areas) <= 0.05 * areas


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantiles_have_allowed_ranks(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    values = defaultdict(list)
    for code, cases in duck(
        "SELECT country_territory_code, cases FROM case_reports "
        "WHERE cases IS NOT NULL AND country_territory_code IS NOT NULL AND country_territory_code <> ''",
        d,
    ):
        values[code].append(cases)
    got = est.approx_case_quantiles_by_country(spark, d).collect()
    assert {r["country_territory_code"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["country_territory_code"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            # ranks (1-based) that the returned value occupies in the sorted values
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n <= target + 1 and hi + 0.01 * n >= target


def test_top_areas_match_exact_counts(spark, data_root):
    d = f"{data_root}/sf0.01"
    counts = Counter(
        r[0] for r in duck("SELECT area_code FROM case_reports WHERE area_code IS NOT NULL", d)
    )
    total = sum(counts.values())
    got = est.approx_top_areas_by_rows(spark, d).collect()
    assert len(got) == 20 and len({r[0] for r in got}) == 20
    kth = sorted(counts.values(), reverse=True)[19]
    for area, estimate in got:
        assert abs(estimate - counts[area]) <= 0.001 * total
        assert counts[area] >= kth - 0.002 * total


def test_sample_is_stratified_and_repeatable(spark, data_root):
    d = f"{data_root}/sf0.1"
    f = 0.05
    strata = Counter(r[0] for r in duck("SELECT country_territory_code FROM case_reports", d))
    first = est.sample_reports_per_country(spark, d, fraction=f, seed=7)
    kept = Counter(r[0] for r in first.select("country_territory_code").collect())
    for code, n in strata.items():
        # Five standard deviations: with 200 strata, independent draws pass three now and then.
        bound = 5 * math.sqrt(n * f * (1 - f)) + 1
        assert abs(kept.get(code, 0) - f * n) <= bound, code
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    again = est.sample_reports_per_country(spark, d, fraction=f, seed=7).cache()
    again.count()
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert sorted(tuple(r) for r in first.select("record_id").collect()) == sorted(
        tuple(r) for r in again.select("record_id").collect()
    )
    assert first.columns == tables.RAW_COLUMNS


def test_copies_of_one_record_are_drawn_apart(spark, scratch):
    write_table(scratch, "case_reports", [raw_row(record_id=1, country_territory_code="GBR")] * 20_000, RAW_ARROW)
    sample = est.sample_reports_per_country(spark, scratch, fraction=0.1)
    assert 1_800 <= sample.count() <= 2_200
    assert "Exchange" not in sample._jdf.queryExecution().executedPlan().toString()


def test_forecast_follows_a_linear_trend(spark, scratch):
    rows = []
    rid = 0
    for m, total in zip(range(1, 7), [10, 20, 30, 40, 50, 60]):
        for _ in range(total):
            rid += 1
            rows.append(raw_row(record_id=rid, date_rep=dt.date(2021, m, 5), country_territory_code="GBR", cases=1))
    rows.append(raw_row(record_id=rid + 1, date_rep=dt.date(2021, 3, 1), country_territory_code="NLD", cases=4))
    write_table(scratch, "case_reports", rows, RAW_ARROW)
    got = {r["country_territory_code"]: r for r in est.forecast_monthly_cases(spark, scratch).collect()}
    assert got["GBR"]["forecast_month"] == dt.date(2021, 7, 1)
    assert got["GBR"]["forecast_cases"] == pytest.approx(70.0)
    assert got["NLD"]["forecast_cases"] == pytest.approx(4.0)


def test_validation_split_is_exhaustive(spark, data_root, scratch):
    d = f"{data_root}/odd"
    registry = tables.territories(spark, d)
    n_valid, n_bad = quality.validate_table(
        spark, tables.table_path(d, "case_reports"), registry, f"{scratch}/valid", f"{scratch}/quarantine"
    )
    total = duck("SELECT count(*) FROM case_reports", d)[0][0]
    assert n_valid + n_bad == total
    assert spark.read.parquet(f"{scratch}/valid").columns == tables.RAW_COLUMNS
    assert spark.read.parquet(f"{scratch}/quarantine").where("size(reasons) = 0").count() == 0


def _least_squares(xs, ys):
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    sxx = sum((x - mx) ** 2 for x in xs)
    if sxx == 0:
        return None
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sxx
    return slope, my - slope * mx


def test_backtest_matches_brute_force(spark, data_root):
    d = f"{data_root}/sf0.01"
    monthly = defaultdict(dict)
    for code, month, cases in duck(
        "SELECT country_territory_code, CAST(date_trunc('month', date_rep) AS DATE), "
        "CAST(sum(coalesce(cases, 0)) AS BIGINT) FROM case_reports "
        "WHERE date_rep IS NOT NULL AND country_territory_code IS NOT NULL AND country_territory_code <> '' "
        "GROUP BY 1, 2",
        d,
    ):
        monthly[code][month] = cases
    expected = {}
    for code, series in monthly.items():
        months = sorted(series)
        errs, naive = [], []
        for k, month in enumerate(months):
            prior = months[max(0, k - 6) : k]
            if len(prior) < 2:
                continue
            xs = [p.year * 12 + p.month for p in prior]
            ys = [series[p] for p in prior]
            fit = _least_squares(xs, ys)
            guess = ys[-1] if fit is None else max(fit[1] + fit[0] * (month.year * 12 + month.month), 0.0)
            errs.append(abs(guess - series[month]))
            naive.append(abs(series[months[k - 1]] - series[month]))
        if errs:
            expected[code] = (len(errs), sum(errs) / len(errs), sum(naive) / len(naive))
    got = {r[0]: (r[1], r[2], r[3]) for r in est.forecast_backtest(spark, d).collect()}
    assert got.keys() == expected.keys()
    for code, (n, mae, naive_mae) in expected.items():
        assert got[code][0] == n
        assert got[code][1] == pytest.approx(mae, rel=1e-6, abs=1e-6)
        assert got[code][2] == pytest.approx(naive_mae, rel=1e-9)
