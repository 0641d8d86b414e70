"""The GBR-NLD comparison: hand-made rows covering the cleaning rules, and the DuckDB text."""

import pytest
from helpers import RAW_ARROW, assert_same, duck, raw_row, write_table

from epitally.plans import comparison as cmp

GOLDEN = [
    # (record_id, year, month, code, continent, cases, deaths)
    (1, 2020, "3", "GBR", "Europe", 10, 1),
    (2, 2020, "3", "GBR", "Europe", 5, None),
    (3, 2020, "3", "GBR", "Europe", 5, None),
    (4, 2020, "3", "NLD", "Europe", 7, 2),
    (5, 2020, "3", "NLD", "Europe", -2, 0),
    (6, 2020, "4", "GBR", "Europe", 9, 9),
    (7, 2020, "5", "NLD", "Europe", 8, 8),
    (8, 2020, None, "GBR", "Europe", 1, 1),
    (9, 2020, "", "NLD", "Europe", 2, 2),
    (10, None, "6", "GBR", "Europe", 3, 0),
    (11, 0, "6", "NLD", "Europe", 4, 1),
    (12, 2021, "3", "GBR", "Europe", None, None),
    (13, 2021, "3", "NLD", "Europe", 6, 3),
    (14, 2020, "03", "NLD", "Europe", 50, 5),
    (15, 2020, "3", "FRA", "Europe", 100, 10),
    (16, 2020, "3", "gbr", "Europe", 100, 10),
    (17, 2020, "3", "", "Europe", 100, 10),
    (18, 2020, "3", None, "Europe", 100, 10),
    (19, 2020, "3", "GBR", "europe", 100, 10),
    (20, 2020, "3", "GBR", None, 100, 10),
    (21, 2020, "3", "USA", "America", 100, 10),
]


@pytest.fixture()
def golden_dir(scratch):
    rows = [
        raw_row(record_id=r, year=y, month=m, country_territory_code=c, continent_exp=e, cases=ca, deaths=d)
        for r, y, m, c, e, ca, d in GOLDEN
    ]
    write_table(scratch, "case_reports", rows, RAW_ARROW)
    return scratch


def test_europe_comparison_golden(spark, golden_dir):
    reports = spark.read.parquet(f"{golden_dir}/case_reports.parquet")
    out = cmp.europe_comparison(reports)
    assert out.columns == cmp.COMPARISON_COLUMNS
    assert_same(
        out,
        [(0, "6", 3, 0, 4, 1), (2020, "3", 20, 1, 5, 2), (2020, None, 1, 1, 2, 2), (2021, "3", 0, 0, 6, 3)],
    )


def test_comparison_writes_and_matches_sql(spark, golden_dir, scratch):
    out = cmp.compare_gbr_nld(spark, golden_dir, output=f"{scratch}/aggregated")
    assert_same(out, duck(cmp.GBR_NLD_COMPARISON_SQL, golden_dir))
    # Rows 19 and 20 (not European) join the totals when no continent filter applies.
    assert (2020, "3", 220, 21, 5, 2) in [tuple(r) for r in out.collect()]


def test_overwrite_is_default_and_repeatable(spark, golden_dir, scratch):
    target = f"{scratch}/agg"
    cmp.compare_gbr_nld(spark, golden_dir, output=target)
    again = cmp.compare_gbr_nld(spark, golden_dir, output=target)
    assert again.count() == 4


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_comparison_family_matches_sql(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    assert_same(cmp.gbr_nld_comparison(spark, d), duck(cmp.GBR_NLD_COMPARISON_SQL, d))
    assert_same(cmp.compare_gbr_nld_outer(spark, d), duck(cmp.GBR_NLD_OUTER_SQL, d))
    assert_same(cmp.one_sided_months(spark, d), duck(cmp.ONE_SIDED_MONTHS_SQL, d))
    assert_same(cmp.gbr_nld_daily_compare(spark, d), duck(cmp.GBR_NLD_DAILY_SQL, d))
    assert_same(cmp.compare_country_list(spark, d), duck(cmp.COMPARE_COUNTRY_LIST_SQL, d))


def test_cogroup_keeps_one_sided_keys(spark, data_root):
    d = f"{data_root}/sf0.001"
    co = cmp.cogroup_by_month(spark, d).collect()
    outer = cmp.compare_gbr_nld_outer(spark, d).collect()
    assert len(co) == len(outer)
    for r in co:
        assert len(r["gb"]) <= 1 and len(r["nl"]) <= 1
        assert len(r["gb"]) + len(r["nl"]) >= 1
    both = sum(1 for r in co if r["gb"] and r["nl"])
    assert both == cmp.gbr_nld_comparison(spark, d).count()
