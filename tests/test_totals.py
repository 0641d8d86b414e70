"""Totals reports agree with their DuckDB texts on the small and the odd tables."""

import pytest
from helpers import assert_same, duck

from epitally.plans import totals as t

CASES = [
    (t.clean_records, t.CLEAN_RECORDS_SQL),
    (t.monthly_country_totals, t.MONTHLY_COUNTRY_TOTALS_SQL),
    (t.continent_monthly_totals, t.CONTINENT_MONTHLY_TOTALS_SQL),
    (t.daily_country_totals, t.DAILY_COUNTRY_TOTALS_SQL),
    (t.weekly_country_totals, t.WEEKLY_COUNTRY_TOTALS_SQL),
    (t.case_fatality_by_country_month, t.CASE_FATALITY_SQL),
    (t.negative_corrections_report, t.NEGATIVE_CORRECTIONS_SQL),
    (t.distinct_areas_per_country_month, t.DISTINCT_AREAS_SQL),
    (t.per_capita_monthly, t.PER_CAPITA_MONTHLY_SQL),
    (t.europe_totals_by_registry, t.EUROPE_BY_REGISTRY_SQL),
    (t.continent_country_rollup, t.CONTINENT_COUNTRY_ROLLUP_SQL),
    (t.monthly_totals_normalized_codes, t.NORMALIZED_CODES_SQL),
    (t.area_share_of_country_month, t.AREA_SHARE_SQL),
    (t.filter_country_codes, t.FILTER_COUNTRY_CODES_SQL),
    (t.late_arrivals_by_country_month, t.LATE_ARRIVALS_SQL),
    (t.reporting_delay_histogram, t.REPORTING_DELAY_SQL),
    (t.ingest_attempt_stats, t.INGEST_ATTEMPT_STATS_SQL),
    (t.europe_share_by_month, t.EUROPE_SHARE_SQL),
    (t.weekly_totals_normalized_codes, t.WEEKLY_NORMALIZED_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, fn, sql):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), duck(sql, d))


def test_normalized_month_rule(spark):
    from pyspark.sql import functions as F

    from epitally.functions import normalized_month

    df = spark.createDataFrame([("03",), ("3",), ("",), (None,), ("00",), ("x1",), ("12",)], "month string")
    got = [r[0] for r in df.select(normalized_month(F.col("month"))).collect()]
    assert got == ["3", "3", None, None, "0", "x1", "12"]
