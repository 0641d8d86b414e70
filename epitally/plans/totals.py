"""Totals of cases and deaths by period, territory, continent and area.

Every report here is one or two aggregations. Spark aggregates partially in
each task before the shuffle, so a territory holding a large share of all rows
costs one partial row per task and key, not a skewed reducer. Lookups against the
territory registry broadcast the registry only after checking its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally import tables
from epitally.functions import (
    clean_records as _clean_records,
    cleaned_record_columns,
    month_start,
    normalized_code,
    normalized_month,
    utc_date,
    zero_if_null,
)
from epitally.operators.relational import group_sum, lookup_join
from epitally.operators.selection import filter_in

CODE = "country_territory_code"

CLEAN_RECORDS_SQL = """
SELECT coalesce(year, 0) AS year, nullif(month, '') AS month,
       nullif(country_territory_code, '') AS country_territory_code,
       coalesce(cases, 0) AS cases, coalesce(deaths, 0) AS deaths
FROM case_reports
"""

MONTHLY_COUNTRY_TOTALS_SQL = """
SELECT coalesce(year, 0) AS year, nullif(country_territory_code, '') AS country_territory_code,
       nullif(month, '') AS month,
       CAST(sum(coalesce(cases, 0)) AS BIGINT) AS sum_cases,
       CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS sum_deaths
FROM case_reports GROUP BY 1, 2, 3
"""

CONTINENT_MONTHLY_TOTALS_SQL = """
SELECT coalesce(year, 0) AS year, nullif(month, '') AS month, continent_exp,
       CAST(sum(coalesce(cases, 0)) AS BIGINT) AS sum_cases,
       CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS sum_deaths, count(*) AS rows
FROM case_reports GROUP BY 1, 2, 3
"""

DAILY_COUNTRY_TOTALS_SQL = """
SELECT country_territory_code, date_rep,
       CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases,
       CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths, count(*) AS rows
FROM case_reports
WHERE date_rep IS NOT NULL AND country_territory_code IS NOT NULL AND country_territory_code <> ''
GROUP BY 1, 2
"""

WEEKLY_COUNTRY_TOTALS_SQL = """
SELECT country_territory_code, CAST(isoyear(date_rep) AS INTEGER) AS iso_year,
       CAST(week(date_rep) AS INTEGER) AS iso_week,
       CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases,
       CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths, count(DISTINCT date_rep) AS days
FROM case_reports
WHERE date_rep IS NOT NULL AND country_territory_code IS NOT NULL AND country_territory_code <> ''
GROUP BY 1, 2, 3
"""

CASE_FATALITY_SQL = """
SELECT coalesce(year, 0) AS year, nullif(month, '') AS month, country_territory_code,
       CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases,
       CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths,
       CASE WHEN sum(coalesce(cases, 0)) > 0
            THEN CAST(sum(coalesce(deaths, 0)) AS DOUBLE) / CAST(sum(coalesce(cases, 0)) AS DOUBLE) END AS fatality
FROM case_reports
WHERE country_territory_code IS NOT NULL AND country_territory_code <> ''
GROUP BY 1, 2, 3
"""

NEGATIVE_CORRECTIONS_SQL = """
SELECT coalesce(year, 0) AS year, nullif(month, '') AS month,
       nullif(country_territory_code, '') AS country_territory_code,
       count(*) FILTER (WHERE cases < 0) AS negative_case_rows,
       CAST(coalesce(sum(cases) FILTER (WHERE cases < 0), 0) AS BIGINT) AS negative_cases,
       count(*) FILTER (WHERE deaths < 0) AS negative_death_rows,
       CAST(coalesce(sum(deaths) FILTER (WHERE deaths < 0), 0) AS BIGINT) AS negative_deaths
FROM case_reports WHERE cases < 0 OR deaths < 0
GROUP BY 1, 2, 3
"""

DISTINCT_AREAS_SQL = """
SELECT country_territory_code, CAST(date_trunc('month', date_rep) AS DATE) AS month_start,
       count(DISTINCT area_code) AS areas, count(*) AS rows,
       count(DISTINCT (area_code, date_rep)) AS area_days
FROM case_reports
WHERE date_rep IS NOT NULL AND area_code IS NOT NULL
  AND country_territory_code IS NOT NULL AND country_territory_code <> ''
GROUP BY 1, 2
"""

PER_CAPITA_MONTHLY_SQL = """
WITH m AS (
  SELECT country_territory_code, CAST(date_trunc('month', date_rep) AS DATE) AS month_start,
         CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases, CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths
  FROM case_reports WHERE date_rep IS NOT NULL GROUP BY 1, 2
)
SELECT m.country_territory_code, m.month_start, m.cases, m.deaths, t.pop_data_2019 AS population,
       CASE WHEN t.pop_data_2019 <> 0 THEN 100000.0 * m.cases / t.pop_data_2019 END AS cases_per_100k,
       CASE WHEN t.pop_data_2019 <> 0 THEN 100000.0 * m.deaths / t.pop_data_2019 END AS deaths_per_100k
FROM m JOIN territories t ON m.country_territory_code = t.country_territory_code
"""

EUROPE_BY_REGISTRY_SQL = """
SELECT coalesce(year, 0) AS year, nullif(month, '') AS month, country_territory_code,
       CAST(sum(coalesce(cases, 0)) AS BIGINT) AS sum_cases,
       CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS sum_deaths, count(*) AS rows
FROM case_reports
WHERE country_territory_code IN (SELECT country_territory_code FROM territories WHERE continent_exp = 'Europe')
GROUP BY 1, 2, 3
"""

CONTINENT_COUNTRY_ROLLUP_SQL = """
SELECT coalesce(year, 0) AS year,
       CAST(2 - grouping(continent_exp) - grouping(country_territory_code) AS INTEGER) AS level,
       continent_exp, country_territory_code,
       CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases, CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths
FROM case_reports
GROUP BY GROUPING SETS ((coalesce(year, 0), continent_exp, country_territory_code),
                        (coalesce(year, 0), continent_exp), (coalesce(year, 0)))
"""

NORMALIZED_CODES_SQL = """
WITH c AS (
  SELECT coalesce(year, 0) AS year,
         nullif(CASE WHEN regexp_full_match(month, '[0-9]+')
                     THEN CASE WHEN ltrim(month, '0') = '' THEN '0' ELSE ltrim(month, '0') END
                     ELSE month END, '') AS month,
         nullif(upper(regexp_replace(country_territory_code, '^\\s+|\\s+$', '', 'g')), '') AS code,
         coalesce(cases, 0) AS cases, coalesce(deaths, 0) AS deaths
  FROM case_reports
)
SELECT year, month, code, CAST(sum(cases) AS BIGINT) AS sum_cases, CAST(sum(deaths) AS BIGINT) AS sum_deaths
FROM c GROUP BY 1, 2, 3
"""

AREA_SHARE_SQL = """
WITH a AS (
  SELECT country_territory_code, CAST(date_trunc('month', date_rep) AS DATE) AS month_start, area_code,
         CAST(sum(coalesce(cases, 0)) AS BIGINT) AS area_cases
  FROM case_reports
  WHERE date_rep IS NOT NULL AND area_code IS NOT NULL
    AND country_territory_code IS NOT NULL AND country_territory_code <> ''
  GROUP BY 1, 2, 3
)
SELECT country_territory_code, month_start, area_code, area_cases,
       CAST(sum(area_cases) OVER (PARTITION BY country_territory_code, month_start) AS BIGINT) AS country_cases,
       CASE WHEN sum(area_cases) OVER (PARTITION BY country_territory_code, month_start) <> 0
            THEN area_cases / sum(area_cases) OVER (PARTITION BY country_territory_code, month_start) END AS share
FROM a
"""

FILTER_COUNTRY_CODES_SQL = """
SELECT * FROM case_reports WHERE country_territory_code IN ('GBR', 'NLD')
"""

LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT country_territory_code, CAST(date_trunc('month', date_rep) AS DATE) AS month_start,
         CAST(CAST(timezone('UTC', load_date) AS DATE) - date_rep AS INTEGER) AS lag_days
  FROM case_reports
  WHERE date_rep IS NOT NULL AND country_territory_code IS NOT NULL AND country_territory_code <> ''
)
SELECT country_territory_code, month_start, count(*) AS rows,
       count(*) FILTER (WHERE lag_days > 7) AS late_rows, max(lag_days) AS max_lag_days
FROM r GROUP BY 1, 2
"""

REPORTING_DELAY_SQL = """
WITH r AS (
  SELECT country_territory_code,
         CAST(CAST(timezone('UTC', load_date) AS DATE) - date_rep AS INTEGER) AS delay_days,
         coalesce(cases, 0) AS cases
  FROM case_reports
  WHERE date_rep IS NOT NULL AND country_territory_code IS NOT NULL AND country_territory_code <> ''
), h AS (
  SELECT country_territory_code, delay_days, count(*) AS rows, CAST(sum(cases) AS BIGINT) AS cases
  FROM r GROUP BY 1, 2
)
SELECT country_territory_code, delay_days, rows, cases,
       rows / sum(rows) OVER (PARTITION BY country_territory_code) AS share_of_rows,
       sum(rows) OVER (PARTITION BY country_territory_code ORDER BY delay_days)
         / sum(rows) OVER (PARTITION BY country_territory_code) AS cumulative_share
FROM h
"""

INGEST_ATTEMPT_STATS_SQL = """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'running') AS running,
       count(*) FILTER (WHERE attempt > 1) AS retries,
       avg(epoch(finished_at) - epoch(started_at)) AS mean_seconds,
       max(epoch(finished_at) - epoch(started_at)) AS max_seconds
FROM ingest_log GROUP BY 1
"""


def _valid_code() -> F.Column:
    return F.col(CODE).isNotNull() & (F.col(CODE) != F.lit(""))


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.case_reports(spark, tables_dir)


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows projected to the cleaned five-field record, one row per input row."""
    return _clean_records(_reports(spark, tables_dir))


def monthly_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned totals per (year, code, month) for all codes, NULL a value of its own."""
    r = _reports(spark, tables_dir)
    c = cleaned_record_columns(r)
    keys = [c["year"].alias("year"), c[CODE].alias(CODE), c["month"].alias("month")]
    return group_sum(r, keys, {"sum_cases": c["cases"], "sum_deaths": c["deaths"]})


def continent_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned totals per (year, month, continent as given), with row counts."""
    r = _reports(spark, tables_dir)
    c = cleaned_record_columns(r)
    return r.groupBy(c["year"].alias("year"), c["month"].alias("month"), "continent_exp").agg(
        F.sum(c["cases"]).alias("sum_cases"),
        F.sum(c["deaths"]).alias("sum_deaths"),
        F.count(F.lit(1)).alias("rows"),
    )


def daily_totals(reports: DataFrame, key: str = CODE) -> DataFrame:
    """Totals per (key, date_rep) over rows with a date and a non-empty key."""
    valid = F.col("date_rep").isNotNull() & F.col(key).isNotNull()
    if key == CODE:
        valid = valid & (F.col(key) != F.lit(""))
    return (
        reports.where(valid)
        .groupBy(key, "date_rep")
        .agg(
            F.sum(zero_if_null("cases")).alias("cases"),
            F.sum(zero_if_null("deaths")).alias("deaths"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def daily_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per (code, report date); codes as given, case-sensitive."""
    return daily_totals(_reports(spark, tables_dir)).select(CODE, "date_rep", "cases", "deaths", "rows")


def weekly_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per code and ISO 8601 week (the week's year may differ from the date's)."""
    r = _reports(spark, tables_dir).where(F.col("date_rep").isNotNull() & _valid_code())
    return r.groupBy(
        CODE,
        F.expr("extract(YEAROFWEEK FROM date_rep)").cast("int").alias("iso_year"),
        F.weekofyear("date_rep").cast("int").alias("iso_week"),
    ).agg(
        F.sum(zero_if_null("cases")).alias("cases"),
        F.sum(zero_if_null("deaths")).alias("deaths"),
        F.count_distinct("date_rep").alias("days"),
    )


def case_fatality_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per case per (year, month, code); NULL when cases total 0 or less."""
    r = _reports(spark, tables_dir)
    c = cleaned_record_columns(r)
    out = r.where(_valid_code()).groupBy(c["year"].alias("year"), c["month"].alias("month"), CODE).agg(
        F.sum(c["cases"]).alias("cases"), F.sum(c["deaths"]).alias("deaths")
    )
    return out.withColumn(
        "fatality",
        F.when(F.col("cases") > 0, F.col("deaths").cast("double") / F.col("cases").cast("double")),
    )


def negative_corrections_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and size of negative counts (the publisher's corrections) per (year, month, code)."""
    r = _reports(spark, tables_dir)
    c = cleaned_record_columns(r)
    neg_c, neg_d = F.col("cases") < 0, F.col("deaths") < 0
    return (
        r.where(neg_c | neg_d)
        .groupBy(c["year"].alias("year"), c["month"].alias("month"), c[CODE].alias(CODE))
        .agg(
            F.count(F.when(neg_c, 1)).alias("negative_case_rows"),
            F.coalesce(F.sum(F.when(neg_c, F.col("cases"))), F.lit(0).cast("long")).alias("negative_cases"),
            F.count(F.when(neg_d, 1)).alias("negative_death_rows"),
            F.coalesce(F.sum(F.when(neg_d, F.col("deaths"))), F.lit(0).cast("long")).alias("negative_deaths"),
        )
    )


def distinct_areas_per_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct areas, rows and distinct area-days per (code, calendar month)."""
    r = _reports(spark, tables_dir).where(
        F.col("date_rep").isNotNull() & F.col("area_code").isNotNull() & _valid_code()
    )
    # First reduce to one row per (code, month, area, day), then count: the
    # distinct counts become plain counts over a much smaller table.
    per_day = r.groupBy(CODE, month_start("date_rep").alias("month_start"), "area_code", "date_rep").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_area = per_day.groupBy(CODE, "month_start", "area_code").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("days")
    )
    return per_area.groupBy(CODE, "month_start").agg(
        F.count(F.lit(1)).alias("areas"),
        F.sum("n").alias("rows"),
        F.sum("days").alias("area_days"),
    )


def _per_100k(num: str, pop: str = "population") -> F.Column:
    return F.when(
        F.col(pop).isNotNull() & (F.col(pop) != 0),
        F.lit(100000.0) * F.col(num).cast("double") / F.col(pop).cast("double"),
    )


def per_capita_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cases and deaths per 100,000 people for each registered territory."""
    r = _reports(spark, tables_dir).where(F.col("date_rep").isNotNull())
    monthly = r.groupBy(CODE, month_start("date_rep").alias("month_start")).agg(
        F.sum(zero_if_null("cases")).alias("cases"), F.sum(zero_if_null("deaths")).alias("deaths")
    )
    reg = tables.territories(spark, tables_dir).select(CODE, F.col("pop_data_2019").alias("population"))
    joined = lookup_join(monthly, reg, CODE, "inner")
    return joined.select(
        CODE,
        "month_start",
        "cases",
        "deaths",
        "population",
        _per_100k("cases").alias("cases_per_100k"),
        _per_100k("deaths").alias("deaths_per_100k"),
    )


def europe_totals_by_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals of territories the registry places in Europe (the row's continent is ignored)."""
    r = _reports(spark, tables_dir)
    europe = tables.territories(spark, tables_dir).where(F.col("continent_exp") == "Europe").select(CODE)
    kept = lookup_join(r, europe, CODE, "left_semi")
    c = cleaned_record_columns(kept)
    return kept.groupBy(c["year"].alias("year"), c["month"].alias("month"), CODE).agg(
        F.sum(c["cases"]).alias("sum_cases"),
        F.sum(c["deaths"]).alias("sum_deaths"),
        F.count(F.lit(1)).alias("rows"),
    )


def continent_country_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly totals per (continent, code), per continent (level 1) and per year (level 0)."""
    r = _reports(spark, tables_dir).select(
        zero_if_null("year").alias("year"),
        "continent_exp",
        CODE,
        zero_if_null("cases").alias("cases"),
        zero_if_null("deaths").alias("deaths"),
    )
    rolled = r.rollup("year", "continent_exp", CODE).agg(
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
        F.grouping("year").alias("g_year"),
        F.grouping("continent_exp").alias("g_cont"),
        F.grouping(CODE).alias("g_code"),
    )
    return rolled.where(F.col("g_year") == 0).select(
        "year",
        (F.lit(2) - F.col("g_cont") - F.col("g_code")).cast("int").alias("level"),
        "continent_exp",
        CODE,
        "cases",
        "deaths",
    )


def monthly_totals_normalized_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals with codes trimmed and upper-cased and months without leading zeros."""
    r = _reports(spark, tables_dir)
    return r.groupBy(
        zero_if_null("year").alias("year"),
        normalized_month("month").alias("month"),
        normalized_code(CODE).alias("code"),
    ).agg(F.sum(zero_if_null("cases")).alias("sum_cases"), F.sum(zero_if_null("deaths")).alias("sum_deaths"))


def area_share_of_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's share of its territory's cases per calendar month."""
    r = _reports(spark, tables_dir).where(
        F.col("date_rep").isNotNull() & F.col("area_code").isNotNull() & _valid_code()
    )
    per_area = r.groupBy(CODE, month_start("date_rep").alias("month_start"), "area_code").agg(
        F.sum(zero_if_null("cases")).alias("area_cases")
    )
    w = Window.partitionBy(CODE, "month_start")
    out = per_area.withColumn("country_cases", F.sum("area_cases").over(w))
    return out.withColumn(
        "share",
        F.when(
            F.col("country_cases") != 0,
            F.col("area_cases").cast("double") / F.col("country_cases").cast("double"),
        ),
    )


def filter_country_codes(
    spark: SparkSession, tables_dir: str, codes: Sequence[str] = ("GBR", "NLD")
) -> DataFrame:
    """Raw rows of the listed codes (exact match), all columns, repeats kept."""
    return filter_in(_reports(spark, tables_dir), CODE, codes)


def late_arrivals_by_country_month(spark: SparkSession, tables_dir: str, limit: int = 7) -> DataFrame:
    """Rows per (code, month) and how many were loaded more than ``limit`` days after their date."""
    r = _reports(spark, tables_dir).where(F.col("date_rep").isNotNull() & _valid_code())
    lag = F.datediff(utc_date("load_date"), F.col("date_rep"))
    return (
        r.select(CODE, month_start("date_rep").alias("month_start"), lag.alias("lag"))
        .groupBy(CODE, "month_start")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag") > limit, 1)).alias("late_rows"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )


def reporting_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and cases per (code, days from report date to load), with shares of the code's rows."""
    r = _reports(spark, tables_dir).where(F.col("date_rep").isNotNull() & _valid_code())
    delay = F.datediff(utc_date("load_date"), F.col("date_rep")).cast("int")
    hist = r.groupBy(CODE, delay.alias("delay_days")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(zero_if_null("cases")).alias("cases")
    )
    by_code = Window.partitionBy(CODE)
    upto = Window.partitionBy(CODE).orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("rows").over(by_code).cast("double")
    return hist.select(
        CODE,
        "delay_days",
        "rows",
        "cases",
        (F.col("rows") / total).alias("share_of_rows"),
        (F.sum("rows").over(upto) / total).alias("cumulative_share"),
    )


def ingest_attempt_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ingest health by UTC start day: attempts, outcomes, retries and durations."""
    log = tables.ingest_log(spark, tables_dir)
    secs = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    status = F.col("status")
    return log.groupBy(utc_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(status == "succeeded", 1)).alias("succeeded"),
        F.count(F.when(status == "failed", 1)).alias("failed"),
        F.count(F.when(status == "running", 1)).alias("running"),
        F.count(F.when(F.col("attempt") > 1, 1)).alias("retries"),
        F.avg(secs).alias("mean_seconds"),
        F.max(secs).alias("max_seconds"),
    )


EUROPE_SHARE_SQL = """
SELECT CAST(date_trunc('month', date_rep) AS DATE) AS month_start,
       CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases,
       CAST(coalesce(sum(coalesce(cases, 0)) FILTER (WHERE continent_exp = 'Europe'), 0) AS BIGINT) AS europe_cases,
       CASE WHEN sum(coalesce(cases, 0)) <> 0 THEN
         coalesce(sum(coalesce(cases, 0)) FILTER (WHERE continent_exp = 'Europe'), 0) / sum(coalesce(cases, 0)) END
         AS europe_share
FROM case_reports WHERE date_rep IS NOT NULL GROUP BY 1
"""


def europe_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month: all cases, cases of rows whose continent is exactly 'Europe', and the share."""
    r = _reports(spark, tables_dir).where(F.col("date_rep").isNotNull())
    cases = zero_if_null("cases")
    europe = F.col("continent_exp") == F.lit("Europe")
    g = r.groupBy(month_start("date_rep").alias("month_start")).agg(
        F.sum(cases).alias("cases"),
        F.coalesce(F.sum(F.when(europe, cases)), F.lit(0).cast("long")).alias("europe_cases"),
    )
    return g.withColumn(
        "europe_share",
        F.when(F.col("cases") != 0, F.col("europe_cases").cast("double") / F.col("cases").cast("double")),
    )


WEEKLY_NORMALIZED_SQL = """
SELECT nullif(upper(regexp_replace(country_territory_code, '^\\s+|\\s+$', '', 'g')), '') AS code,
       CAST(isoyear(date_rep) AS INTEGER) AS iso_year, CAST(week(date_rep) AS INTEGER) AS iso_week,
       CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases,
       CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths, count(DISTINCT date_rep) AS days
FROM case_reports
WHERE date_rep IS NOT NULL
  AND nullif(upper(regexp_replace(country_territory_code, '^\\s+|\\s+$', '', 'g')), '') IS NOT NULL
GROUP BY 1, 2, 3
"""


def weekly_totals_normalized_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO-week totals per code trimmed of white space and upper-cased, so variant spellings add up.

    Rows without a report date or whose normalized code is empty are skipped.
    """
    code = normalized_code(CODE)
    r = _reports(spark, tables_dir).where(F.col("date_rep").isNotNull() & code.isNotNull())
    per_day = r.groupBy(
        code.alias("code"),
        F.expr("extract(YEAROFWEEK FROM date_rep)").cast("int").alias("iso_year"),
        F.weekofyear("date_rep").cast("int").alias("iso_week"),
        "date_rep",
    ).agg(F.sum(zero_if_null("cases")).alias("cases"), F.sum(zero_if_null("deaths")).alias("deaths"))
    return per_day.groupBy("code", "iso_year", "iso_week").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"), F.count(F.lit(1)).alias("days")
    )
