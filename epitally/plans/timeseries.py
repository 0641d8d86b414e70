"""Daily series per territory or area: running totals, moving windows, ranks, peaks, spikes.

Every report first reduces the raw rows to one row per (key, day) with a partial
aggregation, then applies window functions over those daily rows. A window
partition therefore holds at most one row per calendar day of one key, however
many raw rows that key has, so a hot territory never becomes a huge partition.
Moving windows are range frames over the day number, so days without rows
count as empty rather than shifting the frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally import tables
from epitally.functions import day_number, month_start, zero_if_null
from epitally.operators.relational import lookup_join
from epitally.plans.totals import daily_totals

CODE = "country_territory_code"

CUMULATIVE_SQL = """
WITH d AS (
  SELECT country_territory_code, date_rep, CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases,
         CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths
  FROM case_reports
  WHERE date_rep IS NOT NULL AND country_territory_code IS NOT NULL AND country_territory_code <> ''
  GROUP BY 1, 2
)
SELECT *, CAST(sum(cases) OVER w AS BIGINT) AS cum_cases, CAST(sum(deaths) OVER w AS BIGINT) AS cum_deaths
FROM d WINDOW w AS (PARTITION BY country_territory_code ORDER BY date_rep)
"""

_DAILY_CTE = """
WITH d AS (
  SELECT country_territory_code, date_rep, CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases,
         CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths
  FROM case_reports
  WHERE date_rep IS NOT NULL AND country_territory_code IS NOT NULL AND country_territory_code <> ''
  GROUP BY 1, 2
)
"""

ROLLING_7DAY_SQL = (
    _DAILY_CTE
    + """
SELECT country_territory_code, date_rep,
       sum(cases) OVER w / 7.0 AS mean_cases_7d, sum(deaths) OVER w / 7.0 AS mean_deaths_7d
FROM d WINDOW w AS (PARTITION BY country_territory_code ORDER BY date_rep
                    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""
)

NOTIFICATION_RATE_SQL = (
    _DAILY_CTE
    + """
, r AS (
  SELECT country_territory_code, date_rep,
         CAST(sum(cases) OVER (PARTITION BY country_territory_code ORDER BY date_rep
                               RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS cases_14d
  FROM d
)
SELECT r.country_territory_code, r.date_rep, r.cases_14d, t.pop_data_2019 AS population,
       CASE WHEN t.pop_data_2019 <> 0 THEN 100000.0 * r.cases_14d / t.pop_data_2019 END AS rate_14d
FROM r LEFT JOIN territories t ON r.country_territory_code = t.country_territory_code
"""
)

MONTH_OVER_MONTH_SQL = """
WITH m AS (
  SELECT country_territory_code, CAST(date_trunc('month', date_rep) AS DATE) AS month_start,
         CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases
  FROM case_reports
  WHERE date_rep IS NOT NULL AND country_territory_code IS NOT NULL AND country_territory_code <> ''
  GROUP BY 1, 2
)
SELECT a.country_territory_code, a.month_start, a.cases, b.cases AS prev_cases, a.cases - b.cases AS change
FROM m a LEFT JOIN m b ON a.country_territory_code = b.country_territory_code
  AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
"""

TOP_COUNTRIES_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', date_rep) AS DATE) AS month_start, country_territory_code,
         CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases
  FROM case_reports
  WHERE date_rep IS NOT NULL AND country_territory_code IS NOT NULL AND country_territory_code <> ''
  GROUP BY 1, 2
), p AS (
  SELECT month_start,
         CAST(row_number() OVER (PARTITION BY month_start ORDER BY cases DESC,
              CAST(country_territory_code AS BLOB)) AS INTEGER) AS position,
         country_territory_code, cases
  FROM m
)
SELECT * FROM p WHERE position <= 10
"""

AREA_RANK_SQL = """
WITH a AS (
  SELECT country_territory_code, area_code, CAST(sum(coalesce(cases, 0)) AS BIGINT) AS total_cases
  FROM case_reports
  WHERE area_code IS NOT NULL AND country_territory_code IS NOT NULL AND country_territory_code <> ''
  GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY country_territory_code ORDER BY total_cases DESC) AS INTEGER) AS area_rank
FROM a
"""

PEAK_DAY_SQL = (
    _DAILY_CTE
    + """
SELECT country_territory_code, arg_min(date_rep, (-cases, date_rep)) AS peak_date,
       max(cases) AS peak_cases, count(*) AS days
FROM d GROUP BY 1
"""
)

FIRST_CASE_DATE_SQL = (
    _DAILY_CTE
    + """
SELECT country_territory_code, min(date_rep) AS first_date, arg_min(cases, date_rep) AS first_cases
FROM d WHERE cases > 0 GROUP BY 1
"""
)

SPIKE_DAYS_SQL = """
WITH d AS (
  SELECT area_code, date_rep, CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases
  FROM case_reports WHERE area_code IS NOT NULL AND date_rep IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT area_code, date_rep, cases,
         avg(cases) OVER w AS mean_28d, stddev_pop(cases) OVER w AS sd_28d, count(*) OVER w AS history_days,
         CAST(sum(cases) OVER w AS HUGEINT) AS s_sum, CAST(sum(CAST(cases AS HUGEINT) * cases) OVER w AS HUGEINT) AS q_sum
  FROM d WINDOW w AS (PARTITION BY area_code ORDER BY date_rep
                      RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT area_code, date_rep, cases, mean_28d, sd_28d, history_days FROM s
WHERE history_days >= 7 AND history_days * cases > s_sum
  AND (history_days * cases - s_sum) * (history_days * cases - s_sum) > 9 * (history_days * q_sum - s_sum * s_sum)
"""

AREA_DAILY_FILLED_SQL = """
WITH d AS (
  SELECT area_code, date_rep, CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases,
         CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths
  FROM case_reports WHERE area_code IS NOT NULL AND date_rep IS NOT NULL GROUP BY 1, 2
), span AS (
  SELECT area_code, min(date_rep) AS lo, max(date_rep) AS hi FROM d GROUP BY 1
), g AS (
  SELECT area_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_rep FROM span
)
SELECT g.area_code, g.date_rep, coalesce(d.cases, 0) AS cases, coalesce(d.deaths, 0) AS deaths,
       d.area_code IS NOT NULL AS reported
FROM g LEFT JOIN d ON g.area_code = d.area_code AND g.date_rep = d.date_rep
"""


def _valid_daily(reports: DataFrame) -> DataFrame:
    return daily_totals(reports, CODE).withColumn("__day", day_number("date_rep"))


def cumulative_cases_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per code with running totals over all dates up to each date."""
    d = daily_totals(tables.case_reports(spark, tables_dir), CODE)
    w = Window.partitionBy(CODE).orderBy("date_rep").rowsBetween(Window.unboundedPreceding, 0)
    return d.select(
        CODE,
        "date_rep",
        "cases",
        "deaths",
        F.sum("cases").over(w).alias("cum_cases"),
        F.sum("deaths").over(w).alias("cum_deaths"),
    )


def rolling_7day_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-calendar-day mean of daily cases and deaths per code (missing days count as 0)."""
    d = _valid_daily(tables.case_reports(spark, tables_dir))
    w = Window.partitionBy(CODE).orderBy("__day").rangeBetween(-6, 0)
    return d.select(
        CODE,
        "date_rep",
        (F.sum("cases").over(w) / F.lit(7.0)).alias("mean_cases_7d"),
        (F.sum("deaths").over(w) / F.lit(7.0)).alias("mean_deaths_7d"),
    )


def notification_rate_14d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-day cumulative cases per 100,000 people, recomputed from daily totals and the registry."""
    d = _valid_daily(tables.case_reports(spark, tables_dir))
    w = Window.partitionBy(CODE).orderBy("__day").rangeBetween(-13, 0)
    rolled = d.select(CODE, "date_rep", F.sum("cases").over(w).alias("cases_14d"))
    reg = tables.territories(spark, tables_dir).select(CODE, F.col("pop_data_2019").alias("population"))
    j = lookup_join(rolled, reg, CODE, "left")
    pop = F.col("population")
    return j.select(
        CODE,
        "date_rep",
        "cases_14d",
        "population",
        F.when(pop.isNotNull() & (pop != 0), F.lit(100000.0) * F.col("cases_14d") / pop.cast("double")).alias(
            "rate_14d"
        ),
    )


def _monthly_cases(reports: DataFrame) -> DataFrame:
    valid = F.col("date_rep").isNotNull() & F.col(CODE).isNotNull() & (F.col(CODE) != "")
    return (
        reports.where(valid)
        .groupBy(CODE, month_start("date_rep").alias("month_start"))
        .agg(F.sum(zero_if_null("cases")).alias("cases"))
    )


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month case totals per code next to the previous calendar month's."""
    m = _monthly_cases(tables.case_reports(spark, tables_dir))
    w = Window.partitionBy(CODE).orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev_cases = F.lag("cases").over(w)
    out = m.select(
        CODE,
        "month_start",
        "cases",
        F.when(F.add_months(prev_month, 1) == F.col("month_start"), prev_cases).alias("prev_cases"),
    )
    return out.withColumn("change", F.col("cases") - F.col("prev_cases"))


def top_countries_per_month(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` codes with most cases per calendar month; ties by code in binary order."""
    m = _monthly_cases(tables.case_reports(spark, tables_dir))
    w = Window.partitionBy("month_start").orderBy(F.desc("cases"), F.col(CODE).cast("binary"))
    ranked = m.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k).select("month_start", "position", CODE, "cases")


def area_rank_within_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas ranked within their code by total cases; ties share a rank."""
    r = tables.case_reports(spark, tables_dir)
    valid = F.col("area_code").isNotNull() & F.col(CODE).isNotNull() & (F.col(CODE) != "")
    totals = r.where(valid).groupBy(CODE, "area_code").agg(F.sum(zero_if_null("cases")).alias("total_cases"))
    w = Window.partitionBy(CODE).orderBy(F.desc("total_cases"))
    return totals.withColumn("area_rank", F.rank().over(w).cast("int"))


def peak_day_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code: the largest daily total and the earliest date reaching it."""
    d = daily_totals(tables.case_reports(spark, tables_dir), CODE)
    order = F.struct(F.col("cases"), F.negative(day_number("date_rep")))
    return d.groupBy(CODE).agg(
        F.max_by("date_rep", order).alias("peak_date"),
        F.max("cases").alias("peak_cases"),
        F.count(F.lit(1)).alias("days"),
    )


def first_case_date_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code: the first report date whose daily case total is above 0."""
    d = daily_totals(tables.case_reports(spark, tables_dir), CODE).where(F.col("cases") > 0)
    return d.groupBy(CODE).agg(
        F.min("date_rep").alias("first_date"), F.min_by("cases", "date_rep").alias("first_cases")
    )


def area_daily(reports: DataFrame) -> DataFrame:
    """Totals per (area_code, date_rep) over rows with both keys present."""
    return daily_totals(reports, "area_code")


def spike_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-days whose cases exceed mean + 3 sd of the area's reported days in the prior 28 days.

    The comparison is made exactly, in integers: with n prior days, sum S and sum
    of squares Q, ``cases > mean + 3 sd`` and ``cases > mean`` hold exactly when
    ``n * cases > S`` and ``(n * cases - S)^2 > 9 (n Q - S^2)``. The reported mean
    and standard deviation are the usual doubles.
    """
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    d = area_daily(tables.case_reports(spark, tables_dir)).withColumn("__day", day_number("date_rep"))
    w = Window.partitionBy("area_code").orderBy("__day").rangeBetween(-28, -1)
    s = d.select(
        "area_code",
        "date_rep",
        "cases",
        F.avg("cases").over(w).alias("mean_28d"),
        F.stddev_pop("cases").over(w).alias("sd_28d"),
        F.count(F.lit(1)).over(w).alias("history_days"),
        F.sum(exact("cases")).over(w).alias("__s"),
        F.sum((exact("cases") * exact("cases")).cast("decimal(38,0)")).over(w).alias("__q"),
    )
    n, total = exact("history_days"), F.col("__s")
    lead = (n * exact("cases") - total).cast("decimal(19,0)")
    spread = n * F.col("__q") - (total.cast("decimal(19,0)") * total.cast("decimal(19,0)"))
    return s.where((F.col("history_days") >= 7) & (lead > 0) & (lead * lead > 9 * spread)).drop("__s", "__q")


def area_daily_series_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A gap-free daily series per area from its first to its last report date, zeros filled in.

    One pass: each reported day looks ahead to the area's next reported day and
    emits itself plus the missing days in between, so the series needs one
    aggregation and one window, and no join.
    """
    d = area_daily(tables.case_reports(spark, tables_dir))
    nxt = F.lead("date_rep").over(Window.partitionBy("area_code").orderBy("date_rep"))
    ahead = d.select("area_code", "date_rep", "cases", "deaths", nxt.alias("__next"))
    gap_days = F.when(
        F.datediff("__next", "date_rep") > 1,
        F.sequence(F.date_add("date_rep", 1), F.date_sub("__next", 1)),
    ).otherwise(F.array().cast("array<date>"))
    def empty_day(day):
        zero = F.lit(0).cast("long")
        return F.struct(day.alias("date_rep"), zero.alias("cases"), zero.alias("deaths"), F.lit(False).alias("reported"))

    this_day = F.struct("date_rep", "cases", "deaths", F.lit(True).alias("reported"))
    days = F.concat(F.array(this_day), F.transform(gap_days, empty_day))
    return ahead.select("area_code", F.inline(days))


def absorb_negative_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily area series in which every negative day has been absorbed by earlier days.

    A negative day takes its size from the days before it, the latest first, none below
    0. Let S be the running sum of an area's series up to a day and M the smallest running
    sum from that day to the last. What later corrections take from the days up to this
    one is S - M, and this day gives first: ``greatest(0, raw_cases - (S - M))`` is left.
    """
    d = area_daily(tables.case_reports(spark, tables_dir)).select(
        "area_code", "date_rep", F.col("cases").alias("raw_cases")
    )
    days = Window.partitionBy("area_code").orderBy("date_rep")
    upto = d.withColumn("__s", F.sum("raw_cases").over(days.rowsBetween(Window.unboundedPreceding, 0)))
    # The same order read backwards is a running minimum, not one window for each day.
    back = Window.partitionBy("area_code").orderBy(F.desc("date_rep")).rowsBetween(Window.unboundedPreceding, 0)
    taken = F.col("__s") - F.min("__s").over(back)
    return upto.select("area_code", "date_rep", "raw_cases", F.greatest(F.lit(0).cast("long"), F.col("raw_cases") - taken).alias("adjusted_cases"))
