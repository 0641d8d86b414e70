"""What the case curves tell: reproduction numbers, waves, nowcasts and which territory leads which.

Raw rows are reduced to one total per territory and day, week or month before anything
else. What follows grows with the registry and the calendar, not with the number of rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally import tables
from epitally.functions import utc_date, zero_if_null
from epitally.operators.relational import lookup_join
from epitally.plans.records import KEYS, distinct_records
from epitally.plans.totals import daily_totals

CODE = "country_territory_code"

#: Share of the cases caused by one case that are reported 1, 2, ... days after it.
ONWARD_SHARES = (0.05, 0.15, 0.20, 0.18, 0.14, 0.10, 0.07, 0.05, 0.04, 0.02)

REPRODUCTION_NUMBER_SQL = """
WITH s AS (
  SELECT country_territory_code, date_rep, greatest(0, CAST(sum(coalesce(cases, 0)) AS BIGINT)) AS i
  FROM case_reports
  WHERE date_rep IS NOT NULL AND country_territory_code IS NOT NULL AND country_territory_code <> ''
  GROUP BY 1, 2
), days AS (
  SELECT country_territory_code, CAST(unnest(generate_series(min(date_rep), max(date_rep), INTERVAL 1 DAY)) AS DATE) AS date_rep
  FROM s GROUP BY 1
), shares(k, w) AS (
  VALUES (1, 0.05), (2, 0.15), (3, 0.20), (4, 0.18), (5, 0.14), (6, 0.10), (7, 0.07), (8, 0.05), (9, 0.04), (10, 0.02)
), back(b) AS (SELECT * FROM range(7)
), c AS (
  SELECT d.country_territory_code, d.date_rep, sum(s.i) AS cases_7d
  FROM days d, back LEFT JOIN s ON s.country_territory_code = d.country_territory_code AND s.date_rep = d.date_rep - CAST(b AS INTEGER)
  GROUP BY 1, 2
), p AS (
  SELECT d.country_territory_code, d.date_rep, sum(w * s.i) AS pressure_7d, sum(s.i) AS entering
  FROM days d, back, shares
  LEFT JOIN s ON s.country_territory_code = d.country_territory_code AND s.date_rep = d.date_rep - CAST(b + k AS INTEGER)
  GROUP BY 1, 2
)
SELECT country_territory_code, date_rep, CAST(coalesce(cases_7d, 0) AS BIGINT) AS cases_7d,
       CAST(coalesce(pressure_7d, 0) AS DOUBLE) AS pressure_7d,
       CASE WHEN entering > 0 THEN coalesce(cases_7d, 0) / CAST(pressure_7d AS DOUBLE) END AS r
FROM c JOIN p USING (country_territory_code, date_rep)
"""


def daily_series(reports: DataFrame) -> DataFrame:
    """Cases of every territory code on each day from its first to its last one with rows.

    Days without rows and days with a negative total count as 0.
    """
    daily = daily_totals(reports, CODE)
    # Each day brings along the days without rows up to the next one, so the series has no gaps.
    following = F.lead("date_rep").over(Window.partitionBy(CODE).orderBy("date_rep"))
    until = F.date_sub(F.coalesce(following, F.date_add("date_rep", 1)), 1)
    series = daily.select(CODE, F.greatest("cases", F.lit(0)).alias("cases"), "date_rep", until.alias("until"))
    series = series.select(CODE, F.posexplode(F.sequence("date_rep", "until")).alias("after", "date_rep"), "cases")
    return series.withColumn("cases", F.when(F.col("after") == 0, F.col("cases")).otherwise(0)).drop("after")


def reproduction_number(spark: SparkSession, tables_dir: str, shares: Sequence[float] = ONWARD_SHARES) -> DataFrame:
    """Per territory code and calendar day, how many new cases one case leads to.

    The cases of seven days are divided by the pressure on these days: the earlier cases,
    each counted with the share of its onward cases due on that day. Days without rows and
    days with a negative total count as 0; ``r`` is NULL where no earlier case is due.
    """
    series = daily_series(tables.case_reports(spark, tables_dir))
    by_date = Window.partitionBy(CODE).orderBy("date_rep")

    # The pressure on day d-b counts day d-b-k with share k, so over seven days the lag b+k has the shares of all its k.
    due = [sum(w for k, w in enumerate(shares, 1) if 0 <= lag - k <= 6) for lag in range(1, len(shares) + 7)]
    # No weight means no part in the sum.
    terms = [F.lit(float(w)) * F.coalesce(F.lag("cases", lag).over(by_date), F.lit(0)) for lag, w in enumerate(due, 1) if w]
    pressure = sum(terms[1:], terms[0])
    found = series.select(CODE, "date_rep", F.sum("cases").over(by_date.rowsBetween(-6, 0)).alias("cases_7d"), pressure.alias("pressure_7d"))
    return found.withColumn("r", F.when(F.col("pressure_7d") > 0, F.col("cases_7d") / F.col("pressure_7d")))


EPIDEMIC_WAVES_SQL = """
WITH t AS (
  SELECT country_territory_code AS code, date_rep AS d, greatest(0, CAST(sum(coalesce(cases, 0)) AS BIGINT)) AS cases
  FROM case_reports
  WHERE date_rep IS NOT NULL AND country_territory_code IS NOT NULL AND country_territory_code <> ''
  GROUP BY 1, 2
), days AS (
  SELECT code, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM t GROUP BY 1
), s AS (
  SELECT code, d, coalesce(cases, 0) AS cases,
         CAST(sum(coalesce(cases, 0)) OVER (PARTITION BY code ORDER BY d ROWS 13 PRECEDING) AS BIGINT) AS s
  FROM days LEFT JOIN t USING (code, d)
), near AS (
  SELECT p.code, p.d, p.s,
         max(q.d) FILTER (q.d < p.d AND 2 * q.s <= p.s) AS low_before, max(q.d) FILTER (q.d < p.d AND q.s >= p.s) AS high_before,
         min(q.d) FILTER (q.d > p.d AND 2 * q.s <= p.s) AS low_after, min(q.d) FILTER (q.d > p.d AND q.s > p.s) AS high_after
  FROM s p JOIN s q USING (code) WHERE p.s > 0 GROUP BY 1, 2, 3
), peaks AS (
  SELECT code, d, s, row_number() OVER w AS wave, lead(d) OVER w AS next_peak
  FROM near
  WHERE (high_before IS NULL OR low_before > high_before) AND (high_after IS NULL OR low_after < high_after)
  WINDOW w AS (PARTITION BY code ORDER BY d)
), ends AS (
  SELECT p.code, p.wave, p.d, p.s, arg_min(q.d, (q.s, -datediff('day', DATE '1900-01-01', q.d))) AS e
  FROM peaks p LEFT JOIN s q ON q.code = p.code AND q.d > p.d AND q.d < p.next_peak GROUP BY 1, 2, 3, 4
), spans AS (
  SELECT ends.code, wave, ends.d AS peak, ends.s, coalesce(e, last_day) AS e,
         coalesce(lag(e) OVER (PARTITION BY ends.code ORDER BY wave) + 1, first_day) AS b
  FROM ends JOIN (SELECT code, min(d) AS first_day, max(d) AS last_day FROM s GROUP BY 1) USING (code)
)
SELECT code AS country_territory_code, CAST(wave AS INTEGER) AS wave, b AS start_date, peak AS peak_date, e AS end_date,
       spans.s AS peak_cases_14d, CAST(sum(cases) AS BIGINT) AS cases
FROM spans JOIN s USING (code) WHERE s.d BETWEEN b AND e GROUP BY 1, 2, 3, 4, 5, 6
"""


def epidemic_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The waves of each territory's epidemic, from the cases of 14 days up to each day.

    A day is a peak if the curve falls to half of it, on both sides, before it is as high
    again. The lowest day between two peaks, the latest of equal ones, ends the earlier wave.
    ``cases`` are those of all days of the wave; the waves cover all days of a code's series.

    One pass along the curve finds them: it climbs to the highest day until the curve has
    halved, then follows the lowest day until the curve has doubled. A code's curve is one
    row, bounded by the calendar.
    """
    by_date = Window.partitionBy(CODE).orderBy("date_rep")
    so_far, recent = F.sum("cases").over(by_date), F.sum("cases").over(by_date.rowsBetween(-13, 0))
    days = daily_series(tables.case_reports(spark, tables_dir)).select(CODE, "date_rep", recent.alias("recent"), so_far.alias("so_far"))
    curves = days.groupBy(CODE).agg(F.array_sort(F.collect_list(F.struct("date_rep", "recent", "so_far"))).alias("days"))

    day = "struct<date_rep:date,recent:bigint,so_far:bigint>"
    none = F.struct(F.lit(None), F.lit(0), F.lit(0)).cast(day)
    start = F.struct(F.lit(False).alias("rising"), none.alias("high"), none.alias("low"), F.array().cast(f"array<struct<low:{day},high:{day}>>").alias("waves"))

    def state(rising: bool, high: Column, low: Column, waves: Column) -> Column:
        return F.struct(F.lit(rising).alias("rising"), high.alias("high"), low.alias("low"), waves.alias("waves"))

    def with_peak(s: Column) -> Column:
        return F.concat(s["waves"], F.array(F.struct(s["low"].alias("low"), s["high"].alias("high"))))

    def step(s: Column, d: Column) -> Column:
        halved, doubled = d["recent"] * 2 <= s["high"]["recent"], (d["recent"] > 0) & (d["recent"] >= s["low"]["recent"] * 2)
        return (
            F.when(s["rising"] & halved, state(False, s["high"], d, with_peak(s)))
            .when(s["rising"], state(True, F.when(d["recent"] > s["high"]["recent"], d).otherwise(s["high"]), s["low"], s["waves"]))
            .when(doubled, state(True, d, s["low"], s["waves"]))
            .otherwise(state(False, s["high"], F.when(d["recent"] <= s["low"]["recent"], d).otherwise(s["low"]), s["waves"]))
        )

    waves = F.aggregate("days", start, step, lambda s: F.when(s["rising"], with_peak(s)).otherwise(s["waves"]))
    found = curves.select(CODE, F.element_at("days", 1).alias("first"), F.element_at("days", -1).alias("last"), waves.alias("waves"))
    found = found.select(CODE, "first", "last", "waves", F.posexplode("waves").alias("before", "wave"))
    following = F.get("waves", F.col("before") + 1)["low"]
    end = F.coalesce(following, F.col("last"))
    return found.select(
        CODE,
        (F.col("before") + 1).alias("wave"),
        F.when(F.col("before") == 0, F.col("first.date_rep")).otherwise(F.date_add("wave.low.date_rep", 1)).alias("start_date"),
        F.col("wave.high.date_rep").alias("peak_date"),
        end["date_rep"].alias("end_date"),
        F.col("wave.high.recent").alias("peak_cases_14d"),
        (end["so_far"] - F.col("wave.low.so_far")).alias("cases"),
    )


LEAD_LAG_SQL = """
WITH w AS (
  SELECT country_territory_code AS code, CAST(date_trunc('week', date_rep) AS DATE) AS week,
         CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases
  FROM case_reports SEMI JOIN territories USING (country_territory_code)
  WHERE date_rep IS NOT NULL GROUP BY 1, 2
), lags(l) AS (SELECT * FROM range(9)
), m AS (
  SELECT a.code AS leader, b.code AS follower, CAST(l AS INTEGER) AS lag_weeks, a.cases AS x, b.cases AS y
  FROM w a, lags, w b WHERE a.code <> b.code AND b.week = a.week + CAST(7 * l AS INTEGER)
)
SELECT leader, follower, lag_weeks, count(*) AS weeks,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM m GROUP BY 1, 2, 3
"""


def lead_lag_correlation(spark: SparkSession, tables_dir: str, most_weeks: int = 8) -> DataFrame:
    """How closely each territory's weekly cases follow those of each other one, by weeks of delay.

    For every ordered pair of registered codes and every delay from 0 to ``most_weeks``: the
    weeks in which both totals exist, and their correlation, NULL where one side never
    changes. Pairs are bounded by the registry, and their weeks by the calendar.
    """
    reports = tables.case_reports(spark, tables_dir).where("date_rep is not null")
    week = F.trunc("date_rep", "week").alias("week")
    weekly = reports.groupBy(F.col(CODE), week).agg(F.sum(zero_if_null("cases")).alias("cases"))
    weekly = weekly.join(tables.territories(spark, tables_dir).select(CODE).distinct(), CODE, "left_semi")

    leaders = weekly.select("week", F.col(CODE).alias("leader"), F.col("cases").alias("x"))
    lags = F.explode(F.sequence(F.lit(0), F.lit(most_weeks))).alias("lag_weeks")
    followers = weekly.select(F.col(CODE).alias("follower"), F.col("cases").alias("y"), "week", lags)
    followers = followers.withColumn("week", F.date_sub("week", F.col("lag_weeks") * 7))
    # The totals are few, their pairs are not: spread the followers before pairs are made.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = lookup_join(followers.repartition(tasks, "follower", "lag_weeks"), leaders, "week", "inner").where("leader <> follower")
    changes = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.covar_pop("x", "y") / (F.stddev_pop("x") * F.stddev_pop("y"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return pairs.groupBy("leader", "follower", "lag_weeks").agg(F.count(F.lit(1)).alias("weeks"), F.when(changes, bounded).alias("correlation"))


#: Start of the month up to which records count in a nowcast.
NOWCAST_AT = dt.date(2022, 4, 1)

NOWCAST_SQL = """
WITH rec AS (
  SELECT DISTINCT record_id, area_code, date_rep, cases, country_territory_code AS code, load_date
  FROM case_reports WHERE area_code IS NOT NULL AND date_rep IS NOT NULL
), t AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min(date_rep)) FROM rec)::TIMESTAMP, TIMESTAMP '2022-04-01', INTERVAL 1 MONTH)) AS t
), state AS (
  SELECT * FROM (
    SELECT t, area_code, date_rep, code, date_trunc('month', date_rep)::TIMESTAMP AS m, coalesce(cases, 0) AS cases,
           row_number() OVER (PARTITION BY t, area_code, date_rep ORDER BY load_date DESC, record_id DESC) AS rn
    FROM t JOIN rec ON load_date < t AT TIME ZONE 'UTC'
  ) WHERE rn = 1 AND code <> '' AND m < t
), months AS (SELECT DISTINCT code, m FROM state
), k AS (
  SELECT code, m, t, datediff('month', m, t) - 1 AS j,
         (SELECT CAST(coalesce(sum(cases), 0) AS BIGINT) FROM state s WHERE s.code = g.code AND s.m = g.m AND s.t = t.t) AS k
  FROM months g JOIN t ON t > m
), f AS (
  SELECT a.code, b.j, CASE WHEN sum(a.k) > 0 THEN sum(b.k) / CAST(sum(a.k) AS DOUBLE) ELSE 1 END AS f
  FROM k a JOIN k b ON a.code = b.code AND a.m = b.m AND b.j = a.j + 1 GROUP BY 1, 2
)
SELECT k.code AS country_territory_code, CAST(k.m AS DATE) AS month_start, k.k AS reported_cases,
       k.k * (SELECT coalesce(product(f), 1) FROM f WHERE f.code = k.code AND f.j > k.j) AS nowcast_cases
FROM k WHERE k.t = TIMESTAMP '2022-04-01'
  AND EXISTS (SELECT 1 FROM state s WHERE s.code = k.code AND s.m = k.m AND s.t = k.t)
"""


def _month_number(day: str | F.Column) -> F.Column:
    return F.year(day) * 12 + F.month(day) - 1


def nowcast_monthly_cases(spark: SparkSession, tables_dir: str, at: dt.date = NOWCAST_AT) -> DataFrame:
    """Expected final cases of each territory's months, from how earlier months filled up.

    A month's total is taken at the start of each later month, from the records current by
    then. The totals of all months one step later, over those before it, are the growth of
    that step; a month's total is multiplied by the growth of all steps that it has yet to
    take. ``at`` is the start of a month; later loads are ignored.

    All these states come from one pass: a record counts from the first month start after its
    load until another record of its area and day takes its place.
    """
    if at.day != 1:
        raise ValueError("at must be the first day of a month")
    last = at.year * 12 + at.month - 1
    keyed = tables.case_reports(spark, tables_dir).where("area_code is not null and date_rep is not null")
    records = distinct_records(keyed, [*KEYS, "load_date", "cases", CODE])
    # Of the records that a month start finds new, only the latest ever counts.
    records = records.withColumn("since", _month_number(utc_date("load_date")) + 1).where(F.col("since") <= last)
    current = records.groupBy(*KEYS, "since").agg(F.max(F.struct("load_date", "record_id", "cases", CODE)).alias("r"))
    until = F.lead("since", 1, last + 1).over(Window.partitionBy(*KEYS).orderBy("since"))
    month = _month_number("date_rep").alias("month")
    # A month has a total from the start of the next one on.
    current = current.select(F.col(f"r.{CODE}").alias(CODE), zero_if_null("r.cases").alias("cases"), month, F.greatest("since", month + 1).alias("since"), until.alias("until"))
    current = current.where((F.col("until") > F.col("since")) & (F.col(CODE) != ""))

    turn = lambda at, sign: F.struct(F.col(at).alias("at"), (F.col("cases") * sign).alias("cases"), F.lit(sign).alias("records"))
    turns = current.select(CODE, "month", F.inline(F.array(turn("since", 1), turn("until", -1)))).where(F.col("at") <= last)
    turns = turns.groupBy(CODE, "month", "at").agg(F.sum("cases").alias("cases"), F.sum("records").alias("records"))

    # One row per code and month; its totals stand in a row, one for each later month start.
    upto = lambda end: F.aggregate(F.filter("turns", lambda x: x["at"] <= end), F.lit(0).cast("long"), lambda s, x: s + x["cases"])
    months = turns.groupBy(CODE, "month").agg(F.collect_list(F.struct("at", "cases")).alias("turns"), F.sum("records").alias("records"))
    months = months.withColumn("totals", F.transform(F.sequence(F.col("month") + 1, F.lit(last)), upto))

    steps = months.select(CODE, "totals", F.posexplode("totals").alias("step", "total")).where("step > 0")
    growth = steps.groupBy(CODE, "step").agg(F.sum("total").alias("to"), F.sum(F.element_at("totals", F.col("step"))).alias("from"))
    factor = F.when(F.col("from") > 0, F.col("to") / F.col("from")).otherwise(1.0)
    growth = growth.groupBy(CODE).agg(F.array_sort(F.collect_list(F.struct("step", factor.alias("factor")))).alias("growth"))

    left = F.filter(F.coalesce("growth", F.array().cast("array<struct<step:int,factor:double>>")), lambda g: g["step"] >= F.size("totals"))
    reported = F.element_at("totals", -1)
    start = F.make_date((F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    found = months.where("records > 0").join(growth, CODE, "left")
    return found.select(CODE, start.alias("month_start"), reported.alias("reported_cases"), F.aggregate(left, reported.cast("double"), lambda s, g: s * g["factor"]).alias("nowcast_cases"))
