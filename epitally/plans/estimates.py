"""Estimates: distinct counts, quantiles, heavy hitters, samples and a monthly forecast.

Sketches are Spark's built-in aggregates (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), merged across tasks, so each territory
costs a fixed-size sketch however many rows it has.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally import tables
from epitally.functions import month_start, zero_if_null

CODE = "country_territory_code"

# Relative standard deviation asked of the distinct-count sketch; the reported
# estimate must stay within 5% of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

APPROX_DISTINCT_EXACT_SQL = """
SELECT country_territory_code, count(DISTINCT area_code) AS areas_estimate, count(*) AS rows
FROM case_reports
WHERE area_code IS NOT NULL AND country_territory_code IS NOT NULL AND country_territory_code <> ''
GROUP BY 1
"""

TOP_AREAS_EXACT_SQL = """
SELECT area_code, count(*) AS rows_estimate FROM case_reports WHERE area_code IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""


def _valid_code() -> F.Column:
    return F.col(CODE).isNotNull() & (F.col(CODE) != F.lit(""))


def approx_distinct_areas_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct areas per code (HyperLogLog++), with the exact row count."""
    r = tables.case_reports(spark, tables_dir).where(F.col("area_code").isNotNull() & _valid_code())
    return r.groupBy(CODE).agg(
        F.approx_count_distinct("area_code", DISTINCT_RSD).cast("long").alias("areas_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_case_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-row daily cases per code."""
    r = tables.case_reports(spark, tables_dir).where(F.col("cases").isNotNull() & _valid_code())
    q = F.percentile_approx("cases", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = r.groupBy(CODE).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(
        CODE,
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_top_areas_by_rows(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` areas with most rows, to find hot keys.

    Counts per area are exact (a partial aggregation, so even a key holding a
    large share of all rows costs one row per task), and the top ``k`` is taken
    with a per-task top-k and a final merge of ``k`` rows per task.
    """
    r = tables.case_reports(spark, tables_dir).where(F.col("area_code").isNotNull())
    counts = r.groupBy("area_code").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counts.orderBy(F.desc("rows_estimate"), F.col("area_code")).limit(k)


def sample_reports_per_country(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = 0.01,
    seed: int = 42,
    fractions: Mapping[str, float] | None = None,
) -> DataFrame:
    """A stratified sample of raw rows, the same fraction from each code (NULL its own stratum).

    Every row is kept independently with its stratum's probability (``fraction``, or the
    value ``fractions`` gives for that code). The draw is a hash of the seed, the record's id
    and the row's place in its file, so the same seed and files give the same sample however
    the files are split over tasks, copies of a record are drawn apart, and nothing is
    shuffled.
    """
    for f in [fraction, *(fractions or {}).values()]:
        if not 0.0 <= f <= 1.0:
            raise ValueError("fractions must lie in [0, 1]")
    r = tables.case_reports(spark, tables_dir)
    p = F.lit(float(fraction))
    for code, f in (fractions or {}).items():
        p = F.when(F.col(CODE) == F.lit(code), F.lit(float(f))).otherwise(p)

    bits = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), "record_id", "_metadata.file_name", "_metadata.row_index"), 11)
    return r.where(bits * F.lit(2.0**-53) < p)


def forecast_monthly_cases(spark: SparkSession, tables_dir: str, history: int = 6) -> DataFrame:
    """Next calendar month's case total per code, from a linear trend over recent months.

    Monthly totals per code (report-date months) are fitted by least squares over
    the last ``history`` months that have rows; the forecast is the fitted value
    one month after the last, floored at 0. With a single month the forecast is
    that month's total.
    """
    r = tables.case_reports(spark, tables_dir).where(F.col("date_rep").isNotNull() & _valid_code())
    monthly = r.groupBy(CODE, month_start("date_rep").alias("month_start")).agg(
        F.sum(zero_if_null("cases")).alias("cases")
    )
    idx = F.year("month_start") * 12 + F.month("month_start")
    recent = Window.partitionBy(CODE).orderBy(F.desc("month_start"))
    tail = monthly.withColumn("__i", idx).withColumn("__rank", F.row_number().over(recent)).where(
        F.col("__rank") <= history
    )
    fit = tail.groupBy(CODE).agg(
        F.max("month_start").alias("last_month"),
        F.max_by("cases", "month_start").alias("last_cases"),
        F.count(F.lit(1)).alias("history_months"),
        F.regr_slope(F.col("cases").cast("double"), F.col("__i").cast("double")).alias("slope"),
        F.regr_intercept(F.col("cases").cast("double"), F.col("__i").cast("double")).alias("intercept"),
        F.max("__i").alias("__last_i"),
    )
    trend = F.col("intercept") + F.col("slope") * (F.col("__last_i") + F.lit(1)).cast("double")
    value = F.when(F.col("slope").isNull(), F.col("last_cases").cast("double")).otherwise(trend)
    return fit.select(
        CODE,
        "last_month",
        F.add_months("last_month", 1).alias("forecast_month"),
        "last_cases",
        "history_months",
        F.greatest(value, F.lit(0.0)).alias("forecast_cases"),
    )


def forecast_backtest(spark: SparkSession, tables_dir: str, history: int = 6) -> DataFrame:
    """Held-out accuracy of the monthly trend forecast, against carrying the last month forward.

    For every code and reported month that has at least two earlier reported
    months, the month is forecast from the ``history`` months before it (the same
    least-squares trend, floored at 0, as ``forecast_monthly_cases``) and compared
    with what was reported. One row per code: months evaluated, mean absolute
    error of the trend and of the naive last-month forecast, and the trend's mean
    absolute error relative to the mean reported total. All of it is window
    aggregates over monthly totals, one row per code and month.
    """
    r = tables.case_reports(spark, tables_dir).where(F.col("date_rep").isNotNull() & _valid_code())
    monthly = r.groupBy(CODE, month_start("date_rep").alias("month_start")).agg(
        F.sum(zero_if_null("cases")).alias("cases")
    )
    idx = (F.year("month_start") * 12 + F.month("month_start")).cast("double")
    m = monthly.withColumn("__i", idx).withColumn("__y", F.col("cases").cast("double"))
    before = Window.partitionBy(CODE).orderBy("month_start").rowsBetween(-history, -1)
    ordered = Window.partitionBy(CODE).orderBy("month_start")
    fitted = m.select(
        CODE,
        "month_start",
        "__y",
        "__i",
        F.regr_slope("__y", "__i").over(before).alias("__slope"),
        F.regr_intercept("__y", "__i").over(before).alias("__icpt"),
        F.count(F.lit(1)).over(before).alias("__n"),
        F.lag("__y").over(ordered).alias("__last"),
    ).where(F.col("__n") >= 2)
    trend = F.greatest(F.col("__icpt") + F.col("__slope") * F.col("__i"), F.lit(0.0))
    trend = F.when(F.col("__slope").isNull(), F.col("__last")).otherwise(trend)
    errors = fitted.select(
        CODE,
        "__y",
        F.abs(trend - F.col("__y")).alias("__err"),
        F.abs(F.col("__last") - F.col("__y")).alias("__naive"),
    )
    g = errors.groupBy(CODE).agg(
        F.count(F.lit(1)).alias("months_evaluated"),
        F.avg("__err").alias("trend_mae"),
        F.avg("__naive").alias("naive_mae"),
        F.avg("__y").alias("__mean"),
    )
    return g.select(
        CODE,
        "months_evaluated",
        "trend_mae",
        "naive_mae",
        F.when(F.col("__mean") != 0, F.col("trend_mae") / F.abs(F.col("__mean"))).alias("trend_relative_mae"),
    )
