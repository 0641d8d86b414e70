"""Side-by-side monthly comparison of territories (the GBR-NLD report and its variants).

Rows are cleaned as records (NULL year and counts become 0, empty month and code
become NULL, nothing trimmed or case-folded), totalled per (year, month, code), and
lined up per (year, month), NULL month matching NULL.

The comparison is planned as **one** aggregation: ``groupBy(year, month)`` with a
conditional sum per territory. That needs one scan and one shuffle, instead of the
aggregate, split and NULL-safe self-join of the textbook form (two scans, two
shuffles). The code filter is applied to the raw column, so it reaches the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally import tables
from epitally.functions import cleaned_record_columns
from epitally.operators.relational import cogroup_tagged, group_sum
from epitally.operators.selection import filter_equals
from epitally.sources.sinks import DEFAULT_BATCH_SIZE, check_disjoint, write_parquet
from epitally.sources.parquet import scan_parquet
from epitally.workspace import fresh_dir

# Territory codes of the standard comparison, and the column prefix of each.
DEFAULT_PAIR = {"GBR": "gb", "NLD": "nl"}
COMPARISON_COLUMNS = ["year", "month", "gb_cases", "gb_death", "nl_cases", "nl_death"]

# DuckDB text of the GBR-NLD monthly comparison over ``case_reports``.
GBR_NLD_COMPARISON_SQL = """
WITH totals AS (
  SELECT coalesce(year, 0) AS year, nullif(month, '') AS month, country_territory_code AS code,
         CAST(sum(coalesce(cases, 0)) AS BIGINT) AS sum_cases,
         CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS sum_deaths
  FROM case_reports
  WHERE country_territory_code IN ('GBR', 'NLD')
  GROUP BY 1, 2, 3
)
SELECT g.year, g.month, g.sum_cases AS gb_cases, g.sum_deaths AS gb_death,
       n.sum_cases AS nl_cases, n.sum_deaths AS nl_death
FROM totals g JOIN totals n ON g.year = n.year AND g.month IS NOT DISTINCT FROM n.month
WHERE g.code = 'GBR' AND n.code = 'NLD'
"""

GBR_NLD_OUTER_SQL = """
WITH totals AS (
  SELECT coalesce(year, 0) AS year, nullif(month, '') AS month, country_territory_code AS code,
         CAST(sum(coalesce(cases, 0)) AS BIGINT) AS c, CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS d
  FROM case_reports WHERE country_territory_code IN ('GBR', 'NLD') GROUP BY 1, 2, 3
), g AS (SELECT * FROM totals WHERE code = 'GBR'), n AS (SELECT * FROM totals WHERE code = 'NLD')
SELECT coalesce(g.year, n.year) AS year, CASE WHEN g.year IS NOT NULL THEN g.month ELSE n.month END AS month,
       g.c AS gb_cases, g.d AS gb_death, n.c AS nl_cases, n.d AS nl_death
FROM g FULL OUTER JOIN n ON g.year = n.year AND g.month IS NOT DISTINCT FROM n.month
"""

ONE_SIDED_MONTHS_SQL = """
SELECT coalesce(year, 0) AS year, nullif(month, '') AS month, min(country_territory_code) AS present_code
FROM case_reports WHERE country_territory_code IN ('GBR', 'NLD')
GROUP BY 1, 2 HAVING count(DISTINCT country_territory_code) = 1
"""

GBR_NLD_DAILY_SQL = """
SELECT date_rep,
  CAST(sum(CASE WHEN country_territory_code = 'GBR' THEN coalesce(cases, 0) END) AS BIGINT) AS gb_cases,
  CAST(sum(CASE WHEN country_territory_code = 'GBR' THEN coalesce(deaths, 0) END) AS BIGINT) AS gb_deaths,
  CAST(sum(CASE WHEN country_territory_code = 'NLD' THEN coalesce(cases, 0) END) AS BIGINT) AS nl_cases,
  CAST(sum(CASE WHEN country_territory_code = 'NLD' THEN coalesce(deaths, 0) END) AS BIGINT) AS nl_deaths
FROM case_reports
WHERE date_rep IS NOT NULL AND country_territory_code IN ('GBR', 'NLD')
GROUP BY date_rep
"""

COMPARE_COUNTRY_LIST_SQL = """
WITH totals AS (
  SELECT coalesce(year, 0) AS year, nullif(month, '') AS month, country_territory_code AS code,
         CAST(sum(coalesce(cases, 0)) AS BIGINT) AS c, CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS d
  FROM case_reports WHERE country_territory_code IN ('GBR', 'NLD') GROUP BY 1, 2, 3
)
SELECT g.year, g.month, [g.c, n.c] AS cases, [g.d, n.d] AS deaths
FROM totals g JOIN totals n ON g.year = n.year AND g.month IS NOT DISTINCT FROM n.month
WHERE g.code = 'GBR' AND n.code = 'NLD'
"""


def _clean_keyed(reports: DataFrame):
    c = cleaned_record_columns(reports)
    return c, F.col("country_territory_code")


def compare_codes(
    reports: DataFrame,
    prefixes: dict[str, str] | None = None,
    require_all: bool = True,
) -> DataFrame:
    """Monthly totals of a few codes side by side, one row per (year, month).

    ``prefixes`` maps each code to its column prefix (``{'GBR': 'gb', ...}``); the
    columns are ``<prefix>_cases`` and ``<prefix>_death``. With ``require_all`` only
    months that every code reports are kept; otherwise a code's columns are NULL
    for months it does not report (a real total of 0 stays 0).
    """
    prefixes = dict(prefixes or DEFAULT_PAIR)
    c, raw_code = _clean_keyed(reports)
    aggs = []
    for code, p in prefixes.items():
        hit = raw_code == F.lit(code)
        aggs.append(F.sum(F.when(hit, c["cases"])).alias(f"{p}_cases"))
        aggs.append(F.sum(F.when(hit, c["deaths"])).alias(f"{p}_death"))
    grouped = (
        reports.where(raw_code.isin(list(prefixes)))
        .groupBy(c["year"].alias("year"), c["month"].alias("month"))
        .agg(*aggs)
    )
    if require_all:
        for p in prefixes.values():
            grouped = grouped.where(F.col(f"{p}_cases").isNotNull())
    return grouped


def monthly_code_totals(reports: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Cleaned totals per (year, code, month); optionally only for exactly matching codes."""
    c, raw_code = _clean_keyed(reports)
    src = reports.where(raw_code.isin(list(codes))) if codes is not None else reports
    keys = [
        c["year"].alias("year"),
        c["country_territory_code"].alias("country_territory_code"),
        c["month"].alias("month"),
    ]
    return group_sum(src, keys, {"sum_cases": c["cases"], "sum_deaths": c["deaths"]})


def compare_table(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    mode: str = "overwrite",
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> int:
    """The comparison job: read a raw folder, write the GBR-NLD comparison, return its row count.

    The folder is read under the schema it was written with; a missing column is an error.
    """
    check_disjoint(spark, [input_path], output_path)
    reports = scan_parquet(spark, input_path)
    missing = {"year", "month", "country_territory_code", "cases", "deaths"} - set(reports.columns)
    if missing:
        raise ValueError(f"{input_path} lacks the columns {sorted(missing)}")
    return write_parquet(compare_codes(reports), output_path, mode=mode, batch_size=batch_size)


def compare_gbr_nld(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    mode: str = "overwrite",
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """GBR and NLD monthly totals side by side, for months both report.

    Writes the aggregated dataset (to ``output``, or a new folder under the
    session's shared root) and returns it as read back.
    """
    output = output or fresh_dir(spark, "aggregated")
    compare_table(spark, tables.table_path(tables_dir, "case_reports"), output, mode, batch_size)
    return spark.read.parquet(output)


def gbr_nld_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The GBR-NLD comparison as a lazy DataFrame, without writing it."""
    return compare_codes(tables.case_reports(spark, tables_dir))


def compare_gbr_nld_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GBR and NLD monthly totals for every month either reports, NULL for the missing side."""
    return compare_codes(tables.case_reports(spark, tables_dir), require_all=False)


def one_sided_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months reported by exactly one of GBR and NLD, which the comparison drops."""
    wide = compare_codes(tables.case_reports(spark, tables_dir), require_all=False)
    gb, nl = F.col("gb_cases").isNotNull(), F.col("nl_cases").isNotNull()
    return wide.where(gb != nl).select(
        "year", "month", F.when(gb, F.lit("GBR")).otherwise(F.lit("NLD")).alias("present_code")
    )


def cogroup_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GBR and NLD monthly totals co-grouped by (year, month): one array per code.

    Each array holds at most one totals struct, as the input is already one row
    per (year, month, code); a code without rows for a key gives an empty array.
    """
    totals = monthly_code_totals(tables.case_reports(spark, tables_dir), list(DEFAULT_PAIR))
    tag = F.col("country_territory_code")
    for code, name in DEFAULT_PAIR.items():
        tag = F.when(F.col("country_territory_code") == F.lit(code), F.lit(name)).otherwise(tag)
    return cogroup_tagged(totals.withColumn("__tag", tag), ["year", "month"], "__tag", DEFAULT_PAIR.values())


def compare_country_list(
    spark: SparkSession, tables_dir: str, codes: Sequence[str] = ("GBR", "NLD")
) -> DataFrame:
    """Monthly totals of any list of codes, as arrays in list order, for months all report."""
    codes = list(dict.fromkeys(codes))
    prefixes = {code: f"c{i}" for i, code in enumerate(codes)}
    wide = compare_codes(tables.case_reports(spark, tables_dir), prefixes, require_all=True)
    return wide.select(
        "year",
        "month",
        F.array(*[F.col(f"c{i}_cases") for i in range(len(codes))]).alias("cases"),
        F.array(*[F.col(f"c{i}_death") for i in range(len(codes))]).alias("deaths"),
    )


def gbr_nld_daily_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily GBR and NLD totals side by side for every report date either has."""
    r = tables.case_reports(spark, tables_dir)
    code = F.col("country_territory_code")
    cases = F.coalesce(F.col("cases"), F.lit(0).cast("long"))
    deaths = F.coalesce(F.col("deaths"), F.lit(0).cast("long"))
    return (
        r.where(F.col("date_rep").isNotNull() & code.isin("GBR", "NLD"))
        .groupBy("date_rep")
        .agg(
            F.sum(F.when(code == "GBR", cases)).alias("gb_cases"),
            F.sum(F.when(code == "GBR", deaths)).alias("gb_deaths"),
            F.sum(F.when(code == "NLD", cases)).alias("nl_cases"),
            F.sum(F.when(code == "NLD", deaths)).alias("nl_deaths"),
        )
    )


def europe_comparison(reports: DataFrame) -> DataFrame:
    """Europe filter followed by the GBR-NLD comparison, over any raw-shaped table."""
    return compare_codes(filter_equals(reports, "continent_exp", "Europe"))

# DuckDB text of the Europe filter followed by the GBR-NLD comparison.
EUROPE_COMPARISON_SQL = GBR_NLD_COMPARISON_SQL.replace(
    "WHERE country_territory_code IN ('GBR', 'NLD')",
    "WHERE continent_exp = 'Europe' AND country_territory_code IN ('GBR', 'NLD')",
)
