"""Data-quality reports and the validation split of raw report rows.

Repeated rows, re-reports, unknown codes and missing values are expected in the
published files; these reports measure them without changing the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitally import tables
from epitally.functions.cleaning import trimmed_upper
from epitally.operators.relational import content_hash, lookup_join, mark_possible
from epitally.operators.selection import preview_rows
from epitally.sources.sinks import DEFAULT_BATCH_SIZE, check_disjoint, write_parquet
from epitally.sources.parquet import scan_parquet
from epitally.workspace import fresh_dir

CODE = "country_territory_code"

# Reason names of the record rules, in the order they are checked.
RULES = ["no_date", "no_year", "no_month", "unknown_code", "wrong_continent", "no_area"]

EXACT_DUPLICATE_ROWS_SQL = (
    "SELECT record_id, count(*) AS copies FROM case_reports GROUP BY "
    + ", ".join(tables.RAW_COLUMNS)
    + " HAVING count(*) > 1"
)

DEDUPE_EXACT_SQL = "SELECT DISTINCT * FROM case_reports"

UNKNOWN_TERRITORY_CODES_SQL = """
WITH c AS (SELECT country_territory_code, count(*) AS rows FROM case_reports GROUP BY 1)
SELECT c.country_territory_code, c.rows, t.country_territory_code AS normalized_match
FROM c LEFT JOIN territories t
  ON t.country_territory_code = upper(regexp_replace(c.country_territory_code, '^\\s+|\\s+$', '', 'g'))
WHERE c.country_territory_code IS NULL
   OR c.country_territory_code NOT IN (SELECT country_territory_code FROM territories)
"""

VALIDATE_REPORTS_SQL = """
WITH j AS (
  SELECT r.record_id, r.source_file_id, r.date_rep, r.year, r.month, r.area_code, r.continent_exp,
         r.country_territory_code AS code, t.country_territory_code AS known, t.continent_exp AS reg_continent
  FROM case_reports r LEFT JOIN territories t ON r.country_territory_code = t.country_territory_code
), f AS (
  SELECT record_id, source_file_id, list_sort(list_filter([
    CASE WHEN date_rep IS NULL THEN 'no_date' END,
    CASE WHEN year IS NULL THEN 'no_year' END,
    CASE WHEN month IS NULL OR month = '' THEN 'no_month' END,
    CASE WHEN known IS NULL THEN 'unknown_code' END,
    CASE WHEN known IS NOT NULL AND (continent_exp IS NULL OR continent_exp <> reg_continent)
         THEN 'wrong_continent' END,
    CASE WHEN area_code IS NULL THEN 'no_area' END], lambda x: x IS NOT NULL)) AS reasons
  FROM j
)
SELECT * FROM f WHERE len(reasons) > 0
"""

AREA_REPORTING_COVERAGE_SQL = """
SELECT area_code, min(date_rep) AS first_date, max(date_rep) AS last_date,
       count(DISTINCT date_rep) AS reported_days,
       CAST(max(date_rep) - min(date_rep) + 1 - count(DISTINCT date_rep) AS BIGINT) AS missing_days,
       count(*) - count(DISTINCT date_rep) AS duplicate_rows
FROM case_reports WHERE area_code IS NOT NULL AND date_rep IS NOT NULL
GROUP BY 1
"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    "SELECT '{0}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {0} IS NULL) AS null_rows, "
    "{1} AS blank_rows, {2} AS nan_rows FROM case_reports".format(
        name,
        f"count(*) FILTER (WHERE {name} = '')" if dtype.typeName() == "string" else "NULL::BIGINT",
        f"count(*) FILTER (WHERE isnan({name}))" if dtype.typeName() == "double" else "NULL::BIGINT",
    )
    for name, dtype in tables.RAW_FIELDS
)

PREVIEW_RAW_SQL = "SELECT * FROM case_reports ORDER BY record_id LIMIT 5"

FILTER_EUROPE_SQL = "SELECT * FROM case_reports WHERE continent_exp = 'Europe'"

SPLIT_BY_CONTINENT_SQL = """
SELECT continent_exp AS branch, * FROM case_reports
WHERE continent_exp IN ('Europe', 'Asia', 'Africa', 'America', 'Oceania', 'Other')
"""


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.case_reports(spark, tables_dir)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: rows, NULLs, exact '' (text columns) and NaN (double columns).

    One pass over the data: all counts are aggregated in a single row, which is
    then turned into one row per column.
    """
    r = _reports(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("__total")]
    specs = []
    for f in r.schema.fields:
        i = len(specs)
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n{i}"))
        blank = nan = None
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(F.col(f.name) == F.lit(""), 1)).alias(f"b{i}"))
            blank = f"b{i}"
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count(F.when(F.isnan(F.col(f.name)), 1)).alias(f"x{i}"))
            nan = f"x{i}"
        specs.append((f.name, f"n{i}", blank, nan))
    one = r.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("__total").alias("total_rows"),
            F.col(n).alias("null_rows"),
            (F.col(b) if b else F.lit(None).cast("long")).alias("blank_rows"),
            (F.col(x) if x else F.lit(None).cast("long")).alias("nan_rows"),
        )
        for name, n, b, x in specs
    ]
    return one.select(F.inline(F.array(*structs)))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records occurring more than once as identical rows (all columns, NULL = NULL, NaN = NaN)."""
    r = _reports(spark, tables_dir)
    # Within one record_id a hash tells the contents apart, and needs far less memory than the rows.
    return (
        r.groupBy("record_id", content_hash(r.columns).alias("content"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("record_id", "copies")
    )


def dedupe_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows with identical repeats collapsed to one; re-reports all stay."""
    return drop_repeats(_reports(spark, tables_dir))


def drop_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` with identical ones collapsed to one.

    Rows whose hash comes once have no copy and stay where they are; only the others are
    brought together and compared in full.
    """
    content = content_hash(rows.columns)
    repeated = rows.groupBy(content.alias("content")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("content")
    marked = mark_possible(rows, content, repeated, "__repeated")
    single, several = (marked.where(c).drop("__repeated") for c in ("NOT __repeated", "__repeated"))
    return single.unionByName(several.dropDuplicates())


def unknown_territory_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code values not exactly in the registry, with row counts and the normalized registry match."""
    counts = _reports(spark, tables_dir).groupBy(CODE).agg(F.count(F.lit(1)).alias("rows"))
    registry = tables.territories(spark, tables_dir).select(CODE)
    unknown = lookup_join(counts, registry, CODE, "left_anti")
    keyed = unknown.withColumn("__norm", trimmed_upper(CODE))
    reg = registry.select(F.col(CODE).alias("normalized_match"))
    return lookup_join(keyed, reg, keyed["__norm"] == reg["normalized_match"], "left").select(
        CODE, "rows", "normalized_match"
    )


def flag_rule_breaks(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """``reports`` with a ``reasons`` array: the broken rule names in ascending order.

    ``registry`` holds ``country_territory_code`` and ``continent_exp``; it is
    broadcast after a size check. An empty array means the row is valid.
    """
    reg = registry.select(
        F.col(CODE).alias("__known"), F.col("continent_exp").alias("__reg_continent")
    )
    j = lookup_join(reports, reg, reports[CODE] == reg["__known"], "left")
    known = F.col("__known").isNotNull()
    broken = {
        "no_date": F.col("date_rep").isNull(),
        "no_year": F.col("year").isNull(),
        "no_month": F.col("month").isNull() | (F.col("month") == ""),
        "unknown_code": ~known,
        "wrong_continent": known
        & (F.col("continent_exp").isNull() | (F.col("continent_exp") != F.col("__reg_continent"))),
        "no_area": F.col("area_code").isNull(),
    }
    checks = [F.when(broken[rule], F.lit(rule)) for rule in RULES]
    reasons = F.array_sort(F.array_compact(F.array(*checks)))
    return j.select(*[reports[c] for c in reports.columns], reasons.alias("reasons"))


def validate_table(
    spark: SparkSession,
    input_path: str,
    registry: DataFrame,
    valid_path: str,
    quarantine_path: str,
    mode: str = "overwrite",
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> tuple[int, int]:
    """Write valid rows (all columns) and quarantined rows (plus ``reasons``) as two datasets.

    Every input row lands in exactly one of them. Returns both row counts.
    """
    for out in (valid_path, quarantine_path):
        check_disjoint(spark, [input_path], out)
    check_disjoint(spark, [valid_path], quarantine_path)
    reports = scan_parquet(spark, input_path)
    flagged = flag_rule_breaks(reports, registry)
    is_valid = F.size("reasons") == 0
    n_valid = write_parquet(flagged.where(is_valid).drop("reasons"), valid_path, mode, batch_size)
    n_bad = write_parquet(flagged.where(~is_valid), quarantine_path, mode, batch_size)
    return n_valid, n_bad


def validate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split raw rows into a valid and a quarantine dataset; return the quarantine's reasons."""
    root = fresh_dir(spark, "validated")
    registry = tables.territories(spark, tables_dir)
    validate_table(
        spark, tables.table_path(tables_dir, "case_reports"), registry, f"{root}/valid", f"{root}/quarantine"
    )
    return spark.read.parquet(f"{root}/quarantine").select("record_id", "source_file_id", "reasons")


def area_reporting_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: first and last report date, distinct days, missing days and surplus rows."""
    r = _reports(spark, tables_dir).where(F.col("area_code").isNotNull() & F.col("date_rep").isNotNull())
    per_day = r.groupBy("area_code", "date_rep").agg(F.count(F.lit(1)).alias("n"))
    out = per_day.groupBy("area_code").agg(
        F.min("date_rep").alias("first_date"),
        F.max("date_rep").alias("last_date"),
        F.count(F.lit(1)).alias("reported_days"),
        F.sum("n").alias("rows"),
    )
    span = F.datediff("last_date", "first_date").cast("long") + F.lit(1)
    return out.select(
        "area_code",
        "first_date",
        "last_date",
        "reported_days",
        (span - F.col("reported_days")).alias("missing_days"),
        (F.col("rows") - F.col("reported_days")).alias("duplicate_rows"),
    )


def preview_raw(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows by record_id; a top-n, so each task keeps only n rows."""
    return preview_rows(_reports(spark, tables_dir), n, ["record_id"])


REGISTRY_DRIFT_SQL = """
SELECT t.country_territory_code, count(*) AS rows,
       count(*) FILTER (WHERE r.countries_and_territories IS DISTINCT FROM t.countries_and_territories) AS name_mismatch_rows,
       count(*) FILTER (WHERE r.geo_id IS DISTINCT FROM t.geo_id) AS geo_id_mismatch_rows,
       count(*) FILTER (WHERE r.continent_exp IS DISTINCT FROM t.continent_exp) AS continent_mismatch_rows,
       count(*) FILTER (WHERE r.pop_data_2019 IS DISTINCT FROM t.pop_data_2019) AS population_mismatch_rows
FROM case_reports r JOIN territories t ON r.country_territory_code = t.country_territory_code
GROUP BY 1
"""

REPORTING_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT area_code, date_rep FROM case_reports WHERE area_code IS NOT NULL AND date_rep IS NOT NULL
), p AS (
  SELECT area_code, date_rep, lag(date_rep) OVER (PARTITION BY area_code ORDER BY date_rep) AS prev FROM d
)
SELECT area_code, CAST(prev + 1 AS DATE) AS gap_start, CAST(date_rep - 1 AS DATE) AS gap_end,
       CAST(date_rep - prev - 1 AS BIGINT) AS gap_days
FROM p WHERE prev IS NOT NULL AND date_rep - prev > 1
"""


def territory_registry_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered code: rows whose name, two-letter id, continent or population differ from the registry.

    Values are compared exactly, NULL matching only NULL. Rows whose code is not
    registered are left to ``unknown_territory_codes``.
    """
    reg = tables.territories(spark, tables_dir).select(
        CODE,
        F.col("countries_and_territories").alias("__name"),
        F.col("geo_id").alias("__geo"),
        F.col("continent_exp").alias("__continent"),
        F.col("pop_data_2019").alias("__pop"),
    )
    j = lookup_join(_reports(spark, tables_dir), reg, CODE, "inner")

    def differs(col: str, ref: str):
        return F.count(F.when(~F.col(col).eqNullSafe(F.col(ref)), 1))

    return j.groupBy(CODE).agg(
        F.count(F.lit(1)).alias("rows"),
        differs("countries_and_territories", "__name").alias("name_mismatch_rows"),
        differs("geo_id", "__geo").alias("geo_id_mismatch_rows"),
        differs("continent_exp", "__continent").alias("continent_mismatch_rows"),
        differs("pop_data_2019", "__pop").alias("population_mismatch_rows"),
    )


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of calendar days without any report inside each area's reporting span.

    One row per gap: the first and last missing day and its length. Rows are first
    reduced to distinct (area, day) pairs, so each window partition holds at most
    one row per calendar day of one area.
    """
    days = (
        _reports(spark, tables_dir)
        .where(F.col("area_code").isNotNull() & F.col("date_rep").isNotNull())
        .select("area_code", "date_rep")
        .distinct()
    )
    prev = F.lag("date_rep").over(Window.partitionBy("area_code").orderBy("date_rep"))
    p = days.select("area_code", "date_rep", prev.alias("prev"))
    gap = F.datediff("date_rep", "prev") - 1
    return p.where(F.col("prev").isNotNull() & (gap > 0)).select(
        "area_code",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("date_rep", 1).alias("gap_end"),
        gap.cast("long").alias("gap_days"),
    )
