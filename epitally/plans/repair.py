"""Repairing raw rows from what they still say themselves and from the registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally import tables
from epitally.operators.relational import lookup_join

CODE = "country_territory_code"
TERRITORY = [CODE, "geo_id", "countries_and_territories", "continent_exp", "pop_data_2019"]

REPAIR_REPORTS_SQL = """
WITH d AS (
  SELECT *, coalesce(date_rep, CASE WHEN year BETWEEN 1 AND 9999 AND regexp_full_match(month, '[0-9]{1,2}') AND day BETWEEN 1 AND 31
         THEN TRY_CAST(printf('%04d-%02d-%02d', year, TRY_CAST(month AS BIGINT), day) AS DATE) END) AS new_date
  FROM case_reports
), one_geo AS (SELECT geo_id FROM territories GROUP BY 1 HAVING count(*) = 1
), found AS (
  SELECT d.*, coalesce(a, b, c) AS entry
  FROM d LEFT JOIN (SELECT country_territory_code AS code, territories AS a FROM territories) x ON x.code = d.country_territory_code
  LEFT JOIN (SELECT country_territory_code AS code, territories AS b FROM territories) y ON y.code = upper(trim(d.country_territory_code))
  LEFT JOIN (SELECT geo_id AS geo, territories AS c FROM territories SEMI JOIN one_geo USING (geo_id)) z ON z.geo = d.geo_id
), n AS (
  SELECT record_id, new_date AS date_rep, coalesce(day(new_date), day) AS day, coalesce(CAST(month(new_date) AS VARCHAR), month) AS month,
         coalesce(year(new_date), year) AS year, cases, deaths,
         CASE WHEN entry IS NULL THEN countries_and_territories ELSE entry.countries_and_territories END AS countries_and_territories,
         CASE WHEN entry IS NULL THEN geo_id ELSE entry.geo_id END AS geo_id,
         CASE WHEN entry IS NULL THEN country_territory_code ELSE entry.country_territory_code END AS country_territory_code,
         coalesce(entry.pop_data_2019, pop_data_2019) AS pop_data_2019,
         CASE WHEN entry IS NULL THEN continent_exp ELSE entry.continent_exp END AS continent_exp,
         area_code, area_name, notification_rate, load_date, source_file_id,
         {'continent_exp': continent_exp, 'country_territory_code': country_territory_code, 'geo_id': geo_id, 'year': year, 'month': month,
          'countries_and_territories': countries_and_territories, 'date_rep': date_rep, 'day': day, 'pop_data_2019': pop_data_2019} AS o
  FROM found
)
SELECT * EXCLUDE (o), list_filter([
  CASE WHEN continent_exp IS DISTINCT FROM o.continent_exp THEN 'continent_exp' END,
  CASE WHEN countries_and_territories IS DISTINCT FROM o.countries_and_territories THEN 'countries_and_territories' END,
  CASE WHEN country_territory_code IS DISTINCT FROM o.country_territory_code THEN 'country_territory_code' END,
  CASE WHEN date_rep IS DISTINCT FROM o.date_rep THEN 'date_rep' END,
  CASE WHEN day IS DISTINCT FROM o.day THEN 'day' END,
  CASE WHEN geo_id IS DISTINCT FROM o.geo_id THEN 'geo_id' END,
  CASE WHEN month IS DISTINCT FROM o.month THEN 'month' END,
  CASE WHEN pop_data_2019 IS DISTINCT FROM o.pop_data_2019 THEN 'pop_data_2019' END,
  CASE WHEN year IS DISTINCT FROM o.year THEN 'year' END], lambda x: x IS NOT NULL) AS repaired
FROM n
"""


def _date_from_parts() -> Column:
    """The date that year, month (one or two digits) and day name, else NULL."""
    month = F.when(F.col("month").rlike(r"^[0-9]{1,2}\z"), F.col("month").try_cast("int"))
    first = F.when(F.col("year").between(1, 9999) & month.between(1, 12), F.make_date(F.col("year").cast("int"), month, F.lit(1)))
    return F.when(F.col("day").between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, (F.col("day") - 1).cast("int")))


def _found_by(rows: DataFrame, registry: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Adds the registry's row whose ``key`` equals ``value`` as the column ``name``."""
    entry = registry.select(F.col(key).alias(f"__{name}"), F.struct(*TERRITORY).alias(name))
    return lookup_join(rows, entry, value == F.col(f"__{name}"), "left").drop(f"__{name}")


def repaired_reports(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Every raw row with its date and territory fields repaired, and ``repaired``, the names of changed columns.

    A missing date comes from year, month and day; where there is a date, these are taken from
    it. The territory is the registered one with the row's code; else with its code without
    surrounding spaces and in capitals; else the only one with its two-letter id. What cannot
    be repaired stays as it is, and repairing repaired rows changes nothing.
    """
    rows = reports.select(F.struct(*tables.RAW_COLUMNS).alias("old"), *tables.RAW_COLUMNS)
    rows = _found_by(rows, registry, CODE, F.col("old")[CODE], "by_code")
    rows = _found_by(rows, registry, CODE, F.upper(F.trim(F.col("old")[CODE])), "by_spelling")
    single = registry.groupBy("geo_id").agg(*(F.first(c).alias(c) for c in TERRITORY if c != "geo_id"), F.count(F.lit(1)).alias("n")).where("n = 1")
    rows = _found_by(rows, single, "geo_id", F.col("old")["geo_id"], "by_geo_id")

    rows = rows.withColumn("date_rep", F.coalesce("date_rep", _date_from_parts()))
    rows = rows.withColumn("found", F.coalesce("by_code", "by_spelling", "by_geo_id"))
    new = {
        "day": F.coalesce(F.dayofmonth("date_rep").cast("long"), "day"),
        "month": F.coalesce(F.month("date_rep").cast("string"), "month"),
        "year": F.coalesce(F.year("date_rep").cast("long"), "year"),
        "pop_data_2019": F.coalesce("found.pop_data_2019", "pop_data_2019"),
    }
    new |= {c: F.when(F.col("found").isNull(), F.col(c)).otherwise(F.col("found")[c]) for c in TERRITORY if c not in new}
    rows = rows.withColumns(new)
    changed = [F.when(~F.col(c).eqNullSafe(F.col("old")[c]), F.lit(c)) for c in sorted([*new, "date_rep"])]
    return rows.select(*tables.RAW_COLUMNS, F.array_compact(F.array(*changed)).alias("repaired"))


def repair_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows, repaired so that fewer of them fall out of later jobs."""
    return repaired_reports(tables.case_reports(spark, tables_dir), tables.territories(spark, tables_dir))
