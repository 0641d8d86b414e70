"""Records, re-reports and corrections: which report of an area-day is current.

An area-day (``area_code``, ``date_rep``) may be reported several times under
different record ids, and the corrections feed may later update or delete it.
The current state of a key is the latest of its events:

* each distinct record, at its ``load_date``;
* each correction, at its ``revised_at``.

At equal times a correction beats a record, then the larger revision id, then
the larger record id. All of this is one aggregation per key: the maximum of an
ordering struct, which Spark aggregates partially in each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally import tables
from epitally.functions import month_start
from epitally.operators.relational import join_null_safe
from epitally.sources.sinks import write_parquet
from epitally.workspace import fresh_dir, shared_root

KEYS = ["area_code", "date_rep"]

LATEST_REPORT_SQL = """
WITH rec AS (SELECT DISTINCT * FROM case_reports), w AS (
  SELECT *, row_number() OVER (PARTITION BY area_code, date_rep ORDER BY load_date DESC, record_id DESC) AS rn,
         count(*) OVER (PARTITION BY area_code, date_rep) AS n
  FROM rec
)
SELECT area_code, date_rep, record_id, day, month, year, cases, deaths, countries_and_territories, geo_id,
       country_territory_code, pop_data_2019, continent_exp, area_name, notification_rate, load_date,
       source_file_id, n - 1 AS replaced
FROM w WHERE rn = 1
"""

CONFLICTING_REREPORTS_SQL = """
WITH rec AS (SELECT DISTINCT record_id, area_code, date_rep, cases, deaths, load_date FROM case_reports)
SELECT a.area_code, a.date_rep, a.record_id AS record_id_a, b.record_id AS record_id_b,
       a.cases AS cases_a, b.cases AS cases_b, a.deaths AS deaths_a, b.deaths AS deaths_b,
       a.load_date AS load_date_a, b.load_date AS load_date_b
FROM rec a JOIN rec b ON a.area_code IS NOT DISTINCT FROM b.area_code
  AND a.date_rep IS NOT DISTINCT FROM b.date_rep AND a.record_id < b.record_id
"""

_EVENTS_SQL = """
WITH rec AS (
  SELECT DISTINCT record_id, area_code, date_rep, cases, deaths, load_date, country_territory_code
  FROM case_reports WHERE area_code IS NOT NULL AND date_rep IS NOT NULL
), ev AS (
  SELECT area_code, date_rep, load_date AS ts, 0 AS prio, NULL::BIGINT AS revision_id, record_id,
         'record' AS action, cases, deaths FROM rec
  UNION ALL
  SELECT area_code, date_rep, revised_at, 1, revision_id, NULL::BIGINT, action, cases, deaths FROM case_revisions
), win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, date_rep
                                 ORDER BY ts DESC, prio DESC, revision_id DESC NULLS LAST,
                                          record_id DESC NULLS LAST) AS rn FROM ev) WHERE rn = 1
), latest AS (
  SELECT * FROM (
    SELECT area_code, date_rep, record_id, country_territory_code,
           row_number() OVER (PARTITION BY area_code, date_rep ORDER BY load_date DESC, record_id DESC) AS rn
    FROM rec) WHERE rn = 1
)
"""

APPLY_REVISIONS_SQL = (
    _EVENTS_SQL
    + """
SELECT w.area_code, w.date_rep,
       CASE WHEN w.prio = 0 THEN w.record_id ELSE l.record_id END AS record_id,
       w.cases, w.deaths, w.revision_id
FROM win w LEFT JOIN latest l ON w.area_code = l.area_code AND w.date_rep = l.date_rep
WHERE w.action <> 'delete'
"""
)

CORRECTED_MONTHLY_TOTALS_SQL = (
    _EVENTS_SQL
    + """
SELECT l.country_territory_code, CAST(date_trunc('month', w.date_rep) AS DATE) AS month_start,
       CAST(sum(coalesce(w.cases, 0)) AS BIGINT) AS cases, CAST(sum(coalesce(w.deaths, 0)) AS BIGINT) AS deaths,
       count(*) AS keys
FROM win w JOIN latest l ON w.area_code = l.area_code AND w.date_rep = l.date_rep
WHERE w.action <> 'delete' AND l.country_territory_code IS NOT NULL AND l.country_territory_code <> ''
GROUP BY 1, 2
"""
)

# Default load cut-offs of the change feed between two states.
DEFAULT_T1 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_T2 = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)

SNAPSHOT_CHANGES_SQL = """
WITH rec AS (
  SELECT DISTINCT record_id, area_code, date_rep, cases, deaths, load_date FROM case_reports
  WHERE area_code IS NOT NULL AND date_rep IS NOT NULL
), s1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY area_code, date_rep
                 ORDER BY load_date DESC, record_id DESC) AS rn
                 FROM rec WHERE load_date <= TIMESTAMPTZ '2021-01-01 00:00:00+00') WHERE rn = 1
), s2 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY area_code, date_rep
                 ORDER BY load_date DESC, record_id DESC) AS rn
                 FROM rec WHERE load_date <= TIMESTAMPTZ '2022-01-01 00:00:00+00') WHERE rn = 1
)
SELECT s2.area_code, s2.date_rep, CASE WHEN s1.record_id IS NULL THEN 'new' ELSE 'changed' END AS change,
       s1.record_id AS old_record_id, s1.cases AS old_cases, s1.deaths AS old_deaths,
       s2.record_id AS new_record_id, s2.cases AS new_cases, s2.deaths AS new_deaths
FROM s2 LEFT JOIN s1 ON s1.area_code = s2.area_code AND s1.date_rep = s2.date_rep
WHERE s1.record_id IS NULL OR s1.record_id <> s2.record_id
"""


def distinct_records(reports: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record (rows sharing a record id are identical copies).

    A plain ``distinct``: a hash aggregation that collapses copies in each task
    before the shuffle, so a heavily repeated record costs one row per task. With
    ``columns`` only those (plus ``record_id``) are kept, and projected *before*
    the distinct, so the shuffle carries narrow rows rather than whole reports.
    """
    if columns is not None:
        keep = ["record_id"] + [c for c in columns if c != "record_id"]
        reports = reports.select(*keep)
    return reports.distinct()


def latest_report_per_area_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-loaded record per area-day (ties: larger record id), with the number replaced."""
    rec = distinct_records(tables.case_reports(spark, tables_dir))
    rest = [c for c in tables.RAW_COLUMNS if c not in KEYS]
    # An aggregation rather than a window: its partial step in every task keeps a
    # hot key (for example all records with NULL area and date) from landing whole
    # in one task.
    g = rec.groupBy(*KEYS).agg(
        F.max_by(F.struct(*rest), F.struct("load_date", "record_id")).alias("w"),
        F.count(F.lit(1)).alias("n"),
    )
    return g.select(*KEYS, *[F.col(f"w.{c}").alias(c) for c in rest], (F.col("n") - 1).alias("replaced"))


def conflicting_rereports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct records reporting the same area-day (NULL matching NULL).

    The output is by definition every pair within a key, so it is a NULL-safe
    equi-join on the key; re-reported keys hold few records each.
    """
    rec = distinct_records(tables.case_reports(spark, tables_dir), [*KEYS, "cases", "deaths", "load_date"])
    pairs = join_null_safe(
        rec, rec, KEYS, left_prefix="a_", right_prefix="b_", condition=F.col("a_record_id") < F.col("b_record_id")
    )
    return pairs.select(
        *KEYS,
        F.col("a_record_id").alias("record_id_a"),
        F.col("b_record_id").alias("record_id_b"),
        F.col("a_cases").alias("cases_a"),
        F.col("b_cases").alias("cases_b"),
        F.col("a_deaths").alias("deaths_a"),
        F.col("b_deaths").alias("deaths_b"),
        F.col("a_load_date").alias("load_date_a"),
        F.col("b_load_date").alias("load_date_b"),
    )


def _record_events(reports: DataFrame) -> DataFrame:
    keyed = reports.where(F.col("area_code").isNotNull() & F.col("date_rep").isNotNull())
    rec = distinct_records(keyed, [*KEYS, "load_date", "cases", "deaths", "country_territory_code"])
    return rec.select(
        *KEYS,
        F.col("load_date").alias("ts"),
        F.lit(0).alias("prio"),
        F.lit(None).cast("long").alias("revision_id"),
        F.col("record_id"),
        F.lit("record").alias("action"),
        "cases",
        "deaths",
        F.col("country_territory_code").alias("code"),
    )


def _revision_events(revisions: DataFrame) -> DataFrame:
    return revisions.select(
        *KEYS,
        F.col("revised_at").alias("ts"),
        F.lit(1).alias("prio"),
        F.col("revision_id").cast("long"),
        F.lit(None).cast("long").alias("record_id"),
        F.col("action"),
        F.col("cases").cast("long"),
        F.col("deaths").cast("long"),
        F.lit(None).cast("string").alias("code"),
    )


def resolve_events(events: DataFrame) -> DataFrame:
    """Per key: the winning event and the latest record (for its id and territory code).

    ``events`` has the key columns and ``ts, prio, revision_id, record_id, action,
    cases, deaths, code``; records have ``prio`` 0, corrections 1. Output columns:
    key, ``win`` (struct of the winning event) and ``latest`` (struct of the latest
    record, NULL when the key has none).
    """
    order = F.struct("ts", "prio", "revision_id", "record_id", "action", "cases", "deaths")
    latest = F.when(F.col("prio") == 0, F.struct("ts", "record_id", "code"))
    return events.groupBy(*KEYS).agg(F.max(order).alias("win"), F.max(latest).alias("latest"))


def current_state(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Current value per area-day after corrections; deleted keys are absent.

    Columns: key, ``record_id`` (the winning record, or the key's latest record
    under a winning update), ``cases``, ``deaths``, ``revision_id`` (NULL when a
    record wins), ``code`` of the latest record.
    """
    resolved = resolve_events(_record_events(reports).unionByName(_revision_events(revisions)))
    return resolved.where(F.col("win.action") != "delete").select(
        *KEYS,
        F.when(F.col("win.prio") == 0, F.col("win.record_id"))
        .otherwise(F.col("latest.record_id"))
        .alias("record_id"),
        F.col("win.cases").alias("cases"),
        F.col("win.deaths").alias("deaths"),
        F.col("win.revision_id").alias("revision_id"),
        F.col("latest.code").alias("code"),
    )


# Curated table: the current state plus what a later merge needs to stay idempotent.
_CURATED_PARTITION = "rep_month"


def _curated_rows(resolved: DataFrame) -> DataFrame:
    """One stored row per key. Deleted keys are stored too, for later events to be judged against."""
    return resolved.select(
        *KEYS,
        F.when(F.col("win.prio") == 0, F.col("win.record_id"))
        .otherwise(F.col("latest.record_id"))
        .alias("record_id"),
        F.col("win.cases").alias("cases"),
        F.col("win.deaths").alias("deaths"),
        F.col("win.revision_id").alias("revision_id"),
        F.col("win.ts").alias("event_ts"),
        F.col("win.prio").alias("event_prio"),
        F.col("win.record_id").alias("event_record_id"),
        F.col("win.action").alias("event_action"),
        F.col("latest.ts").alias("latest_ts"),
        F.col("latest.record_id").alias("latest_record_id"),
        F.col("latest.code").alias("latest_code"),
        F.date_format("date_rep", "yyyy-MM").alias(_CURATED_PARTITION),
    )


def build_curated(reports: DataFrame, path: str) -> int:
    """Write the current reports (latest record per area-day) as the curated table.

    With records only, the winning event and the latest record are the same row,
    so one aggregation finds both.
    """
    events = _record_events(reports)
    best = events.groupBy(*KEYS).agg(
        F.max(F.struct("ts", "record_id", "cases", "deaths", "code")).alias("b")
    )
    resolved = best.select(
        *KEYS,
        F.struct(
            F.col("b.ts").alias("ts"),
            F.lit(0).alias("prio"),
            F.lit(None).cast("long").alias("revision_id"),
            F.col("b.record_id").alias("record_id"),
            F.lit("record").alias("action"),
            F.col("b.cases").alias("cases"),
            F.col("b.deaths").alias("deaths"),
        ).alias("win"),
        F.struct(F.col("b.ts").alias("ts"), F.col("b.record_id").alias("record_id"), F.col("b.code").alias("code")).alias(
            "latest"
        ),
    )
    return write_parquet(_curated_rows(resolved), path, partition_by=[_CURATED_PARTITION], rebalance=True)


def _curated_events(curated: DataFrame) -> DataFrame:
    """A curated row as its winning event plus, separately, its latest record."""
    win = curated.select(
        *KEYS,
        F.col("event_ts").alias("ts"),
        F.col("event_prio").alias("prio"),
        "revision_id",
        F.col("event_record_id").alias("record_id"),
        F.col("event_action").alias("action"),
        "cases",
        "deaths",
        F.lit(None).cast("string").alias("code"),
        F.lit(True).alias("__win_only"),
    )
    latest = curated.where(F.col("latest_record_id").isNotNull()).select(
        *KEYS,
        F.col("latest_ts").alias("ts"),
        F.lit(0).alias("prio"),
        F.lit(None).cast("long").alias("revision_id"),
        F.col("latest_record_id").alias("record_id"),
        F.lit("record").alias("action"),
        F.lit(None).cast("long").alias("cases"),
        F.lit(None).cast("long").alias("deaths"),
        F.col("latest_code").alias("code"),
        F.lit(False).alias("__win_only"),
    )
    return win, latest


def merge_revisions(spark: SparkSession, curated_path: str, revisions: DataFrame) -> None:
    """Merge corrections into the curated table in place, keyed by area and day.

    Only the monthly partitions the corrections touch are rewritten (dynamic
    partition overwrite); others stay as they are. Inside those partitions only
    the corrected keys are resolved again; the other rows pass through a join
    unchanged. The curated rows keep their winning event, so merging the same
    corrections again changes nothing.
    """
    rev = _revision_events(revisions).withColumn(_CURATED_PARTITION, F.date_format("date_rep", "yyyy-MM"))
    touched = rev.select(_CURATED_PARTITION).distinct()
    curated = spark.read.parquet(curated_path).join(touched, _CURATED_PARTITION, "left_semi")
    rev_keys = rev.select(*KEYS).distinct()
    untouched = curated.join(rev_keys, KEYS, "left_anti")
    win, latest = _curated_events(curated.join(rev_keys, KEYS, "left_semi"))
    # Stored winners take part only in choosing the winner, stored latest records
    # only in choosing the latest record.
    order = F.struct("ts", "prio", "revision_id", "record_id", "action", "cases", "deaths")
    events = win.unionByName(latest).unionByName(
        rev.drop(_CURATED_PARTITION).withColumn("__win_only", F.lit(True))
    )
    resolved = events.groupBy(*KEYS).agg(
        F.max(F.when(F.col("__win_only"), order)).alias("win"),
        F.max(F.when(~F.col("__win_only"), F.struct("ts", "record_id", "code"))).alias("latest"),
    )
    shared_root(spark)
    merged = _curated_rows(resolved).unionByName(untouched.select(*_curated_rows(resolved).columns)).checkpoint()
    write_parquet(merged, curated_path, partition_by=[_CURATED_PARTITION], dynamic_partitions=True, rebalance=True)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The current value of every key of a curated table that is not deleted."""
    live = spark.read.parquet(path).where(F.col("event_action") != "delete")
    return live.select(*KEYS, "record_id", "cases", "deaths", "revision_id")


def apply_revisions(spark: SparkSession, tables_dir: str, curated: str | None = None) -> DataFrame:
    """Build the curated current-reports table, merge the corrections feed into it, return it."""
    curated = curated or fresh_dir(spark, "curated")
    build_curated(tables.case_reports(spark, tables_dir), curated)
    merge_revisions(spark, curated, tables.case_revisions(spark, tables_dir))
    return read_curated(spark, curated)


def corrected_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly territory totals over the current, corrected area-day values."""
    state = current_state(tables.case_reports(spark, tables_dir), tables.case_revisions(spark, tables_dir))
    kept = state.where(F.col("record_id").isNotNull() & F.col("code").isNotNull() & (F.col("code") != ""))
    return kept.groupBy(
        F.col("code").alias("country_territory_code"), month_start("date_rep").alias("month_start")
    ).agg(
        F.sum(F.coalesce("cases", F.lit(0).cast("long"))).alias("cases"),
        F.sum(F.coalesce("deaths", F.lit(0).cast("long"))).alias("deaths"),
        F.count(F.lit(1)).alias("keys"),
    )


def snapshot_changes(
    spark: SparkSession,
    tables_dir: str,
    t1: dt.datetime = DEFAULT_T1,
    t2: dt.datetime = DEFAULT_T2,
) -> DataFrame:
    """Area-days whose current record at load cut-off ``t2`` differs from that at ``t1``."""
    if not t1 < t2:
        raise ValueError("t1 must be earlier than t2")
    keyed = tables.case_reports(spark, tables_dir).where(
        F.col("area_code").isNotNull() & F.col("date_rep").isNotNull() & (F.col("load_date") <= F.lit(t2))
    )
    rec = distinct_records(keyed, [*KEYS, "load_date", "cases", "deaths"])
    state = F.struct("load_date", "record_id", "cases", "deaths")
    g = rec.groupBy(*KEYS).agg(
        F.max(F.when(F.col("load_date") <= F.lit(t1), state)).alias("s1"), F.max(state).alias("s2")
    )
    changed = g.where(F.col("s1").isNull() | (F.col("s1.record_id") != F.col("s2.record_id")))
    return changed.select(
        *KEYS,
        F.when(F.col("s1").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change"),
        F.col("s1.record_id").alias("old_record_id"),
        F.col("s1.cases").alias("old_cases"),
        F.col("s1.deaths").alias("old_deaths"),
        F.col("s2.record_id").alias("new_record_id"),
        F.col("s2.cases").alias("new_cases"),
        F.col("s2.deaths").alias("new_deaths"),
    )


REVISION_AUDIT_SQL = (
    _EVENTS_SQL
    + """
SELECT v.revision_id, v.area_code, v.date_rep, v.action, v.revised_at,
       CASE WHEN w.prio = 1 AND w.revision_id = v.revision_id THEN 'applied' ELSE 'superseded' END AS outcome,
       l.record_id IS NOT NULL AS has_record
FROM case_revisions v
JOIN win w ON w.area_code = v.area_code AND w.date_rep = v.date_rep
LEFT JOIN latest l ON l.area_code = v.area_code AND l.date_rep = v.date_rep
"""
)


def revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per correction: whether it is the key's current state ('applied') or a later event won.

    ``has_record`` tells whether the corrected area-day has any record at all.
    """
    reports, revisions = tables.case_reports(spark, tables_dir), tables.case_revisions(spark, tables_dir)
    resolved = resolve_events(_record_events(reports).unionByName(_revision_events(revisions)))
    r = revisions.select("revision_id", *KEYS, "action", "revised_at")
    j = r.join(resolved, KEYS, "left")
    won = (F.col("win.prio") == 1) & (F.col("win.revision_id") == F.col("revision_id"))
    return j.select(
        "revision_id",
        *KEYS,
        "action",
        "revised_at",
        F.when(won, F.lit("applied")).otherwise(F.lit("superseded")).alias("outcome"),
        F.col("latest").isNotNull().alias("has_record"),
    )


REPORT_VERSION_HISTORY_SQL = (
    _EVENTS_SQL
    + """
, one AS (
  SELECT *, lead(ts) OVER (PARTITION BY area_code, date_rep ORDER BY ts) AS valid_to FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, date_rep, ts
                                 ORDER BY prio DESC, revision_id DESC NULLS LAST, record_id DESC NULLS LAST) AS rn FROM ev)
  WHERE rn = 1
)
SELECT area_code, date_rep, ts AS valid_from, valid_to, record_id, revision_id, cases, deaths
FROM one WHERE action <> 'delete'
"""
)


def version_history(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every version that the report of an area and day has had, with the time span it was valid.

    Of events at the same time one counts, as in :func:`current_state`. A delete ends the
    version before it and gives no row. ``valid_to`` is NULL for the current report. The events
    of one time are reduced by an aggregation, so a key brings one row for each time at which
    something was published for it, however many records that were.
    """
    events = _record_events(reports).unionByName(_revision_events(revisions))
    event = F.struct("prio", "revision_id", "record_id", "action", "cases", "deaths")
    counting = events.groupBy(*KEYS, "ts").agg(F.max(event).alias("e"))
    until = F.lead("ts").over(Window.partitionBy(*KEYS).orderBy("ts"))
    spans = counting.withColumn("valid_to", until).where(F.col("e.action") != "delete")
    return spans.select(*KEYS, F.col("ts").alias("valid_from"), "valid_to", "e.record_id", "e.revision_id", "e.cases", "e.deaths")


def report_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full history of each area and day through re-reports and corrections."""
    return version_history(tables.case_reports(spark, tables_dir), tables.case_revisions(spark, tables_dir))


#: Moments between which changes of monthly totals are explained.
EXPLAINED_FROM = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
EXPLAINED_TO = dt.datetime(2022, 4, 1, tzinfo=dt.timezone.utc)

EXPLAIN_REVISED_TOTALS_SQL = """
WITH rec AS (
  SELECT DISTINCT record_id, area_code, date_rep, cases, load_date, country_territory_code AS code
  FROM case_reports WHERE area_code IS NOT NULL AND date_rep IS NOT NULL
), ev AS (
  SELECT area_code, date_rep, load_date AS ts, 0 AS prio, record_id AS id, 'record' AS action, cases FROM rec
  UNION ALL
  SELECT area_code, date_rep, revised_at, 1, revision_id, action, cases FROM case_revisions
), s1 AS (
  SELECT *, CASE WHEN action = 'delete' THEN 0 ELSE coalesce(cases, 0) END AS v FROM ev
  WHERE ts <= TIMESTAMPTZ '2022-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY area_code, date_rep ORDER BY ts DESC, prio DESC, id DESC) = 1
), s2 AS (
  SELECT *, CASE WHEN action = 'delete' THEN 0 ELSE coalesce(cases, 0) END AS v FROM ev
  WHERE ts <= TIMESTAMPTZ '2022-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY area_code, date_rep ORDER BY ts DESC, prio DESC, id DESC) = 1
), own AS (
  SELECT area_code, date_rep, code FROM rec WHERE load_date <= TIMESTAMPTZ '2022-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY area_code, date_rep ORDER BY load_date DESC, record_id DESC) = 1
), k AS (
  SELECT code, CAST(date_trunc('month', date_rep) AS DATE) AS month_start, coalesce(s1.v, 0) AS before, s2.v AS after,
         CASE WHEN s1.id IS NULL THEN 'new' WHEN (s1.prio, s1.id) = (s2.prio, s2.id) THEN 'same' ELSE s2.action END AS why
  FROM own JOIN s2 USING (area_code, date_rep) LEFT JOIN s1 USING (area_code, date_rep) WHERE code <> ''
)
SELECT code AS country_territory_code, month_start, CAST(sum(before) AS BIGINT) AS cases_before, CAST(sum(after) AS BIGINT) AS cases_after,
       CAST(coalesce(sum(after - before) FILTER (why = 'new'), 0) AS BIGINT) AS new_reports,
       CAST(coalesce(sum(after - before) FILTER (why = 'record'), 0) AS BIGINT) AS rereports,
       CAST(coalesce(sum(after - before) FILTER (why NOT IN ('new', 'same', 'record', 'delete')), 0) AS BIGINT) AS corrections,
       CAST(coalesce(sum(after - before) FILTER (why = 'delete'), 0) AS BIGINT) AS deletions,
       count(*) FILTER (why <> 'same') AS changed_keys
FROM k GROUP BY 1, 2 HAVING count(*) FILTER (why <> 'same') > 0
"""


def explain_revised_totals(
    spark: SparkSession, tables_dir: str, t1: dt.datetime = EXPLAINED_FROM, t2: dt.datetime = EXPLAINED_TO
) -> DataFrame:
    """Why monthly case totals differ between ``t1`` and ``t2``, per territory code and month.

    The change of every area and day goes to one cause, by the event that counts at ``t2``:
    the first report, a re-report, a correction or a deletion. The four add up to
    ``cases_after - cases_before``. An area-day belongs to the code of its latest record at
    ``t2``; months in which nothing changed are left out.
    """
    if not t1 < t2:
        raise ValueError("t1 must be earlier than t2")
    events = _record_events(tables.case_reports(spark, tables_dir)).unionByName(_revision_events(tables.case_revisions(spark, tables_dir)))
    # Both states come from one aggregation of the events, with a partial step in each task.
    event = F.struct("ts", "prio", "revision_id", "record_id", "action", "cases")
    latest = F.when(F.col("prio") == 0, F.struct("ts", "record_id", "code"))
    states = events.where(F.col("ts") <= F.lit(t2)).groupBy(*KEYS)
    states = states.agg(F.max(F.when(F.col("ts") <= F.lit(t1), event)).alias("old"), F.max(event).alias("new"), F.max(latest)["code"].alias("code"))

    value = lambda s: F.when(F.col(f"{s}.action") == "delete", 0).otherwise(F.coalesce(f"{s}.cases", F.lit(0)))
    same = F.col("old").eqNullSafe(F.col("new"))
    cause = F.when(F.col("old").isNull(), "new_reports").when(same, "none").when(F.col("new.prio") == 0, "rereports")
    cause = cause.when(F.col("new.action") == "delete", "deletions").otherwise("corrections")
    keys = states.where("code <> ''").select("code", month_start("date_rep").alias("month_start"), value("old").alias("before"), value("new").alias("after"), cause.alias("cause"))
    due_to = [F.sum(F.when(F.col("cause") == c, F.col("after") - F.col("before")).otherwise(0)).alias(c) for c in ("new_reports", "rereports", "corrections", "deletions")]
    months = keys.groupBy(F.col("code").alias("country_territory_code"), "month_start").agg(
        F.sum("before").alias("cases_before"), F.sum("after").alias("cases_after"), *due_to, F.count_if(F.col("cause") != "none").alias("changed_keys")
    )
    return months.where("changed_keys > 0")
