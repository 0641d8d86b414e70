"""Re-reports, corrections and change feeds agree with their DuckDB texts."""

import datetime as dt

import pytest
from helpers import RAW_ARROW, assert_same, duck, raw_row, write_table

from epitally import tables
from epitally.plans import records as rc

CASES = [
    (rc.latest_report_per_area_day, rc.LATEST_REPORT_SQL),
    (rc.conflicting_rereports, rc.CONFLICTING_REREPORTS_SQL),
    (rc.apply_revisions, rc.APPLY_REVISIONS_SQL),
    (rc.corrected_monthly_totals, rc.CORRECTED_MONTHLY_TOTALS_SQL),
    (rc.snapshot_changes, rc.SNAPSHOT_CHANGES_SQL),
    (rc.revision_audit, rc.REVISION_AUDIT_SQL),
    (rc.report_version_history, rc.REPORT_VERSION_HISTORY_SQL),
    (rc.explain_revised_totals, rc.EXPLAIN_REVISED_TOTALS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, fn, sql):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), duck(sql, d))


def test_merge_twice_changes_nothing(spark, data_root, scratch):
    d = f"{data_root}/odd"
    path = f"{scratch}/curated"
    rc.build_curated(tables.case_reports(spark, d), path)
    revisions = tables.case_revisions(spark, d)
    rc.merge_revisions(spark, path, revisions)
    first = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    rc.merge_revisions(spark, path, revisions)
    second = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert first == second


def test_merging_in_batches_equals_merging_at_once(spark, scratch):
    day = lambda month, d: dt.date(2021, month, d)
    at = lambda hour: dt.datetime(2021, 6, 1, hour)
    write_table(
        scratch,
        "case_reports",
        [
            raw_row(record_id=1, area_code="A", date_rep=day(1, 1), cases=5, deaths=1, load_date=at(1)),
            raw_row(record_id=2, area_code="A", date_rep=day(2, 1), cases=6, deaths=1, load_date=at(1)),
            raw_row(record_id=3, area_code="B", date_rep=day(2, 1), cases=7, deaths=1, load_date=at(1)),
        ],
        RAW_ARROW,
    )
    batches = [
        # All rows of January go, and one of February.
        [(10, None, "A", day(1, 1), None, None, "delete", at(5)), (11, None, "A", day(2, 1), None, None, "delete", at(5))],
        # An update older than its key's delete, and one newer.
        [(12, None, "A", day(1, 1), 50, 0, "update", at(4)), (13, None, "A", day(2, 1), 60, 0, "update", at(6))],
    ]
    schema = "revision_id long, record_id long, area_code string, date_rep date, cases long, deaths long, action string, revised_at timestamp"
    results = []
    for name, steps in (("steps", batches), ("once", [batches[0] + batches[1]]), ("first", batches[:1])):
        path = f"{scratch}/{name}"
        rc.build_curated(tables.case_reports(spark, scratch), path)
        for step in steps:
            rc.merge_revisions(spark, path, spark.createDataFrame(step, schema))
        results.append(sorted(tuple(r) for r in rc.read_curated(spark, path).collect()))
    assert results[0] == results[1] == [("A", day(2, 1), 2, 60, 0, 13), ("B", day(2, 1), 3, 7, 1, None)]
    assert results[2] == [("B", day(2, 1), 3, 7, 1, None)]


def test_changed_totals_by_cause(spark, scratch):
    day, at = dt.date(2021, 5, 7), lambda month: dt.datetime(2022, month, 1, tzinfo=dt.timezone.utc)
    report = lambda i, area, cases, month: raw_row(record_id=i, area_code=area, date_rep=day, cases=cases, load_date=at(month), country_territory_code="X")
    reports = [
        report(1, "rereported", 5, 1), report(2, "rereported", 9, 2),
        report(3, "corrected", 10, 1), report(4, "deleted", 20, 1), report(5, "new", 40, 3), report(5, "new", 40, 3),
        report(6, "same", 100, 1), report(7, "later", 7, 4),
        report(8, "tie", 1, 2),
    ]
    write_table(scratch, "case_reports", reports, RAW_ARROW)
    revisions = [(1, "corrected", 4, "update", 2), (2, "deleted", None, "delete", 3), (3, "tie", 3, "update", 2), (4, "unknown", 8, "update", 2)]
    schema = "revision_id long, record_id long, area_code string, date_rep date, cases long, deaths long, action string, revised_at timestamp"
    rows = [(i, None, area, day, cases, None, action, at(month)) for i, area, cases, action, month in revisions]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/case_revisions.parquet")
    found = rc.explain_revised_totals(spark, scratch, at(1), at(3)).collect()
    assert [tuple(r) for r in found] == [("X", dt.date(2021, 5, 1), 135, 156, 43, 4, -6, -20, 5)]
