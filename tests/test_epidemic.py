"""Epidemic estimates and repairs agree with their DuckDB texts and with values worked out by hand."""

import datetime as dt

import pytest
from helpers import RAW_ARROW, assert_same, duck, norm, raw_row, write_table

from epitally import tables
from epitally.plans import epidemic, repair
from epitally.plans.records import version_history

CASES = [
    (epidemic.reproduction_number, epidemic.REPRODUCTION_NUMBER_SQL),
    (epidemic.epidemic_waves, epidemic.EPIDEMIC_WAVES_SQL),
    (epidemic.nowcast_monthly_cases, epidemic.NOWCAST_SQL),
    (repair.repair_reports, repair.REPAIR_REPORTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, fn, sql):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), duck(sql, d), digits=12)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_correlations_match_sql(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    found = {tuple(r)[:4]: r.correlation for r in epidemic.lead_lag_correlation(spark, d).collect()}
    expected = {r[:4]: r[4] for r in duck(epidemic.LEAD_LAG_SQL, d)}
    assert found.keys() == expected.keys()
    assert all(expected[k] is None if v is None else abs(v - expected[k]) <= 1e-9 for k, v in found.items())


def reports(folder, rows):
    write_table(folder, "case_reports", [raw_row(**r) for r in rows], RAW_ARROW)


def test_reproduction_number_over_gaps_and_negative_days(spark, scratch):
    day = lambda n: dt.date(2021, 1, n)
    rows = [(1, 10), (2, -5), (4, 3), (4, 1)]
    reports(scratch, [{"record_id": i, "date_rep": day(n), "cases": c, "country_territory_code": "A"} for i, (n, c) in enumerate(rows)])
    found = epidemic.reproduction_number(spark, scratch, shares=[0.5, 0.25]).sort("date_rep")
    assert [norm(list(r)) for r in found.collect()] == [
        ("A", day(1), 10, 0.0, None),
        ("A", day(2), 10, 5.0, 2.0),
        ("A", day(3), 10, 7.5, norm(10 / 7.5)),
        ("A", day(4), 14, 7.5, norm(14 / 7.5)),
    ]


def test_waves_by_hand(spark, scratch):
    """Bursts of cases far enough apart for the 14-day sum to halve; a code without cases has no wave."""
    day = lambda n: dt.date(2021, 1, 1) + dt.timedelta(n)
    counts = {0: 0, 1: 10, 3: -4, 20: 30, 40: 30, 41: 1, 45: 2, 60: 0}
    rows = [{"date_rep": day(n), "cases": c, "country_territory_code": "A"} for n, c in counts.items()]
    rows += [{"date_rep": day(0), "cases": 0, "country_territory_code": "B"}, {"date_rep": day(5), "cases": 7, "country_territory_code": "C"}]
    reports(scratch, [{"record_id": i} | r for i, r in enumerate(rows)])
    assert sorted(tuple(r) for r in epidemic.epidemic_waves(spark, scratch).collect()) == [
        ("A", 1, day(0), day(1), day(19), 10, 10),
        ("A", 2, day(20), day(20), day(39), 30, 30),
        ("A", 3, day(40), day(45), day(60), 33, 33),
        ("C", 1, day(5), day(5), day(5), 7, 7),
    ]


def test_nowcast_by_hand(spark, scratch):
    at = lambda month, d: dt.datetime(2021, month, d, tzinfo=dt.timezone.utc)
    base = {"country_territory_code": "A", "area_code": "a"}
    january, february, march = dt.date(2021, 1, 5), dt.date(2021, 2, 5), dt.date(2021, 3, 5)
    reports(
        scratch,
        [
            base | {"record_id": 1, "date_rep": january, "cases": 10, "load_date": at(1, 6)},
            base | {"record_id": 2, "date_rep": january, "cases": 20, "load_date": at(2, 1)},  # not yet in the state of that moment
            base | {"record_id": 3, "date_rep": january, "cases": 30, "load_date": at(3, 2)},
            base | {"record_id": 4, "date_rep": february, "cases": 8, "load_date": at(2, 6)},
            base | {"record_id": 5, "date_rep": february, "cases": 10, "load_date": at(3, 6)},
            base | {"record_id": 6, "date_rep": march, "cases": 6, "load_date": at(3, 6)},
            base | {"record_id": 7, "date_rep": march, "cases": 99, "load_date": at(4, 1)},
        ],
    )
    # January: 10, 20, 30. February: 8, 10. March: 6. Growth: 30/18 after one month, 30/20 after two.
    found = epidemic.nowcast_monthly_cases(spark, scratch, dt.date(2021, 4, 1)).sort("month_start")
    assert [norm(list(r)[2:]) for r in found.collect()] == [(30, 30.0), (10, 15.0), (6, 15.0)]


def test_repairing_again_changes_nothing(spark, data_root):
    d = f"{data_root}/odd"
    registry = tables.territories(spark, d)
    once = repair.repaired_reports(tables.case_reports(spark, d), registry)
    assert once.where("size(repaired) > 0").count() > 0
    assert repair.repaired_reports(once.drop("repaired"), registry).where("size(repaired) > 0").count() == 0


def test_impossible_dates_and_ambiguous_ids_stay(spark, scratch):
    parts = [(2021, "2", 29), (2020, "02", 29), (2020, "13", 1), (2020, "003", 1), (0, "1", 1), (None, "1", 1), (2020, "3\n", 1), (2020, "12", 0)]
    reports(scratch, [{"record_id": i, "year": y, "month": m, "day": d, "geo_id": "XX", "country_territory_code": " aaa "[i % 2 :]} for i, (y, m, d) in enumerate(parts)])
    registry = spark.createDataFrame([("BBB", "XX", "b", "Europe", 1), ("CCC", "XX", "c", "Europe", 1), ("AAA", "AX", "a", "Europe", None)], tables.TERRITORY_SCHEMA)
    found = repair.repaired_reports(tables.case_reports(spark, scratch), registry).collect()
    assert {r.record_id: r.date_rep for r in found if r.date_rep} == {1: dt.date(2020, 2, 29)}
    assert {(r.country_territory_code, r.geo_id, r.pop_data_2019) for r in found} == {("AAA", "AX", None)}
    unknown = repair.repaired_reports(tables.case_reports(spark, scratch), registry.where("geo_id = 'XX'")).first()
    assert unknown.country_territory_code == " aaa " and unknown.repaired == []


def test_versions_at_equal_times_and_after_deletes(spark):
    day, at = dt.date(2021, 1, 1), lambda hour: dt.datetime(2021, 6, 1, hour)
    records = [(1, "a", day, 5, 0, at(1), "A"), (2, "a", day, 6, 0, at(1), "A"), (3, "a", day, 7, 0, at(4), "A"), (3, "a", day, 7, 0, at(4), "A")]
    records = spark.createDataFrame(records, "record_id long, area_code string, date_rep date, cases long, deaths long, load_date timestamp, country_territory_code string")
    edits = [(8, "a", day, None, None, "delete", at(2)), (9, "a", day, 1, 1, "update", at(4)), (10, "a", day, 2, None, "update", at(4)), (11, "b", day, None, None, "delete", at(5))]
    edits = spark.createDataFrame(edits, "revision_id long, area_code string, date_rep date, cases long, deaths long, action string, revised_at timestamp")
    found = version_history(records, edits).sort("valid_from").collect()
    assert [tuple(r)[2:] for r in found] == [(at(1), at(2), 2, None, 6, 0), (at(4), None, None, 10, 2, None)]
