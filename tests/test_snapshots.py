"""A sync leaves the stored dataset equal to the snapshot, whatever state it was in."""

import datetime as dt
from collections import Counter

import pytest
from helpers import RAW_ARROW, last_write_plan, norm, raw_row, write_table

from epitally.plans import snapshots

OLD = [
    raw_row(record_id=1, date_rep=dt.date(2021, 1, 5), cases=5, notification_rate=float("nan")),
    raw_row(record_id=2, date_rep=dt.date(2021, 1, 6), cases=0, area_name=""),
    raw_row(record_id=3, date_rep=dt.date(2021, 2, 6), cases=None, deaths=7),
    raw_row(record_id=4, date_rep=dt.date(2021, 3, 6), cases=1),
    raw_row(record_id=4, date_rep=dt.date(2021, 3, 6), cases=1),
    raw_row(record_id=5, date_rep=None, cases=1),
]
NEW = [
    raw_row(record_id=1, date_rep=dt.date(2021, 1, 5), cases=5, notification_rate=float("nan")),
    raw_row(record_id=2, date_rep=dt.date(2021, 1, 6), cases=None, area_name=None),
    raw_row(record_id=3, date_rep=dt.date(2021, 4, 6), cases=7, deaths=None),
    raw_row(record_id=4, date_rep=dt.date(2021, 3, 6), cases=1),
    raw_row(record_id=6, date_rep=dt.date(2021, 3, 9), cases=1),
]
CHANGES = {
    (2, "changed", ("area_name", "cases"), 1, 1),
    (3, "changed", ("cases", "date_rep", "deaths"), 1, 1),
    (4, "changed", (), 2, 1),
    (5, "removed", (), 1, 0),
    (6, "added", (), 0, 1),
}


def contents(df):
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


@pytest.fixture()
def paths(spark, scratch):
    snapshot = write_table(f"{scratch}/in", "new", NEW, RAW_ARROW)
    snapshots.write_stored(spark.read.parquet(write_table(f"{scratch}/in", "old", OLD, RAW_ARROW)), f"{scratch}/stored")
    return snapshot, f"{scratch}/stored"


def check_in_line(spark, snapshot, stored):
    rows = spark.read.parquet(snapshot)
    assert contents(snapshots.read_stored(spark, stored, rows)) == contents(rows)
    assert snapshots.sync_snapshot(spark, snapshot, stored).count() == 0


def test_report_and_sync(spark, paths):
    assert {norm(list(r)) for r in snapshots.sync_snapshot(spark, *paths).collect()} == CHANGES
    check_in_line(spark, *paths)


def test_untouched_months_keep_their_files(spark, scratch):
    import os

    rows = [raw_row(record_id=i, date_rep=dt.date(2021, 1 + i % 3, 1), cases=i) for i in range(9)]
    first = write_table(f"{scratch}/in", "a", rows, RAW_ARROW)
    rows[0]["cases"] = 100
    second = write_table(f"{scratch}/in", "b", rows, RAW_ARROW)
    stored = f"{scratch}/stored"
    assert snapshots.sync_snapshot(spark, first, stored).where("change = 'added'").count() == 9
    files = lambda month: set(os.listdir(f"{stored}/report_month={month}"))
    before = files("2021-01"), files("2021-02")
    assert norm(list(snapshots.sync_snapshot(spark, second, stored).first())) == (0, "changed", ("cases",), 1, 1)
    assert files("2021-02") == before[1] and files("2021-01") != before[0]
    check_in_line(spark, second, stored)


def test_a_sync_that_stopped_is_run_again(spark, paths, monkeypatch):
    """It stops after the report; or with only some months replaced."""
    write = snapshots.write_stored

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    monkeypatch.setattr(snapshots, "write_stored", stop)
    with pytest.raises(KeyboardInterrupt):
        snapshots.sync_snapshot(spark, *paths)
    monkeypatch.setattr(snapshots, "write_stored", write)
    write(spark.read.parquet(paths[0]).where("record_id = 3"), paths[1], replace_only_present=True)
    left = snapshots.sync_snapshot(spark, *paths)
    assert {r.record_id: (r.old_copies, r.new_copies) for r in left.collect()}[3] == (2, 1)
    check_in_line(spark, *paths)


def test_months_are_written_without_moving_rows_between_tasks(spark, paths):
    snapshots.write_stored(spark.read.parquet(paths[0]), paths[1])
    assert "Exchange" not in last_write_plan(spark)


def test_changes_of_a_record_without_id_reach_the_dataset(spark, scratch):
    old = [raw_row(record_id=None, date_rep=dt.date(2021, m, 1), cases=m) for m in (1, 2, 3)]
    new = [raw_row(record_id=None, date_rep=dt.date(2021, m, 1), cases=m % 2) for m in (1, 2, 3)]
    snapshot = write_table(f"{scratch}/in", "new", new, RAW_ARROW)
    snapshots.write_stored(spark.read.parquet(write_table(f"{scratch}/in", "old", old, RAW_ARROW)), f"{scratch}/stored")
    snapshots.sync_snapshot(spark, snapshot, f"{scratch}/stored")
    assert contents(snapshots.read_stored(spark, f"{scratch}/stored", spark.read.parquet(snapshot))) == contents(spark.read.parquet(snapshot))
