"""Streaming jobs over a landing folder the tests fill in steps, with a restart between steps."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from helpers import RAW_ARROW, raw_row

from epitally import tables
from epitally.plans.comparison import compare_codes
from epitally.plans.incremental import monthly_totals
from epitally.streaming import jobs as streams

UTC = dt.timezone.utc


def _row(i, **kw):
    base = dict(
        record_id=i,
        date_rep=dt.date(2020, 4, 1) + dt.timedelta(days=i % 20),
        month=["4", "04", "", None][(i // 4) % 4],
        year=[2020, None][i % 7 == 0],
        cases=[i % 9, None][i % 11 == 0],
        deaths=i % 2,
        country_territory_code=["GBR", "NLD", "gbr", "FRA"][i % 4],
        continent_exp="Europe",
        area_code=f"A{i % 3}",
        load_date=dt.datetime(2020, 5, 1, tzinfo=UTC) + dt.timedelta(hours=i),
    )
    base.update(kw)
    return raw_row(**base)


def _land(landing, name, rows):
    os.makedirs(landing, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=RAW_ARROW), os.path.join(landing, f"{name}.parquet"))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_monthly_totals_survive_restart(spark, scratch):
    first = [_row(i) for i in range(40)]
    second = [_row(i) for i in range(40, 90)] + first[:5]  # repeated rows count again
    landing, ck, target = f"{scratch}/landing", f"{scratch}/ck", f"{scratch}/target"
    _land(landing, "a", first)
    streams.stream_monthly_country_totals(spark, landing, ck, target)
    _land(landing, "b", second)
    streams.stream_monthly_country_totals(spark, landing, ck, target)
    streams.stream_monthly_country_totals(spark, landing, ck, target)
    expected = monthly_totals(spark.createDataFrame(first + second, tables.RAW_SCHEMA))
    got = streams.read_upserted(spark, target, streams.MONTHLY_TARGET_SCHEMA)
    assert _sorted(got) == _sorted(expected.select(*streams.MONTHLY_TARGET_SCHEMA.fieldNames()))


def test_comparison_stream_matches_batch(spark, scratch):
    rows = [_row(i) for i in range(120)] + [_row(500, continent_exp="europe", country_territory_code="GBR")]
    landing, ck, target = f"{scratch}/landing", f"{scratch}/ck", f"{scratch}/target"
    _land(landing, "a", rows[:60])
    streams.stream_compare_gbr_nld(spark, landing, ck, target)
    _land(landing, "b", rows[60:])
    streams.stream_compare_gbr_nld(spark, landing, ck, target)
    batch = compare_codes(spark.createDataFrame(rows, tables.RAW_SCHEMA).where("continent_exp = 'Europe'"))
    got = streams.read_upserted(spark, target, streams.COMPARISON_TARGET_SCHEMA)
    assert got.count() > 0
    assert _sorted(got) == _sorted(batch)


def test_dedupe_and_file_ingest_across_restarts(spark, scratch):
    a = [_row(i) for i in range(10)]
    b = [_row(i) for i in range(5, 15)]  # ids 5-9 repeat the first file's records
    landing = f"{scratch}/landing"
    _land(landing, "a", a)
    streams.stream_dedupe_records(spark, landing, f"{scratch}/ck1", f"{scratch}/dedup")
    streams.stream_ingest_new_files(spark, landing, f"{scratch}/ck2", f"{scratch}/raw")
    _land(landing, "b", b)
    streams.stream_dedupe_records(spark, landing, f"{scratch}/ck1", f"{scratch}/dedup")
    streams.stream_ingest_new_files(spark, landing, f"{scratch}/ck2", f"{scratch}/raw")
    streams.stream_ingest_new_files(spark, landing, f"{scratch}/ck2", f"{scratch}/raw")
    ids = sorted(r[0] for r in spark.read.parquet(f"{scratch}/dedup").select("record_id").collect())
    assert ids == list(range(15))
    assert spark.read.parquet(f"{scratch}/raw").count() == 20


def test_latest_per_area_day_ignores_older_late_record(spark, scratch):
    day = dt.date(2020, 4, 2)
    newer = _row(1, area_code="X", date_rep=day, load_date=dt.datetime(2020, 6, 1, tzinfo=UTC), cases=5)
    older = _row(2, area_code="X", date_rep=day, load_date=dt.datetime(2020, 5, 1, tzinfo=UTC), cases=9)
    nulls = _row(3, area_code=None, date_rep=None)
    landing, ck, target = f"{scratch}/landing", f"{scratch}/ck", f"{scratch}/target"
    _land(landing, "a", [newer, nulls])
    streams.stream_latest_per_area_day(spark, landing, ck, target)
    _land(landing, "b", [older])
    streams.stream_latest_per_area_day(spark, landing, ck, target)
    got = {
        (r["area_code"], r["date_rep"]): (r["record_id"], r["cases"])
        for r in streams.read_upserted(spark, target, streams.LATEST_TARGET_SCHEMA).collect()
    }
    assert got == {("X", day): (1, 5), (None, None): (3, nulls["cases"])}


def test_validation_stream_routes_every_row_once(spark, scratch):
    registry = spark.createDataFrame(
        [("GBR", "UK", "United_Kingdom", "Europe", 1), ("NLD", "NL", "Netherlands", "Europe", 2)],
        tables.TERRITORY_SCHEMA,
    )
    rows = [_row(i, country_territory_code=["GBR", "NLD", "gbr"][i % 3]) for i in range(12)]
    rows.append(_row(99, country_territory_code="GBR", continent_exp="Asia", area_code=None, month="4"))
    landing = f"{scratch}/landing"
    _land(landing, "a", rows[:6])
    streams.stream_validate_quarantine(spark, landing, f"{scratch}/ck", registry, f"{scratch}/ok", f"{scratch}/bad")
    _land(landing, "b", rows[6:])
    streams.stream_validate_quarantine(spark, landing, f"{scratch}/ck", registry, f"{scratch}/ok", f"{scratch}/bad")
    ok = spark.read.parquet(f"{scratch}/ok").count()
    bad = {r["record_id"]: list(r["reasons"]) for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert ok + len(bad) == len(rows)
    assert bad[99] == ["no_area", "wrong_continent"]
    assert all(reasons for reasons in bad.values())


def test_watermark_drops_rows_far_behind(spark, scratch):
    early = [_row(i, date_rep=dt.date(2020, 4, 1), country_territory_code="GBR", cases=1) for i in range(3)]
    later = [_row(10 + i, date_rep=dt.date(2020, 6, 1), country_territory_code="GBR", cases=1) for i in range(3)]
    stale = [_row(20, date_rep=dt.date(2020, 4, 1), country_territory_code="GBR", cases=100)]
    tail = [_row(30, date_rep=dt.date(2020, 8, 1), country_territory_code="GBR", cases=1)]
    landing, ck, out = f"{scratch}/landing", f"{scratch}/ck", f"{scratch}/out"
    for name, rows in (("a", early), ("b", later), ("c", stale), ("d", tail)):
        _land(landing, name, rows)
        streams.stream_daily_totals_watermark(spark, landing, ck, out, delay="7 days", max_files_per_trigger=1)
    got = {r["date_rep"]: r["cases"] for r in spark.read.parquet(out).collect()}
    assert got[dt.date(2020, 4, 1)] == 3


def test_dedupe_with_watermark_bounds_state_and_keeps_records(spark, scratch):
    a = [_row(i) for i in range(10)]
    landing = f"{scratch}/landing"
    _land(landing, "a", a)
    _land(landing, "b", a[:4])
    streams.stream_dedupe_records(spark, landing, f"{scratch}/ck", f"{scratch}/out", watermark_delay="30 days")
    ids = sorted(r[0] for r in spark.read.parquet(f"{scratch}/out").select("record_id").collect())
    assert ids == list(range(10))


def test_stream_filter_keeps_exact_matches_once(spark, scratch):
    rows = [_row(i, continent_exp=["Europe", "europe", None, "Asia"][i % 4]) for i in range(40)]
    landing = f"{scratch}/landing"
    _land(landing, "a", rows[:20])
    streams.stream_filter_region(spark, landing, f"{scratch}/ck", f"{scratch}/out")
    _land(landing, "b", rows[20:])
    streams.stream_filter_region(spark, landing, f"{scratch}/ck", f"{scratch}/out")
    streams.stream_filter_region(spark, landing, f"{scratch}/ck", f"{scratch}/out")
    ids = sorted(r[0] for r in spark.read.parquet(f"{scratch}/out").select("record_id").collect())
    assert ids == [i for i in range(40) if i % 4 == 0]


def test_file_with_an_old_date_is_read(spark, scratch):
    landing, ck, target = f"{scratch}/landing", f"{scratch}/ck", f"{scratch}/target"
    _land(landing, "a", [_row(i) for i in range(10)])
    streams.stream_monthly_country_totals(spark, landing, ck, target)
    _land(landing, "b", [_row(i) for i in range(10, 30)])
    ten_days_back = os.path.getmtime(f"{landing}/a.parquet") - 10 * 86400
    os.utime(f"{landing}/b.parquet", (ten_days_back, ten_days_back))
    for _ in range(2):
        streams.stream_monthly_country_totals(spark, landing, ck, target)
    expected = monthly_totals(spark.createDataFrame([_row(i) for i in range(30)], tables.RAW_SCHEMA))
    got = streams.read_upserted(spark, target, streams.MONTHLY_TARGET_SCHEMA)
    assert _sorted(got) == _sorted(expected.select(*streams.MONTHLY_TARGET_SCHEMA.fieldNames()))


def test_latest_per_area_day_keeps_no_state(spark, scratch):
    landing, ck, target = (f"{scratch}/{n}" for n in ("landing", "ck", "target"))
    _land(landing, "a", [_row(i, area_code=None) for i in range(30)])
    for _ in range(2):
        streams.stream_latest_per_area_day(spark, landing, ck, target)
        _land(landing, "b", [_row(i, area_code=None, cases=500) for i in range(25, 35)])
    got = streams.read_upserted(spark, target, streams.LATEST_TARGET_SCHEMA)
    assert {r.date_rep.day: r.record_id for r in got.collect()} == {1 + i % 20: i for i in range(35)}
    assert os.path.exists(f"{ck}/offsets") and not os.path.exists(f"{ck}/state")


def test_files_of_a_batch_are_looked_up_by_few_tasks(spark, scratch, monkeypatch):
    wait, seen = streams.run_available, []
    monkeypatch.setattr(streams, "run_available", lambda query: (seen.append(int(spark.conf.get(streams.LISTING_TASKS))), wait(query))[1])
    before = spark.conf.get(streams.LISTING_TASKS)
    for i in range(40):
        _land(f"{scratch}/landing", f"f{i}", [_row(i)])
    streams.stream_ingest_new_files(spark, f"{scratch}/landing", f"{scratch}/ck", f"{scratch}/raw")
    assert seen[0] <= 2 * spark.sparkContext.defaultParallelism and spark.conf.get(streams.LISTING_TASKS) == before
    assert spark.read.parquet(f"{scratch}/raw").count() == 40
