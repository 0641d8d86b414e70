import datetime as dt

import pytest

from epitally.plans import incremental


def test_update_stopped_before_recording_its_cutoff(spark, tmp_path, monkeypatch):
    day = lambda n: dt.datetime(2021, 1, n)
    rows = [(2020, "GBR", "3", 5, 1, day(1)), (2020, "GBR", "3", 7, 0, day(3)), (2021, "NLD", "1", 2, 0, day(4))]
    schema = "year long, country_territory_code string, month string, cases long, deaths long, load_date timestamp"
    src, target, state = (str(tmp_path / n) for n in ("src", "target", "state"))
    spark.createDataFrame(rows, schema).write.parquet(src)
    incremental.build_monthly_totals(spark, src, target, state, day(2))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_record_cutoff", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.update_monthly_totals(spark, src, target, state)
    for _ in range(2):
        incremental.update_monthly_totals(spark, src, target, state)
        found = {tuple(r) for r in incremental.read_target(spark, target).collect()}
        assert found == {(2020, "GBR", "3", 12, 1), (2021, "NLD", "1", 2, 0)}
