"""Operators on hand-made rows: NULL-safe joins, co-groups, filters, cleaning, and plan shapes."""

import datetime as dt

import pytest
from helpers import RAW_ARROW, raw_row, write_table
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epitally.functions import clean_records, null_if_blank
from epitally.operators.relational import cogroup, group_sum, join_null_safe
from epitally.operators.selection import filter_equals, filter_in, split_by_value, tag_branches
from epitally.plans import comparison


def _kv(spark, keys):
    return spark.createDataFrame([(k, f"v{i}") for i, k in enumerate(keys)], "k bigint, v string")


def test_join_null_safe_many_to_many(spark):
    left, right = _kv(spark, [1, 1, None, 2]), _kv(spark, [1, 1, None, 3])
    out = join_null_safe(left, right, ["k"], left_prefix="l_", right_prefix="r_")
    assert out.count() == 5
    assert out.where(F.col("k").isNull()).count() == 1
    assert left.join(right, "k").count() == 4


def test_cogroup_keeps_one_sided_keys(spark):
    left, right = _kv(spark, [1, 1, None, 2]), _kv(spark, [1, 1, None, 3])
    groups = {r["k"]: (len(r["a"]), len(r["b"])) for r in cogroup({"a": left, "b": right}, ["k"]).collect()}
    assert groups == {1: (2, 2), None: (1, 1), 2: (1, 0), 3: (0, 1)}


@settings(max_examples=4, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 9)), max_size=12),
    st.lists(st.tuples(st.sampled_from([1, 3, None]), st.integers(0, 9)), max_size=12),
)
def test_join_equals_exploded_cogroup(spark, left_rows, right_rows):
    left = spark.createDataFrame(left_rows, "k bigint, v bigint")
    right = spark.createDataFrame(right_rows, "k bigint, v bigint")
    joined = sorted((tuple(r) for r in join_null_safe(left, right, ["k"], left_prefix="l_", right_prefix="r_").collect()), key=repr)
    co = cogroup({"a": left, "b": right}, ["k"])
    exploded = (
        co.select("k", F.explode("a").alias("a"), "b")
        .select("k", "a", F.explode("b").alias("b"))
        .select("k", F.col("a.v").alias("l_v"), F.col("b.v").alias("r_v"))
    )
    assert joined == sorted((tuple(r) for r in exploded.collect()), key=repr)


def test_group_sum_keeps_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 5)], "k string, x bigint")
    got = {r["k"]: r["s"] for r in group_sum(df, ["k"], {"s": "x"}).collect()}
    assert got == {None: 3, "a": 5}


def test_filters_exact_and_missing_column(spark):
    df = spark.createDataFrame(
        [("Europe",), ("europe",), ("Europe ",), (None,), ("Asia",)], "continent_exp string"
    )
    assert filter_equals(df, "continent_exp", "Europe").count() == 1
    assert filter_in(df, "continent_exp", ["Europe", "Asia"]).count() == 2
    assert filter_equals(df.select(F.lit(1).alias("x")), "continent_exp", "Europe").count() == 0
    branches = split_by_value(df, "continent_exp", ["Europe", "Asia", "Other"])
    assert {k: v.count() for k, v in branches.items()} == {"Europe": 1, "Asia": 1, "Other": 0}
    assert tag_branches(df, "continent_exp", ["Europe", "Asia"]).columns == ["branch", "continent_exp"]


def test_clean_records_rules(spark):
    df = spark.createDataFrame(
        [(None, "", "", None, None), (2020, " ", "gbr", -3, 4), (0, "03", "GBR", 1, None)],
        "year bigint, month string, country_territory_code string, cases bigint, deaths bigint",
    )
    got = [tuple(r) for r in clean_records(df).collect()]
    assert got == [(0, None, None, 0, 0), (2020, " ", "gbr", -3, 4), (0, "03", "GBR", 1, 0)]


def test_clean_records_needs_every_column(spark):
    df = spark.createDataFrame([(1, "3", "GBR", 4)], "year bigint, month string, country_territory_code string, deaths bigint")
    with pytest.raises(ValueError):
        clean_records(df)


def test_numeric_month_zero_becomes_null(spark):
    df = spark.createDataFrame([(0,), (3,)], "month int")
    assert [r[0] for r in df.select(null_if_blank("month", df.schema["month"].dataType)).collect()] == [None, 3]


def test_comparison_plan_one_scan_one_exchange(spark, data_root):
    d = f"{data_root}/sf0.001"
    df = comparison.gbr_nld_comparison(spark, d)
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [In(country_territory_code, [GBR,NLD])]" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for unused in ("area_name", "notification_rate", "geo_id"):
        assert unused not in read_schema


@settings(max_examples=4, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([2020, None, 0]),
            st.sampled_from(["3", "03", "", None]),
            st.sampled_from(["GBR", "NLD", "gbr", "", None]),
            st.one_of(st.none(), st.integers(-5, 20)),
        ),
        max_size=25,
    )
)
def test_one_aggregation_equals_join_form(spark, rows):
    df = spark.createDataFrame(
        [(y, m, c, x, x) for y, m, c, x in rows],
        "year bigint, month string, country_territory_code string, cases bigint, deaths bigint",
    )
    fast = sorted((tuple(r) for r in comparison.compare_codes(df).collect()), key=repr)
    totals = comparison.monthly_code_totals(df, ["GBR", "NLD"])
    gb = totals.where("country_territory_code = 'GBR'").drop("country_territory_code")
    nl = totals.where("country_territory_code = 'NLD'").drop("country_territory_code")
    slow = join_null_safe(gb, nl, ["year", "month"], left_prefix="gb_", right_prefix="nl_").select(
        "year", "month", "gb_sum_cases", "gb_sum_deaths", "nl_sum_cases", "nl_sum_deaths"
    )
    assert fast == sorted((tuple(r) for r in slow.collect()), key=repr)


def test_partitioning_changes_nothing(spark, scratch):
    rows = [
        raw_row(record_id=i, year=2020, month=str(1 + i % 3), country_territory_code=["GBR", "NLD"][i % 2],
                continent_exp="Europe", cases=i, deaths=1, date_rep=dt.date(2020, 1 + i % 3, 1))
        for i in range(60)
    ]
    write_table(scratch, "case_reports", rows, RAW_ARROW)
    df = spark.read.parquet(f"{scratch}/case_reports.parquet")
    a = sorted((tuple(r) for r in comparison.compare_codes(df).collect()), key=repr)
    b = sorted((tuple(r) for r in comparison.compare_codes(df.repartition(7)).collect()), key=repr)
    assert a == b and len(a) == 3


def test_project_columns_renames_and_checks(spark):
    from epitally.operators.selection import preview_rows, project_columns

    df = spark.createDataFrame([(3, "a"), (1, "b"), (2, "c")], "x bigint, y string")
    assert project_columns(df, {"z": "x"}).columns == ["z"]
    with pytest.raises(ValueError):
        project_columns(df, ["missing"])
    assert [r[0] for r in preview_rows(df, 2, ["x"]).collect()] == [1, 2]


def test_cogroup_tagged_equals_cogroup(spark):
    from epitally.operators.relational import cogroup_tagged

    left, right = _kv(spark, [1, 1, None, 2]), _kv(spark, [1, None, 3])
    a = cogroup({"a": left, "b": right}, ["k"])
    tagged = left.withColumn("t", F.lit("a")).unionByName(right.withColumn("t", F.lit("b")))
    b = cogroup_tagged(tagged, ["k"], "t", ["a", "b"])

    def norm(df):
        return sorted(
            ((r["k"], sorted(tuple(x) for x in r["a"]), sorted(tuple(x) for x in r["b"])) for r in df.collect()),
            key=repr,
        )

    assert norm(a) == norm(b)


def test_overlap_check_normalizes_paths(spark, scratch):
    from epitally.sources.sinks import check_disjoint

    check_disjoint(spark, [f"{scratch}/in"], f"{scratch}/input2")
    for out in (f"{scratch}/in/", f"file:{scratch}/in", f"{scratch}/in/x/../y", f"{scratch}"):
        with pytest.raises(ValueError):
            check_disjoint(spark, [f"{scratch}/in"], out)
