"""Hand-written values for dates, numbers, order, limits and orders per nation."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seriesrank.functions.dates import format_day, parse_day
from seriesrank.functions.numbers import parse_number
from seriesrank.operators.ordering import top_n
from seriesrank.plans import case_reports as cr
from seriesrank.plans import shared_tables as st
from tests.support import table_dir
from tests.test_plans import plan_text


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia", "America/New_York"])
def test_days_do_not_depend_on_the_time_zone(spark, zone):
    # 30 December 2011 was skipped by clocks in Apia.
    texts = ["30/12/2011", "2011-12-30", "31/02/2021", "4/3/2021", "30/12/2011\n", "01/01/0000", None]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_day("t").alias("d"))
        got = [r[0] for r in df.select(format_day("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2011-12-30", "2011-12-30", None, None, None, None, None]


def test_numbers_with_anything_around_them_are_rejected(spark):
    df = spark.createDataFrame([(t,) for t in ["17", "-3.5", "17\n", " 17", "1e3", ""]], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [17.0, -3.5, None, None, None, None]


def test_large_top_n_is_bounded_in_every_task(spark):
    top = top_n(spark.range(20000, numPartitions=4), 5000, [F.col("id").desc()])
    assert "TakeOrderedAndProject" in plan_text(top)
    rows = top.orderBy("rank").collect()
    assert len(rows) == 5000 and (rows[0]["id"], rows[-1]["id"], rows[-1]["rank"]) == (19999, 15000, 5000)


def test_sorted_reports_come_back_in_order(spark):
    rows = [r["seq"] for r in cr.sort_by_day(spark, table_dir("sf0.001")).collect()]
    assert rows == list(range(1, len(rows) + 1))


def test_all_territories_are_kept_unless_a_number_is_given(spark):
    folder = table_dir("sf0.001")
    assert cr.preprocess(spark, folder).count() == cr.clean_reports(spark, folder).count()


def test_orders_are_counted_per_nation_and_day(spark, scratch):
    day = dt.datetime(2020, 3, 1)
    tables = {
        "orders": ([(1, day), (1, day), (2, day), (3, day), (9, day), (1, None)], "o_custkey bigint, o_orderdate timestamp"),
        "customer": ([(1, 7), (2, 7), (3, 8)], "c_custkey bigint, c_nationkey bigint"),
        "nation": ([(7, "ALBA"), (8, "BOREA")], "n_nationkey bigint, n_name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    reports = st.nation_reports(spark, scratch)
    assert sorted(tuple(r) for r in reports.collect()) == [("ALBA", day.date(), 3.0), ("BOREA", day.date(), 1.0)]
    optimized = reports._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.find("Aggregate [o_custkey") > optimized.find("Join Inner")
