"""Edge cases: bad text, duplicates, nulls, disjoint ranges, odd keys, time zones and empty input.

All report lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from seriesrank.operators import coverage, gaps, prepare, trend
from seriesrank.plans import leaders
from seriesrank.sources.summary import read_summary, write_summary
from seriesrank.sources.views import query_view

D = dt.date
SCHEMA = "country string, day date, cases double"
HEADER = ["dateRep", "day", "month", "year", "cases", "deaths", "country", "geoId", "countryTerritoryCode",
          "popData2019", "continentExp", "Cumulative_number"]


def line(source, no, date, cases, country):
    return (source, no, date, None, None, None, cases, None, country, None, None, None, None, None)


def header(source):
    return (source, 1, *HEADER)


def test_first_keys_limits(spark):
    reports = spark.createDataFrame(
        [("b", D(2020, 1, 1), 1.0), ("a", D(2020, 1, 1), 1.0), ("B", D(2020, 1, 1), 1.0), (None, D(2020, 1, 1), 1.0)],
        SCHEMA,
    )
    assert prepare.first_keys(reports, 0).count() == 0
    assert [r["country"] for r in prepare.first_keys(reports, 2).orderBy("rank").collect()] == ["B", "a"]
    assert prepare.first_keys(reports, 10).count() == 3


def test_result_independent_of_row_order_and_partitioning(spark):
    rows = [("Alba", D(2020, 1, 30) + dt.timedelta(days=i), float((i * 7) % 5)) for i in range(0, 20, 2)]
    rows += [("Borea", D(2020, 1, 28) + dt.timedelta(days=i), float(i)) for i in range(0, 20, 3)]
    ordered = spark.createDataFrame(rows, SCHEMA)
    shuffled = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(7)
    a = sorted(leaders.daily_leaders(ordered).collect())
    b = sorted(leaders.daily_leaders(shuffled).collect())
    assert a == b and a


def test_single_report_key_and_disjoint_ranges(spark):
    single = spark.createDataFrame([("Alba", D(2020, 1, 1), 4.0)], SCHEMA)
    scored = trend.series_statistics(single).collect()
    assert len(scored) == 1 and scored[0]["perc_increase"] == 0.0
    assert leaders.daily_leaders(single).count() == 0
    disjoint = spark.createDataFrame(
        [("Alba", D(2020, 1, 1), 1.0), ("Alba", D(2020, 1, 2), 2.0), ("Borea", D(2020, 2, 1), 1.0), ("Borea", D(2020, 2, 2), 5.0)],
        SCHEMA,
    )
    interval = coverage.reporting_interval(coverage.key_ranges(disjoint)).collect()[0]
    assert interval["days"] == 0
    assert leaders.daily_leaders(disjoint).count() == 0
    span = {r["day"]: r["top_ten"] for r in leaders.daily_leaders(disjoint, interval="span").collect()}
    assert span == {D(2020, 1, 1): ["Alba"], D(2020, 1, 2): ["Alba"], D(2020, 2, 1): ["Borea"], D(2020, 2, 2): ["Borea"]}


def test_keys_with_quotes_are_data(spark):
    keys = ["Val_d'Or", "Back`tick", 'Dou"ble']
    reports = spark.createDataFrame([(k, D(2020, 1, 1), float(i)) for i, k in enumerate(keys)], SCHEMA)
    for i, k in enumerate(keys):
        got = query_view(reports, "reports", "SELECT day, cases FROM reports WHERE country = :k", {"k": k}).collect()
        assert [r["cases"] for r in got] == [float(i)]
        assert prepare.select_series(reports, k).count() == 1


def test_days_independent_of_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
        reports = spark.createDataFrame([("Alba", D(2020, 10, 20), 1.0), ("Alba", D(2020, 10, 30), 11.0)], SCHEMA)
        filled = [r["day"] for r in gaps.fill_missing_days(reports).orderBy("day").collect()]
        assert filled == [D(2020, 10, 20) + dt.timedelta(days=i) for i in range(11)]
        spine = coverage.day_spine(coverage.reporting_interval(coverage.key_ranges(reports)), "span")
        assert spine.count() == 11
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_summary_overwrite_replaces_and_default_refuses(spark, scratch):
    path = os.path.join(scratch, "summary")
    first = spark.createDataFrame([(5, 2)], "dataset_size bigint, country_count bigint")
    second = spark.createDataFrame([(7, 3)], "dataset_size bigint, country_count bigint")
    write_summary(first, path)
    write_summary(second, path, mode="overwrite")
    assert [tuple(r) for r in read_summary(spark, path).collect()] == [(7, 3)]
    with pytest.raises(Exception):
        write_summary(first, path)


def test_empty_input_gives_empty_outputs_with_schemas(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert leaders.daily_leaders(empty).count() == 0
    assert leaders.daily_leaders(empty).columns == ["day", "top_ten"]
    interval = coverage.reporting_interval(coverage.key_ranges(empty)).collect()
    assert [tuple(r) for r in interval] == [(None, None, 0)]
    assert gaps.fill_missing_days(empty).count() == 0
    assert prepare.dataset_size(empty).collect()[0]["dataset_size"] == 0
