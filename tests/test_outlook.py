"""Forecasts and nowcasts use nothing that was known later, and are worth more than no estimate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from seriesrank.operators import bulletins, feed, outlook
from seriesrank.plans import case_reports as cr
from seriesrank.sources.tables import read_table
from tests.support import table_dir

D = dt.date


def test_a_forecast_follows_half_the_trend(spark):
    weeks = [(D(2020, 3, 2), 10.0), (D(2020, 3, 10), 20.0), (D(2020, 3, 22), 34.0), (D(2020, 3, 25), None), (D(2020, 4, 8), 50.0)]
    reports = spark.createDataFrame([("Alba", *week) for week in weeks], "country string, day date, cases double")
    found = sorted(tuple(r) for r in outlook.forecast_weeks(reports).collect())
    assert found == [
        ("Alba", D(2020, 3, 9), 10.0, 10.0, 20.0),
        ("Alba", D(2020, 3, 16), 20.0, 25.0, 34.0),
        ("Alba", D(2020, 3, 23), 34.0, 40.0, None),
        ("Alba", D(2020, 4, 13), 50.0, 50.0, None),
    ]


def test_forecasts_ignore_later_days_and_beat_the_week_before(spark):
    reports = cr.clean_reports(spark, table_dir("sf0.01")).cache()
    monday = D(2021, 5, 3)
    everything = {(r.country, r.week): r for r in outlook.forecast_weeks(reports).collect()}
    earlier = {(r.country, r.week): r for r in outlook.forecast_weeks(reports.where(F.col("day") < F.lit(monday))).collect()}
    assert earlier
    assert all(everything[key].forecast == r.forecast for key, r in earlier.items())
    judged = [r for r in everything.values() if r.actual_cases is not None]
    assert sum(abs(r.forecast - r.actual_cases) for r in judged) < 0.95 * sum(abs(r.previous_cases - r.actual_cases) for r in judged)


def test_nowcasts_ignore_later_events_and_beat_the_known_counts(spark):
    events = feed.distinct_events(read_table(spark, table_dir("sf0.01"), "case_feed")).cache()
    rows = {(r.day, r.age): r for r in outlook.nowcast_days(events).collect()}
    moment = dt.datetime(2021, 6, 1, tzinfo=dt.timezone.utc)
    known = outlook.nowcast_days(events.where(F.col("received_at") < F.lit(moment))).collect()
    by_then = [r for r in known if r.day + dt.timedelta(days=r.age) <= moment.date()]
    assert len(by_then) > 5000
    for r in by_then:
        whole = rows[(r.day, r.age)]
        assert abs(whole.known_cases - r.known_cases) < 1e-6 and abs(whole.nowcast - r.nowcast) < 1e-6

    def error(name):
        return sum((getattr(r, name) - r.final_cases) ** 2 for r in rows.values())

    assert error("nowcast") < 0.6 * error("known_cases")
    for age in range(1, 15):
        total = {name: sum(getattr(r, name) for (_, a), r in rows.items() if a == age) for name in ("known_cases", "nowcast", "final_cases")}
        assert abs(total["nowcast"] - total["final_cases"]) < 0.2 * abs(total["known_cases"] - total["final_cases"])


def test_incidence_counts_calendar_days(spark):
    days = [(D(2020, 3, 1), 10.0), (D(2020, 3, 14), 5.0), (D(2020, 3, 15), None), (D(2020, 4, 1), None)]
    reports = spark.createDataFrame([("Alba", *day) for day in days] + [("Borea", D(2020, 3, 1), 1.0)], "country string, day date, cases double")
    people = spark.createDataFrame([("Alba", 50_000.0)], "country string, population double")
    found = {(r.country, r.day): (r.cases_in_window, r.incidence) for r in bulletins.incidence(reports, people).collect()}
    assert found == {
        ("Alba", D(2020, 3, 1)): (10.0, 20.0),
        ("Alba", D(2020, 3, 14)): (15.0, 30.0),
        ("Alba", D(2020, 3, 15)): (5.0, 10.0),
        ("Alba", D(2020, 4, 1)): (None, None),
        ("Borea", D(2020, 3, 1)): (1.0, None),
    }
