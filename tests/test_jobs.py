"""Whole jobs on small made-up inputs: the CSV job, the frozen buffer, ANSI mode and skew-safe plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seriesrank.operators import coverage, prepare, ranking, trend
from seriesrank.plans import leaders
from seriesrank.plans.csv_job import run_csv_job
from seriesrank.sources.summary import read_summary
from tests.support import table_dir

D = dt.date
SCHEMA = "country string, day date, cases double"
HEADER = "dateRep,day,month,year,cases,deaths,country,geoId,countryTerritoryCode,popData2019,continentExp,Cumulative_number"


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def csv_line(day, cases, country):
    return f"{day.strftime('%d/%m/%Y')},{day.day},{day.month},{day.year},{cases},0,{country},XX,XXX,100,Europe,"


def test_csv_job_keeps_first_keys_writes_summary_and_reruns_the_same(spark, scratch):
    # Made-up deliveries: three files, each with its header; one line equal to
    # another line's text counts twice, as text files carry no line identity.
    start = D(2020, 3, 1)
    days = [start + dt.timedelta(days=i) for i in range(6)]
    files = {
        "f1.csv": [HEADER] + [csv_line(d, i + 1, "Alba") for i, d in enumerate(days)],
        "f2.csv": [HEADER] + [csv_line(d, 2 * i, "Borea") for i, d in enumerate(days) if i != 2],
        "f3.csv": [HEADER, csv_line(days[0], 5, "Zeta"), csv_line(days[0], 1, "Alba"), "31/02/2020,,,,4,,Aaa,,,,,"],
    }
    inputs = os.path.join(scratch, "in")
    write_files(inputs, files)
    summary = os.path.join(scratch, "summary")
    first = sorted(tuple(r) for r in run_csv_job(spark, inputs, 2, summary).collect())
    assert [tuple(r) for r in read_summary(spark, summary).collect()] == [(11, 2)]
    again = sorted(tuple(r) for r in run_csv_job(spark, inputs, 2, summary).collect())
    assert first == again
    assert [tuple(r) for r in read_summary(spark, summary).collect()] == [(11, 2)]
    expected = spark.createDataFrame(
        [("Alba", d, float(i + 1) + (1.0 if i == 0 else 0.0)) for i, d in enumerate(days)]
        + [("Borea", d, float(2 * i)) for i, d in enumerate(days) if i != 2],
        SCHEMA,
    )
    assert first == sorted(tuple(r) for r in leaders.daily_leaders(expected).collect())


def simulate_buffer(scores_by_day, keys, size=10):
    """The ten-slot buffer, step by step: append and sort while not full, never change once full."""
    buffer, out = [], {}
    for day in sorted(scores_by_day):
        for key in keys:
            if len(buffer) < size:
                buffer = sorted(buffer + [(key, scores_by_day[day][key])], key=lambda e: e[1])
        out[day] = [k for k, _ in buffer]
    return out


@pytest.mark.parametrize("key_count", [3, 4, 12])
def test_frozen_buffer_matches_step_by_step_simulation(spark, key_count):
    rows = []
    for k in range(key_count):
        for d in range(8):
            rows.append((f"K{k:02d}", D(2020, 1, 1) + dt.timedelta(days=d), float((k * 7 + d * 3) % 5)))
    reports = spark.createDataFrame(rows, SCHEMA)
    scored = trend.series_statistics(reports)
    interval = coverage.reporting_interval(coverage.key_ranges(reports))
    got = {r["day"]: r["top_ten"] for r in ranking.frozen_top_ten(scored, interval).collect()}
    in_interval = [r for r in scored.collect() if r["day"] < D(2020, 1, 8)]
    scores = {}
    for r in in_interval:
        scores.setdefault(r["day"], {})[r["country"]] = r["perc_increase"]
    keys = sorted({r["country"] for r in in_interval})
    assert got == simulate_buffer(scores, keys)


def test_results_do_not_depend_on_ansi_mode(spark):
    folder = table_dir("odd")
    from seriesrank.plans import case_reports as cr

    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results.append(sorted(tuple(r) for r in cr.daily_top_ten(spark, folder).collect()))
            results.append(sorted(tuple(r) for r in cr.validate_reports(spark, folder).groupBy("status").count().collect()))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_hot_key_lines_combine_before_each_shuffle(spark):
    # Made-up lines: one key holds a third of all lines, many per day.
    rows = []
    for i in range(3000):
        key = "Hot" if i % 3 == 0 else f"K{i % 50}"
        day = D(2020, 1, 1) + dt.timedelta(days=i % 30)
        rows.append(("f.csv", i, day.strftime("%d/%m/%Y"), None, None, None, "1", None, key, None, None, None, None, None))
    schema = "source_file string, line_no bigint, " + ", ".join(
        f"{c} string" for c in ["date_rep", "rep_day", "rep_month", "rep_year", "cases", "deaths", "country", "geo_id",
                                "country_code", "pop_data", "continent", "cumulative_number"]
    )
    clean = prepare.clean_reports(spark.createDataFrame(rows, schema))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_sum") == 1 and plan.count("partial_first") == 2
    hot = clean.where(F.col("country") == "Hot").agg(F.sum("cases"), F.count(F.lit(1))).collect()[0]
    assert tuple(hot) == (1000.0, 10)


def test_frozen_buffer_needs_only_the_series_of_the_first_keys(spark):
    """Made-up scores of twelve keys on three days, of which a buffer of five sees the first five keys."""
    days = [dt.date(2021, 3, d) for d in (1, 2, 3)]
    rows = [(f"k{n:02}", day, float((n * 7 + day.day * 5) % 11)) for n in range(12) for day in days]
    scored = spark.createDataFrame(rows, "country string, day date, perc_increase double")
    interval = spark.createDataFrame([(days[0], days[2], 2)], "start_day date, end_day date, days int")
    whole = ranking.frozen_top_ten(scored, interval, 5).collect()
    keys = scored.select("country").distinct()
    assert len(whole) == 2
    assert ranking.frozen_top_ten(scored.where("country < 'k05'"), interval, 5, keys=keys).collect() == whole
