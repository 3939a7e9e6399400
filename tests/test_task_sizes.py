"""Shares of tasks and sort orders that must not grow with the tables, on small made-up reports."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from seriesrank.operators import ordering, ranking
from seriesrank.sources import tables
from seriesrank.streaming import feed_stream
from tests.test_streaming import FEED_SCHEMA, deliver, feed_rows


@pytest.fixture()
def three_rows_per_task(monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 3)


def test_the_stream_ranks_with_more_tasks_when_there_are_more_updates(spark, scratch, monkeypatch, three_rows_per_task):
    source, tasks = os.path.join(scratch, "in"), []
    deliver(spark, feed_rows(1, dt.date(2020, 3, 2), [(f"K{n}", 1.0) for n in range(60)]), FEED_SCHEMA, source)
    rank = feed_stream.daily_leaders

    def counted(reports, *args, **options):
        tasks.append(reports.rdd.getNumPartitions())
        return rank(reports, *args, **options)

    monkeypatch.setattr(feed_stream, "daily_leaders", counted)
    feed_stream.start_daily_rankings(spark, source, f"{scratch}/tables", f"{scratch}/ck").awaitTermination()
    assert tasks == [20]


def test_scores_are_rounded_before_they_are_sorted(spark):
    scored = spark.createDataFrame([("Alba", dt.date(2020, 3, 1), 0.5)], "country string, day date, perc_increase double")
    plan = ranking.top_k_per_day(scored)._jdf.queryExecution().executedPlan().toString()
    sorts = [step for step in plan.splitlines() if "Sort [" in step]
    assert sorts and not any("round(" in step for step in sorts)


def test_no_reports_have_no_positions(spark):
    none = spark.createDataFrame([], "country string, day date, cases double")
    assert ordering.position_in_series(none).collect() == []
