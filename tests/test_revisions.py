"""Monthly publications of the feed's rankings against the rankings of the events known by then."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seriesrank.operators import feed
from seriesrank.plans import feed_reports, leaders
from seriesrank.sources.tables import read_table
from seriesrank.streaming.feed_sql import STREAM_DAILY_TOP_TEN
from tests.support import duck_rows, table_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revisions_lead_to_the_final_rankings(spark, scale, scratch):
    folder = table_dir(scale)
    rows = feed_reports.ranking_revisions(spark, folder, f"{scratch}/rankings").collect()
    state = {}
    for r in sorted(rows, key=lambda r: r.published):
        assert (r.status == "new") == (r.day not in state)
        assert state.get(r.day) != r.top_ten
        if r.status == "withdrawn":
            del state[r.day]
        else:
            state[r.day] = r.top_ten
    _, expected = duck_rows(folder, STREAM_DAILY_TOP_TEN)
    assert state == {day: list(names) for day, names in expected}

    moment = dt.datetime(2021, 9, 1, tzinfo=dt.timezone.utc)
    known = feed.distinct_events(read_table(spark, folder, "case_feed")).where(F.col("received_at") < F.lit(moment))
    stored = spark.read.parquet(f"{scratch}/rankings").where(F.col("published") == F.lit(moment.date()))
    by_then = leaders.daily_leaders(feed.daily_feed_reports(known)).collect()
    assert sorted((r.day, r.top_ten) for r in stored.collect()) == sorted((r.day, r.top_ten) for r in by_then)


def test_publications_score_only_what_new_reports_can_change(spark):
    """Made-up events: two years of daily counts, some of them months late."""
    start = dt.date(2020, 1, 1)
    rows = []
    for country in range(12):
        for i in range(country % 3, 700 - country):
            day = start + dt.timedelta(i)
            late = 75 if (i + country) % 97 == 0 else 1
            received = dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc) + dt.timedelta(late)
            rows.append((len(rows), received, f"T{country:02}", day, float((i * (country + 3)) % 41)))
    schema = "event_id long, received_at timestamp, country string, report_day date, cases double"
    events = spark.createDataFrame(rows, schema).localCheckpoint()
    month = feed_reports.first_publication().alias("known_from")
    arrived = events.groupBy("country", F.col("report_day").alias("day"), month).agg(F.sum("cases").alias("cases"))
    assert feed_reports.revised_stretches(arrived).count() < 4 * len(rows)

    published = feed_reports.monthly_rankings(events).collect()
    for moment in (dt.date(2020, 4, 1), dt.date(2021, 2, 1), max(r.published for r in published)):
        known = events.where(F.col("received_at") < F.lit(dt.datetime(*moment.timetuple()[:3], tzinfo=dt.timezone.utc)))
        by_then = leaders.daily_leaders(feed.daily_feed_reports(known)).collect()
        assert sorted((r.day, r.top_ten) for r in published if r.published == moment) == sorted(map(tuple, by_then))
