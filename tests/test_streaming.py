"""The continuous jobs on small made-up deliveries: late copies, revisions, restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from seriesrank.plans import leaders
from seriesrank.streaming import feed_stream, state

D = dt.date
FEED_SCHEMA = "event_id bigint, received_at timestamp, country string, report_day date, cases double, note string"


def line(source, no, date, cases, country):
    return (source, no, date, None, None, None, cases, None, country, None, None, None, None, None)


def deliver(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def feed_rows(start_id, day, values):
    received = dt.datetime(2020, 3, 10, 12, 0)
    return [
        (start_id + i, received + dt.timedelta(minutes=i), country, day, cases, None)
        for i, (country, cases) in enumerate(values)
    ]


def test_feed_streams_drop_resent_events_and_accept_late_ones(spark, scratch):
    src = os.path.join(scratch, "feed")
    batch1 = feed_rows(1, D(2020, 3, 2), [("Alba", 3.0), ("Borea", 2.0), (None, 9.0)])
    batch1 += feed_rows(10, D(2020, 3, 3), [("Alba", 5.0), ("Borea", 1.0)])
    batch2 = batch1[:2] + feed_rows(20, D(2020, 3, 1), [("Alba", 1.0)])
    batch2 += feed_rows(30, D(2020, 3, 3), [("Alba", None), ("Borea", -1.0)])
    deliver(spark, batch1, FEED_SCHEMA, src)
    deliver(spark, batch2, FEED_SCHEMA, src)
    daily_t, ranges_t = os.path.join(scratch, "daily"), os.path.join(scratch, "ranges")
    feed_stream.start_daily_reports(spark, src, daily_t, os.path.join(scratch, "ck1")).awaitTermination()
    feed_stream.start_date_ranges(spark, src, ranges_t, os.path.join(scratch, "ck2")).awaitTermination()
    daily = sorted(tuple(r) for r in feed_stream.current_daily_reports(spark, daily_t).collect())
    assert daily == [
        ("Alba", D(2020, 3, 1), 1.0),
        ("Alba", D(2020, 3, 2), 3.0),
        ("Alba", D(2020, 3, 3), 5.0),
        ("Borea", D(2020, 3, 2), 2.0),
        ("Borea", D(2020, 3, 3), 0.0),
    ]
    ranges = sorted(tuple(r) for r in feed_stream.current_date_ranges(spark, ranges_t).collect())
    assert ranges == [("Alba", D(2020, 3, 1), D(2020, 3, 3)), ("Borea", D(2020, 3, 2), D(2020, 3, 3))]

    tables = os.path.join(scratch, "tables")
    feed_stream.start_daily_rankings(
        spark, src, tables, os.path.join(scratch, "ck3"), max_files_per_trigger=1
    ).awaitTermination()
    published = sorted(tuple(r) for r in feed_stream.current_rankings(spark, tables).collect())
    daily_df = spark.createDataFrame(daily, "country string, day date, cases double")
    assert published == sorted(tuple(r) for r in leaders.daily_leaders(daily_df).collect())
    assert spark.read.parquet(os.path.join(tables, "rankings")).select("batch_id").distinct().count() == 2


def test_state_settings_are_added_but_never_replaced(spark):
    names = [state.PROVIDER_KEY, *state.ROCKSDB_SETTINGS]
    before = {name: spark.conf.get(name, None) for name in names}
    chosen, other = list(state.ROCKSDB_SETTINGS)
    try:
        spark.conf.unset(other)
        spark.conf.set(chosen, "false")
        state.prefer_rocksdb_state(spark)
        assert (spark.conf.get(chosen), spark.conf.get(other)) == ("false", state.ROCKSDB_SETTINGS[other])
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
