"""Report events from a reporting service, summed and ranked as they arrive.

Events (``event_id``, ``received_at``, ``country``, ``report_day``,
``cases``, ``note``) land as files in a folder, in arrival order. A re-sent
event carries the same ``event_id`` and counts once however late it comes;
late events count too, so no watermark cuts state off.

Three continuous jobs:

* daily reports: one summed row per territory and day;
* date ranges: each territory's first and last report day;
* daily rankings: the daily top ten, published anew after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from seriesrank.plans.leaders import daily_leaders
from seriesrank.sources.tables import task_count
from seriesrank.streaming.updates import BATCH, latest_rows, updates_writer, write_batch

FEED_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("country", StringType(), True),
        StructField("report_day", DateType(), True),
        StructField("cases", DoubleType(), True),
        StructField("note", StringType(), True),
    ]
)


def feed_events(spark: SparkSession, source_folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of events with a territory and a day; the long notes are not read."""
    events = (
        spark.readStream.schema(FEED_SCHEMA)
        .options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
        .parquet(source_folder)
    )
    return events.select("event_id", "country", "report_day", "cases").where(
        F.col("country").isNotNull() & F.col("report_day").isNotNull()
    )


def daily_report_updates(spark: SparkSession, source_folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming daily sums: re-sent events dropped by ``event_id``, then summed per territory and day."""
    events = feed_events(spark, source_folder, max_files_per_trigger).dropDuplicates(["event_id"])
    return events.groupBy("country", F.col("report_day").alias("day")).agg(F.sum("cases").alias("cases"))


def date_range_updates(spark: SparkSession, source_folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming first and last report day per territory; re-sent events cannot change them."""
    events = feed_events(spark, source_folder, max_files_per_trigger)
    return events.groupBy("country").agg(F.min("report_day").alias("first_day"), F.max("report_day").alias("last_day"))


def _start(updates: DataFrame, sink, checkpoint_path: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = updates.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_daily_reports(
    spark: SparkSession,
    source_folder: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the feed's daily reports table at ``table_path`` current."""
    updates = daily_report_updates(spark, source_folder, max_files_per_trigger)
    return _start(updates, updates_writer(table_path), checkpoint_path, available_now, processing_time)


def start_date_ranges(
    spark: SparkSession,
    source_folder: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each territory's first and last report day at ``table_path`` current."""
    updates = date_range_updates(spark, source_folder, max_files_per_trigger)
    return _start(updates, updates_writer(table_path), checkpoint_path, available_now, processing_time)


def start_daily_rankings(
    spark: SparkSession,
    source_folder: str,
    table_folder: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    fill: str = "share",
    k: int = 10,
) -> StreamingQuery:
    """Keep the daily reports current under ``table_folder`` and publish the daily top ten after every micro-batch.

    A late event can change the ranking of many days and the period that all
    territories report in, so each publication ranks the daily reports anew. They hold one row for each territory
    and day, however many events came in. Earlier publications stay readable by their ``batch_id``.
    """
    base = table_folder.rstrip("/")

    def publish(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, f"{base}/reports", batch_id)
        # Each task ranks the series of about as many updates, however long the feed has run.
        tasks = task_count(spark.read.parquet(f"{base}/reports"))
        reports = current_daily_reports(spark, f"{base}/reports").repartition(tasks, "country")
        write_batch(daily_leaders(reports, k, fill=fill), f"{base}/rankings", batch_id)

    updates = daily_report_updates(spark, source_folder, max_files_per_trigger)
    return _start(updates, publish, checkpoint_path, available_now, processing_time)


def current_daily_reports(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_rows(spark, table_path, ["country", "day"])


def current_date_ranges(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_rows(spark, table_path, ["country"])


def current_rankings(spark: SparkSession, table_folder: str) -> DataFrame:
    """The daily top ten as last published."""
    rankings = spark.read.parquet(f"{table_folder.rstrip('/')}/rankings")
    last = rankings.agg(F.max(BATCH)).first()[0]
    return rankings.where(F.col(BATCH) == last).drop(BATCH)
