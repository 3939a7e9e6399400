"""The reporting service's feed as tables: its daily reports and how they compare with delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECIMALS = 6


def distinct_events(feed: DataFrame) -> DataFrame:
    """Events with a territory and a day, re-sent ones once."""
    named = feed.where("country is not null and report_day is not null")
    return named.select("event_id", "received_at", "country", "report_day", "cases").dropDuplicates(["event_id"])


def daily_feed_reports(feed: DataFrame) -> DataFrame:
    """The feed's counts summed by territory and day."""
    return distinct_events(feed).groupBy("country", F.col("report_day").alias("day")).agg(F.sum("cases").alias("cases"))


def reconcile(files: DataFrame, feed: DataFrame, decimals: int = DECIMALS) -> DataFrame:
    """Set the daily reports of two sources side by side, with a ``status`` for every territory and day.

    ``only_file`` and ``only_feed`` have no report on the other side; ``same``
    values are both null or equal after rounding, others are ``different``.
    Both sides are grouped by territory and day already, so the join moves no rows.
    """

    def side(reports: DataFrame, name: str) -> DataFrame:
        return reports.select("country", "day", F.col("cases").alias(f"{name}_cases"), F.lit(True).alias(f"in_{name}"))

    both = side(files, "file").join(side(feed, "feed"), ["country", "day"], "full_outer")
    equal = F.round("file_cases", decimals).eqNullSafe(F.round("feed_cases", decimals))
    status = (
        F.when(F.col("in_feed").isNull(), "only_file")
        .when(F.col("in_file").isNull(), "only_feed")
        .when(equal, "same")
        .otherwise("different")
    )
    return both.select("country", "day", "file_cases", "feed_cases", status.alias("status"))
