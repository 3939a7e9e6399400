"""The leaders job on the shared order and event tables.

Orders per nation and day, and events per user and day, are keyed daily
series like the case reports, so the same fill, smoothing, scoring and
ranking apply unchanged; the user series has an integer key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesrank.operators import trend
from seriesrank.plans import leaders
from seriesrank.sources.tables import read_table

SCORED_COLUMNS = ("day", "cases", "imputed", "mov_average", "perc_increase")


def nation_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per nation name and calendar day, for orders that match a customer and a nation.

    Orders are counted per customer and day before they meet the customers,
    so a customer with very many orders joins with one row for each day.
    """
    orders = read_table(spark, folder, "orders").where(F.col("o_orderdate").isNotNull())
    customer = read_table(spark, folder, "customer")
    nation = read_table(spark, folder, "nation")
    counts = orders.groupBy("o_custkey", F.to_date("o_orderdate").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    joined = counts.join(customer, counts.o_custkey == customer.c_custkey).join(
        nation, customer.c_nationkey == nation.n_nationkey
    )
    return joined.groupBy(F.col("n_name").alias("country"), "day").agg(F.sum("orders").cast("double").alias("cases"))


def user_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows per user and calendar day; repeated rows each count."""
    events = read_table(spark, folder, "events").where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return events.groupBy("user_id", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).cast("double").alias("cases"))


def nation_series_statistics(spark: SparkSession, folder: str) -> DataFrame:
    scored = trend.series_statistics(nation_reports(spark, folder))
    return scored.select("country", *SCORED_COLUMNS)


def nation_daily_top_ten(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    ranked = leaders.daily_top_k(nation_reports(spark, folder), k)
    return ranked.select("day", "rank", "country", "perc_increase")


def user_series_statistics(spark: SparkSession, folder: str) -> DataFrame:
    scored = trend.series_statistics(user_reports(spark, folder), key="user_id")
    return scored.select("user_id", *SCORED_COLUMNS)


def user_daily_top_ten(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    ranked = leaders.daily_top_k(user_reports(spark, folder), k, key="user_id")
    return ranked.select("day", "rank", "user_id", "perc_increase")
