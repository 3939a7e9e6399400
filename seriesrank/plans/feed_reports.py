"""Jobs over the reporting service's feed; each takes ``(spark, folder)`` and reads ``case_feed.parquet``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesrank.operators import feed, outlook
from seriesrank.operators.ranking import ranking_order, with_rounded_score
from seriesrank.operators.trend import series_statistics
from seriesrank.plans import case_reports
from seriesrank.sources.scratch import fresh_folder
from seriesrank.sources.tables import read_table


def reconcile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Reports that are missing or different in the delivered files or in the feed."""
    events = read_table(spark, folder, "case_feed")
    return feed.reconcile(case_reports.clean_reports(spark, folder), feed.daily_feed_reports(events))


def nowcast_recent_days(spark: SparkSession, folder: str) -> DataFrame:
    """Final counts of recent days estimated while late reports are missing."""
    return outlook.nowcast_days(feed.distinct_events(read_table(spark, folder, "case_feed")))


def first_publication(received_at: str = "received_at") -> Column:
    """The first day of the month (UTC) after an event came in."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(received_at) / 86_400_000_000).cast("int"))
    return F.add_months(F.trunc(day, "month"), 1)


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` applied to ``value``, which is computed once even if ``then`` uses it for every entry of an array."""
    return F.transform(F.array(value), then)[0]


def _last_day(reports: Column, until: Column) -> Column:
    return F.array_max(F.transform(F.filter(reports, lambda r: r["day"] <= until), lambda r: r["day"]))


def revised_stretches(arrived: DataFrame) -> DataFrame:
    """The reports needed to score what each publication revises: ``series, day, cases``.

    ``arrived`` has the counts by ``country, day, known_from``. Nothing before the report that
    precedes a territory's earliest new count can change, so ``series.from_day``, the day after that report, is
    the first one to score anew (null: all). A score needs the filled values of the seven days before it, so
    earlier reports are included back to one that reaches them. A territory's counts, at most one for
    each day and month of arrival, are looked through as an array.
    """

    def stretch(known: Column, before: Column) -> Column:
        def near(low: Column) -> Column:
            return F.filter(known, lambda r: low.isNull() | (r["day"] >= low))

        reports = _with(_with(F.date_sub(before, 6), lambda reach: _last_day(known, reach)), near)
        return F.struct(F.date_add(before, 1).alias("from_day"), reports.alias("reports"))

    known = F.filter("counts", lambda r: r["known_from"] <= F.col("published"))
    revised = _with(
        known, lambda known: _with(_last_day(known, F.date_sub("first_new", 1)), lambda before: stretch(known, before))
    )
    news = F.collect_list(F.struct("known_from", "first_new"))
    months = arrived.groupBy("country", "known_from").agg(
        F.min("day").alias("first_new"), F.collect_list(F.struct("day", "known_from", "cases")).alias("counts")
    )
    return (
        months.groupBy("country")
        .agg(F.flatten(F.collect_list("counts")).alias("counts"), news.alias("news"))
        .select("country", "counts", F.inline("news").alias("published", "first_new"))
        .select("country", "published", revised.alias("revised"))
        .select(F.struct("published", "country", "revised.from_day").alias("series"), F.inline("revised.reports"))
        .repartition("series")
        .groupBy("series", "day")
        .agg(F.sum("cases").alias("cases"))
    )


def common_intervals(arrived: DataFrame, last: Column) -> DataFrame:
    """The common interval of every publication up to ``last``: ``published, start, end``."""
    so_far = Window.partitionBy("country").orderBy("known_from")
    ranges = arrived.groupBy("country", "known_from").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return (
        ranges.select(
            F.min("first_day").over(so_far).alias("first_day"),
            F.max("last_day").over(so_far).alias("last_day"),
            "known_from",
            F.add_months(F.lead("known_from").over(so_far), -1).alias("until"),
        )
        .select(months_between("known_from", F.coalesce("until", last)).alias("published"), "first_day", "last_day")
        .groupBy("published")
        .agg(F.max("first_day").alias("start"), F.min("last_day").alias("end"))
    )


def months_between(first: str, last: Column) -> Column:
    """One row for every month from ``first`` to ``last``."""
    return F.explode(F.sequence(F.col(first), last, F.expr("interval 1 month")))


def monthly_rankings(events: DataFrame, k: int = 10) -> DataFrame:
    """The daily top ``k`` as known at the start of every month (UTC): ``published, day, top_ten``.

    ``events`` holds each event once. The first publication follows the first
    event, the last one the last event. The counts are summed by territory, day and month of
    arrival and stored once. A publication scores only the days that its new counts can change; every score
    holds until a later publication replaces it. Of the scores that hold for the same
    publications, only the best ``k`` of a day can be ranked, so only those are repeated for each publication.
    """
    spark, folder = events.sparkSession, fresh_folder(events.sparkSession, "arrived-reports")
    known_from = first_publication().alias("known_from")
    counts = events.groupBy("country", F.col("report_day").alias("day"), known_from).agg(F.sum("cases").alias("cases"))
    counts.where("known_from is not null").write.parquet(folder)
    arrived = spark.read.parquet(folder)
    last = arrived.select(F.max("known_from")).scalar()

    scored = series_statistics(revised_stretches(arrived), key="series").where(
        "series.from_day is null or day >= series.from_day"
    )
    versions = Window.partitionBy("country", "day").orderBy("published")
    held = scored.select("series.published", "series.country", "day", "perc_increase").withColumn(
        "until", F.coalesce(F.add_months(F.lead("published").over(versions), -1), last)
    )
    order = ranking_order("country")
    rank = F.row_number()
    best = with_rounded_score(held, "perc_increase").withColumn("rank", rank.over(Window.partitionBy("day", "published", "until").orderBy(*order)))
    repeated = (
        best.where(F.col("rank") <= k)
        .select(months_between("published", F.col("until")).alias("published"), "country", "day", "perc_increase")
        .join(common_intervals(arrived, last), "published")
        .where("day >= start and day < end")
    )
    ranked = (
        with_rounded_score(repeated, "perc_increase")
        .withColumn("rank", rank.over(Window.partitionBy("published", "day").orderBy(*order)))
        .where(F.col("rank") <= k)
    )
    listed = F.array_sort(F.collect_list(F.struct("rank", "country")))
    return ranked.groupBy("published", "day").agg(F.transform(listed, lambda entry: entry["country"]).alias("top_ten"))


def compare_publications(rankings: DataFrame, last: DataFrame) -> DataFrame:
    """What each publication changes in the one a month earlier, up to the month in the one-row table ``last``."""
    before = rankings.select(F.add_months("published", 1).alias("published"), "day", F.col("top_ten").alias("before"))
    both = rankings.join(before, ["published", "day"], "full_outer").where(F.col("published") <= last.scalar())
    status = F.when(F.col("before").isNull(), "new").when(F.col("top_ten").isNull(), "withdrawn").otherwise("changed")
    return both.where("not (top_ten <=> before)").select("published", "day", status.alias("status"), "top_ten")


def ranking_revisions(spark: SparkSession, folder: str, rankings_path: str | None = None) -> DataFrame:
    """How each monthly publication of the feed's rankings revises the one before.

    The full rankings of every publication are stored at ``rankings_path``, by
    default a fresh folder in the shared checkpoint folder, one partition each.
    """
    path = rankings_path or fresh_folder(spark, "monthly-rankings")
    events = feed.distinct_events(read_table(spark, folder, "case_feed"))
    monthly_rankings(events).write.partitionBy("published").parquet(path)
    last = events.select(F.max(first_publication()))
    return compare_publications(spark.read.schema("day date, top_ten array<string>, published date").parquet(path), last)
