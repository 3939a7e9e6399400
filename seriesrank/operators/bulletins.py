"""Figures that readers of case reports expect: incidence over two weeks and weekly totals by area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesrank.functions.dates import parse_day
from seriesrank.functions.numbers import parse_number
from seriesrank.operators.prepare import LINE_IDENTITY, drop_header_rows, usable_lines

WORLD = "world"


def day_number(day: str) -> Column:
    """Days since 1970, so that windows can reach back by calendar days."""
    return F.unix_date(F.col(day))


def populations(raw: DataFrame) -> DataFrame:
    """Each territory's largest positive population among its usable lines; null when it has none."""
    number = parse_number("pop_data")
    return usable_lines(raw).groupBy("country").agg(F.max(F.when(number > 0, number)).alias("population"))


def incidence(reports: DataFrame, people: DataFrame, days: int = 14, per: int = 100_000) -> DataFrame:
    """Cases of the last ``days`` calendar days for every report, and their number per ``per`` inhabitants.

    Days without a report add nothing. The sum is null when none of the
    reports has a number, and the incidence also when the population is unknown.
    """
    last_days = Window.partitionBy("country").orderBy(day_number("day")).rangeBetween(-(days - 1), 0)
    summed = reports.select("country", "day", F.sum("cases").over(last_days).alias("cases_in_window"))
    return summed.join(people, "country", "left").withColumn(
        "incidence", F.lit(float(per)) * F.col("cases_in_window") / F.col("population")
    )


def weekly_bulletin(raw: DataFrame) -> DataFrame:
    """Cases, deaths and reporting territories of every week, for each continent and the world.

    Weeks begin on Monday. ``previous_cases`` are those of the same area
    exactly one week earlier. Copies of a line count once. Lines without a continent
    count for the world alone. The lines are first summed by week and territory, so only those sums are
    grouped twice.
    """
    lines = drop_header_rows(raw).where("country is not null").select(
        *LINE_IDENTITY,
        "country",
        "continent",
        parse_day("date_rep").alias("day"),
        parse_number("cases").alias("cases"),
        parse_number("deaths").alias("deaths"),
    )
    week = F.date_sub("day", F.weekday("day")).alias("week")
    sums = [F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths")]
    by_territory = lines.dropDuplicates(LINE_IDENTITY).where("day is not null").groupBy(week, "continent", "country").agg(*sums)
    areas = by_territory.groupingSets([["week", "continent"], ["week"]], "week", "continent").agg(
        F.grouping("continent").alias("whole"), *sums, F.count_distinct("country").alias("territories")
    )
    whole = F.col("whole") == 1
    named = areas.where(whole | F.col("continent").isNotNull()).select(
        "week",
        F.when(whole, WORLD).otherwise("continent").alias("level"),
        F.when(whole, WORLD).otherwise(F.col("continent")).alias("area"),
        "cases",
        "deaths",
        "territories",
    )
    week_before = Window.partitionBy("level", "area").orderBy(day_number("week")).rangeBetween(-7, -7)
    return named.withColumn("previous_cases", F.max("cases").over(week_before))
