"""Estimates where reports are still missing: the coming week and the newest days.

Both rest only on what was known at the time, so the same rule can be judged on all past weeks and days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesrank.operators.bulletins import day_number

DAMPING = 0.5
TREND_WEEKS = 3
AGES = 14
LONGEST_DELAY = 61


def forecast_weeks(reports: DataFrame, damping: float = DAMPING, trend_weeks: int = TREND_WEEKS) -> DataFrame:
    """Forecast each territory's total for every week that follows one with a total.

    The forecast is the week before plus ``damping`` times the trend, the mean weekly rise
    over the last ``trend_weeks`` weeks with a total; counts seldom keep rising at full speed.
    """
    week = F.date_sub("day", F.weekday("day"))
    totals = (
        reports.where("cases is not null").groupBy("country", week.alias("known_week")).agg(F.sum("cases").alias("previous_cases"))
    )
    by_week = Window.partitionBy("country").orderBy(day_number("known_week"))
    recent = by_week.rangeBetween(-7 * (trend_weeks - 1), 0)
    weeks = (F.max(day_number("known_week")).over(recent) - F.min(day_number("known_week")).over(recent)) / 7
    rise = F.try_divide(F.col("previous_cases") - F.first("previous_cases").over(recent), weeks)
    return totals.select(
        "country",
        F.date_add("known_week", 7).alias("week"),
        "previous_cases",
        (F.col("previous_cases") + damping * F.coalesce(rise, F.lit(0.0))).alias("forecast"),
        F.max("previous_cases").over(by_week.rangeBetween(7, 7)).alias("actual_cases"),
    )


def nowcast_days(events: DataFrame, ages: int = AGES, longest_delay: int = LONGEST_DELAY) -> DataFrame:
    """Estimate each day's final count from what had arrived ``age`` days after it, for ages 1 to ``ages``.

    ``events`` holds each event once (``received_at, report_day, cases``). The
    counts known at every age form a triangle. From all days whose counts were
    known by then, it shows how much a count grows from one age to the next, and so which share
    of a day is still to come. That share is taken from the level of the seven
    days before, which the same growth has brought up to date, since a day's own first reports are few.

    The events are summed by day and delay first; what follows has at most
    ``longest_delay`` rows for each calendar day.
    """
    received = F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int")
    delay = F.greatest(F.least(received - day_number("report_day"), F.lit(longest_delay)), F.lit(0))
    sums = (
        events.where("report_day is not null")
        .groupBy(F.col("report_day").alias("day"), delay.alias("delay"))
        .agg(F.coalesce(F.sum("cases"), F.lit(0.0)).alias("cases"))
    )
    parts = sums.groupBy("day").agg(F.collect_list(F.struct("delay", "cases")).alias("parts"), F.sum("cases").alias("final_cases"))
    known_at = F.transform(
        F.sequence(F.lit(1), F.lit(longest_delay)),
        lambda age: F.aggregate(
            F.filter("parts", lambda part: part["delay"] < age), F.lit(0.0), lambda total, part: total + part["cases"]
        ),
    )
    grid = parts.select(
        "day", "final_cases", F.posexplode(F.concat(known_at, F.array("final_cases"))).alias("place", "known_cases")
    ).select("day", "final_cases", (F.col("place") + 1).alias("age"), "known_cases")

    ever = Window.partitionBy("day").orderBy("age")
    steps = grid.select(
        "age",
        (day_number("day") + F.col("age") + 1).alias("moment"),
        F.col("known_cases").alias("before"),
        F.lead("known_cases").over(ever).alias("after"),
    ).where("after is not null")
    seen_ages = ages + 7
    asked = grid.where(F.col("age") <= seen_ages).withColumn("moment", day_number("day") + F.col("age"))
    moments = asked.select("moment").distinct()
    questions = moments.select(
        F.explode(F.sequence(F.lit(1), F.lit(longest_delay))).alias("age"), "moment", F.lit(0.0), F.lit(0.0), F.lit(True)
    )
    so_far = Window.partitionBy("age").orderBy("moment").rangeBetween(Window.unboundedPreceding, 0)
    growth = (
        steps.withColumn("asked", F.lit(False))
        .union(questions)
        .select("age", "moment", "asked", F.sum("before").over(so_far).alias("before"), F.sum("after").over(so_far).alias("after"))
        .where("asked")
        .withColumn("growth", F.when((F.col("before") > 0) & (F.col("after") > 0), F.ln(F.col("after") / F.col("before"))).otherwise(0.0))
    )
    from_here = Window.partitionBy("moment").orderBy(F.col("age").desc())
    left = growth.select("moment", "age", F.exp(F.sum("growth").over(from_here)).alias("factor"))
    grown = asked.join(left, ["moment", "age"]).withColumn("grown", F.col("known_cases") * F.col("factor"))
    week_before = Window.partitionBy("moment").orderBy(day_number("day")).rangeBetween(-7, -1)
    level = F.coalesce(F.avg("grown").over(week_before), F.col("grown"))
    return (
        grown.withColumn("nowcast", F.col("known_cases") + (1 - 1 / F.col("factor")) * level)
        .where(F.col("age") <= ages)
        .select("day", "age", "known_cases", "nowcast", "final_cases")
    )
