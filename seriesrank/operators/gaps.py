"""Gaps in a keyed daily series and the filling that makes it dense.

All functions take clean reports with one row per key and day. A gap lies
between two consecutive report days ``d1 < d2`` of a key with
``diff = d2 - d1 > 1``; its missing days are ``d1 + 1`` to ``d2 - 1``.

Everything is one window partitioned by key and ordered by day: ``lag`` finds
the report before each report, and ``explode(sequence(...))`` emits the report
together with the missing days before it. There is no join, no union and no
list of days on the driver, and the plan does not grow with the data. A key's
rows are bounded by the days of its range, not by the size of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILL_METHODS = ("share", "spread", "zero")


def _by_key(key: str, day: str):
    return Window.partitionBy(key).orderBy(day)


def with_previous_report(reports: DataFrame, key: str = "country", day: str = "day") -> DataFrame:
    """Add ``prev_day``, the report day before each report, and ``diff = day - prev_day``."""
    w = _by_key(key, day)
    prev = F.lag(day).over(w)
    return reports.withColumn("prev_day", prev).withColumn("diff", F.datediff(F.col(day), F.col("prev_day")))


def detect_gaps(reports: DataFrame, key: str = "country", day: str = "day") -> DataFrame:
    """Reports whose next report of the same key comes more than one day later.

    Columns ``key, day, next_day, diff``. The last report of a key never
    qualifies, and values play no part.
    """
    w = _by_key(key, day)
    return (
        reports.select(key, day, F.lead(day).over(w).alias("next_day"))
        .withColumn("diff", F.datediff("next_day", day))
        .where(F.col("diff") > 1)
    )


def gap_intervals(reports: DataFrame, key: str = "country", day: str = "day") -> DataFrame:
    """One row per gap: ``gap_start``, ``gap_end`` (first and last missing day) and ``diff``."""
    return with_previous_report(reports.select(key, day), key, day).where(F.col("diff") > 1).select(
        key,
        F.date_add("prev_day", 1).alias("gap_start"),
        F.date_sub(F.col(day), 1).alias("gap_end"),
        "diff",
    )


def _gap_days(prev_day: Column, day: Column, diff: Column) -> Column:
    """The missing days before a report, or an empty list when none are missing."""
    return F.when(diff > 1, F.sequence(F.date_add(prev_day, 1), F.date_sub(day, 1))).otherwise(
        F.array().cast("array<date>")
    )


def next_report_asof(reports: DataFrame, key: str = "country", day: str = "day", value: str = "cases") -> DataFrame:
    """For each missing day, the first report after it: ``next_day``, ``next_cases``, ``diff``.

    A forward as-of match done with ``lag`` on the report itself: each report
    knows the report before it, so it owns the gap in between.
    """
    prev = with_previous_report(reports.select(key, day, value), key, day)
    return prev.where(F.col("diff") > 1).select(
        key,
        F.explode(_gap_days(F.col("prev_day"), F.col(day), F.col("diff"))).alias("missing_day"),
        F.col(day).alias("next_day"),
        F.col(value).alias("next_cases"),
        "diff",
    ).withColumnRenamed("missing_day", day)


def missing_days(reports: DataFrame, key: str = "country", day: str = "day") -> DataFrame:
    """One row per day strictly inside a key's range that has no report."""
    return next_report_asof(reports.select(key, day, F.lit(None).cast("double").alias("cases")), key, day).select(
        key, day
    )


def impute_gap_values(reports: DataFrame, key: str = "country", day: str = "day", value: str = "cases") -> DataFrame:
    """Value each missing day receives under ``share`` filling: next report / (diff + 1)."""
    return next_report_asof(reports, key, day, value).select(
        key, day, (F.col("next_cases") / (F.col("diff") + 1.0)).alias(value), "diff"
    )


def fill_missing_days(
    reports: DataFrame,
    method: str = "share",
    key: str = "country",
    day: str = "day",
    value: str = "cases",
) -> DataFrame:
    """Dense series from each key's first to its last report, with ``imputed`` flags.

    For a report closing a gap of ``diff`` days with value ``v``:

    * ``share`` gives each missing day ``v / (diff + 1)`` and the report keeps
      ``v``, so totals can grow;
    * ``spread`` gives the missing days and the report ``v / diff`` each,
      preserving totals;
    * ``zero`` gives the missing days ``0.0``.

    A null ``v`` makes its gap null. Nothing is added outside a key's range.
    """
    if method not in FILL_METHODS:
        raise ValueError(f"fill method must be one of {FILL_METHODS}, not {method!r}")
    prev = with_previous_report(reports.select(key, day, value), key, day)
    days = F.when(
        F.col("diff") > 1, F.sequence(F.date_add("prev_day", 1), F.col(day))
    ).otherwise(F.array(F.col(day)))
    exploded = prev.select(
        key,
        F.col(day).alias("__report_day"),
        F.col(value).alias("__report_value"),
        "diff",
        F.explode(days).alias(day),
    )
    imputed = F.col(day) != F.col("__report_day")
    v = F.col("__report_value")
    gap = F.col("diff") > 1
    if method == "share":
        filled = F.when(imputed, v / (F.col("diff") + 1.0)).otherwise(v)
    elif method == "spread":
        filled = F.when(gap, v / F.col("diff")).otherwise(v)
    else:
        filled = F.when(imputed, F.lit(0.0)).otherwise(v)
    return exploded.select(key, day, filled.cast("double").alias(value), imputed.alias("imputed"))


def union_missing_rows(reports: DataFrame, key: str = "country", day: str = "day", value: str = "cases") -> DataFrame:
    """Reports unchanged plus a zero-valued, imputed row for every missing day.

    The union of the reports and their missing days, produced in the same
    single window pass as the other fillings (``zero`` filling), so the
    reports are read and shuffled once rather than once per side of a union.
    """
    return fill_missing_days(reports, "zero", key, day, value)


def gap_summary(reports: DataFrame, key: str = "country", day: str = "day") -> DataFrame:
    """Per key: range, report days, number of gaps, missing days and longest gap ``diff``."""
    prev = with_previous_report(reports.select(key, day), key, day)
    gap = F.col("diff") > 1
    return prev.groupBy(key).agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count(F.lit(1)).alias("report_days"),
        F.count(F.when(gap, 1)).alias("gaps"),
        F.coalesce(F.sum(F.when(gap, F.col("diff") - 1)), F.lit(0)).cast("bigint").alias("missing_days"),
        F.max(F.when(gap, F.col("diff"))).alias("longest_diff"),
    )


def longest_gaps(reports: DataFrame, n: int = 10, key: str = "country", day: str = "day") -> DataFrame:
    """The ``n`` longest gaps over all keys, ranked: larger diff, then key, then gap start."""
    from seriesrank.operators.ordering import top_n

    gaps = gap_intervals(reports, key, day)
    order = [F.col("diff").desc(), F.col(key).asc(), F.col("gap_start").asc()]
    return top_n(gaps, n, order, "rank").select("rank", key, "gap_start", "gap_end", "diff")


def fill_totals(reports: DataFrame, key: str = "country", day: str = "day", value: str = "cases") -> DataFrame:
    """Per key, the total as reported and after ``share`` and ``spread`` filling.

    One pass: each report yields its ``share`` and ``spread`` contributions
    for itself and its gap, so no filled series is materialised.
    """
    prev = with_previous_report(reports.select(key, day, value), key, day)
    v = F.col(value)
    diff = F.col("diff")
    gap = diff > 1
    share = F.when(gap, v + (diff - 1) * (v / (diff + 1.0))).otherwise(v)
    spread = F.when(gap, diff * (v / diff)).otherwise(v)
    return prev.groupBy(key).agg(
        F.sum(v).alias("reported"), F.sum(share).alias("share"), F.sum(spread).alias("spread")
    )
