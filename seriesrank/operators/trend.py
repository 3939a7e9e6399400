"""Smoothing and scoring of dense daily series.

The moving average and both change scores are window functions over the same
``partitionBy(key).orderBy(day)`` specification as the filling, so Spark runs
fill, average and score in one sorted pass per key with no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesrank.operators.gaps import fill_missing_days

CHANGE_METHODS = ("scaled", "relative")


def _by_key(key: str, day: str):
    return Window.partitionBy(key).orderBy(day)


def moving_average(
    filled: DataFrame, days: int = 7, key: str = "country", day: str = "day", value: str = "cases"
) -> DataFrame:
    """Add ``mov_average``: the mean of non-null values of this row and the ``days - 1`` rows before it.

    On a dense series rows are days. The first rows of a series average what
    exists, and the mean is null when all values in the frame are null.
    """
    frame = _by_key(key, day).rowsBetween(-(days - 1), 0)
    return filled.withColumn("mov_average", F.avg(value).over(frame))


def raw_change(key: str = "country", day: str = "day", average: str = "mov_average"):
    """(average - previous row's average) / 100, null on the first row or a null average."""
    return (F.col(average) - F.lag(average).over(_by_key(key, day))) / 100.0


def daily_change(
    averaged: DataFrame,
    method: str = "scaled",
    key: str = "country",
    day: str = "day",
    average: str = "mov_average",
) -> DataFrame:
    """Add the day-over-day change score of the moving average.

    ``scaled`` adds ``perc_increase = (ma - previous ma) / 100``, an absolute
    difference scaled by 1/100, and 0.0 where it is undefined. ``relative``
    adds ``relative = 100 * (ma - prev) / prev``, the true percentage change,
    and 0.0 where ``prev`` is null or zero or ``ma`` is null.
    """
    if method == "scaled":
        return averaged.withColumn("perc_increase", F.coalesce(raw_change(key, day, average), F.lit(0.0)))
    if method == "relative":
        prev = F.lag(average).over(_by_key(key, day))
        pct = F.try_divide(100.0 * (F.col(average) - prev), prev)
        return averaged.withColumn("relative", F.coalesce(pct, F.lit(0.0)))
    raise ValueError(f"change method must be one of {CHANGE_METHODS}, not {method!r}")


def default_null_score(averaged: DataFrame, key: str = "country", day: str = "day") -> DataFrame:
    """Add ``change`` (the raw scaled change, possibly null) and ``score`` (null replaced by 0.0)."""
    return averaged.withColumn("change", raw_change(key, day)).withColumn(
        "score", F.coalesce(F.col("change"), F.lit(0.0))
    )


def series_statistics(
    reports: DataFrame,
    fill: str = "share",
    change: str = "scaled",
    days: int = 7,
    key: str = "country",
    day: str = "day",
    value: str = "cases",
) -> DataFrame:
    """Clean reports to the scored series: filled values, ``imputed``, ``mov_average`` and a score."""
    filled = fill_missing_days(reports, fill, key, day, value)
    return daily_change(moving_average(filled, days, key, day, value), change, key, day)


def on_day(scored: DataFrame, when, day: str = "day") -> DataFrame:
    """Rows of one day, computed with each series' full history.

    The filter stands above the windows, so the averages keep the days
    before ``when``; Catalyst does not push a filter on the order column
    below a window.
    """
    return scored.where(F.col(day) == F.lit(when).cast("date"))


def statistics_on_day(
    reports: DataFrame,
    when,
    days: int = 7,
    key: str = "country",
    day: str = "day",
    value: str = "cases",
) -> DataFrame:
    """Scored rows (``share`` filling, scaled change) of one day, equal to the full series' rows.

    The score of day ``d`` needs the filled values of ``d - days`` to ``d``,
    and those depend only on the reports from the last one on or before
    ``d - days`` to the first one on or after ``d``. So only those reports of
    each key are filled and smoothed, instead of the key's whole history.
    Keys whose range does not reach ``d`` give no row.
    """
    target = F.lit(when).cast("date")
    whole = Window.partitionBy(key)
    low = F.max(F.when(F.col(day) <= F.date_sub(target, days), F.col(day))).over(whole)
    high = F.min(F.when(F.col(day) >= target, F.col(day))).over(whole)
    near = (
        reports.select(key, day, value)
        .withColumn("__low", low)
        .withColumn("__high", high)
        .where(
            F.col("__high").isNotNull()
            & (F.col(day) <= F.col("__high"))
            & (F.col("__low").isNull() | (F.col(day) >= F.col("__low")))
        )
        .drop("__low", "__high")
    )
    return on_day(series_statistics(near, days=days, key=key, day=day, value=value), when, day)
