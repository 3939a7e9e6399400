"""Which keys report when: ranges, the shared interval and per-day coverage.

A key's range runs from its first to its last report day. The ``common``
interval is the period every key reports in, ``[max(first_day),
min(last_day))`` with its last day excluded; the ``span`` is the whole period
any key reports in, ``[min(first_day), max(last_day)]``.

Intervals are one-row aggregates. Operators that filter by them use a scalar
subquery, which Spark evaluates once and inlines as a value, so no join with
the one-row table is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INTERVAL_MODES = ("common", "span")


def key_ranges(reports: DataFrame, key: str = "country", day: str = "day") -> DataFrame:
    """First and last report day of every key."""
    return reports.groupBy(key).agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def reporting_interval(ranges: DataFrame, mode: str = "common") -> DataFrame:
    """One row ``(start_day, end_day, days)`` from the key ranges.

    ``common``: latest first day up to, not including, the earliest last day;
    ``days = end_day - start_day``, 0 when the interval is empty. ``span``:
    earliest first day to latest last day, both included; ``days = end_day -
    start_day + 1``. With no keys the days are null and ``days`` is 0.
    """
    if mode == "common":
        agg = ranges.agg(F.max("first_day").alias("start_day"), F.min("last_day").alias("end_day"))
        length = F.greatest(F.datediff("end_day", "start_day"), F.lit(0))
    elif mode == "span":
        agg = ranges.agg(F.min("first_day").alias("start_day"), F.max("last_day").alias("end_day"))
        length = F.datediff("end_day", "start_day") + 1
    else:
        raise ValueError(f"interval mode must be one of {INTERVAL_MODES}, not {mode!r}")
    return agg.select("start_day", "end_day", F.coalesce(length, F.lit(0)).cast("int").alias("days"))


def interval_bounds(interval: DataFrame) -> tuple[Column, Column]:
    """The start and end day of a one-row interval as scalar subquery columns."""
    bounds = interval.select(F.struct("start_day", "end_day").alias("bounds")).scalar()
    return bounds.getField("start_day"), bounds.getField("end_day")


def within_interval(df: DataFrame, interval: DataFrame, mode: str = "common", day: str = "day") -> DataFrame:
    """Rows whose day lies in the interval: end excluded for ``common``, included for ``span``."""
    start, end = interval_bounds(interval)
    upper = F.col(day) < end if mode == "common" else F.col(day) <= end
    return df.where((F.col(day) >= start) & upper)


def day_spine(interval: DataFrame, mode: str = "common") -> DataFrame:
    """One row per day of the interval; none when it is empty.

    ``sequence`` over ``DateType`` steps calendar days, so every day appears
    once whatever the session time zone.
    """
    last = F.date_sub("end_day", 1) if mode == "common" else F.col("end_day")
    return interval.where(F.col("start_day") <= last).select(F.explode(F.sequence("start_day", last)).alias("day"))


def reporting_keys(ranges: DataFrame, key: str = "country") -> DataFrame:
    """One row per (day, key) with ``first_day <= day <= last_day``.

    Each range is exploded into its own days, so the work is spread over keys
    and needs no join between days and ranges.
    """
    return ranges.select(F.explode(F.sequence("first_day", "last_day")).alias("day"), key)


def daily_active_keys(reports: DataFrame, ranges: DataFrame, day: str = "day") -> DataFrame:
    """Per day: ``active`` keys (day in their range) and ``reporting`` keys (a report on the day).

    ``reports`` has one row per key and day, as the clean reports do.

    A range adds one key on its first day and takes it away after its last, so
    each key gives two rows however long its range is. The window that adds
    these changes up sees one row per day on which the number changes. Days
    covered by no range are absent.
    """
    changes = ranges.select(
        F.inline(
            F.array(
                F.struct(F.col("first_day").alias("from_day"), F.lit(1).alias("change")),
                F.struct(F.date_add("last_day", 1).alias("from_day"), F.lit(-1).alias("change")),
            )
        )
    )
    in_order = Window.partitionBy(F.lit(0)).orderBy("from_day")
    active = (
        changes.groupBy("from_day")
        .agg(F.sum("change").alias("change"))
        .select(
            "from_day",
            F.date_sub(F.lead("from_day").over(in_order), 1).alias("to_day"),
            F.sum("change").over(in_order).alias("active"),
        )
        .where(F.col("active") > 0)
        .select(F.explode(F.sequence("from_day", "to_day")).alias("day"), "active")
    )
    reporting = reports.groupBy(F.col(day).alias("day")).agg(F.count(F.lit(1)).alias("reporting"))
    return active.join(reporting, on="day", how="left").select(
        "day", "active", F.coalesce("reporting", F.lit(0)).cast("bigint").alias("reporting")
    )


def day_arithmetic(ranges: DataFrame, key: str = "country", probe_day: str = "2021-01-01") -> DataFrame:
    """Calendar arithmetic on each range: length, the days around it and whether it covers ``probe_day``."""
    probe = F.lit(probe_day).cast("date")
    return ranges.select(
        key,
        F.datediff("last_day", "first_day").alias("span_days"),
        F.date_add("last_day", 1).alias("day_after"),
        F.date_sub("first_day", 1).alias("day_before"),
        ((F.col("first_day") <= probe) & (probe <= F.col("last_day"))).alias("covers_new_year"),
    )
