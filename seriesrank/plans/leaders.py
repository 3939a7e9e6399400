"""The daily leaders job: fill, smooth, score and rank every key's series.

One lazy plan from clean reports to daily rankings. Its shuffles are one by
key (fill, moving average and score share it) and one by day (the ranking,
with at most ``k`` rows per day and task), plus the small aggregate that
computes the interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seriesrank.operators.coverage import key_ranges, reporting_interval, within_interval
from seriesrank.operators.ranking import DEFAULT_PRECISION, ranked_list, top_k_per_day
from seriesrank.operators.trend import series_statistics

SCORE_COLUMNS = {"scaled": "perc_increase", "relative": "relative"}


def scored_in_interval(
    reports: DataFrame,
    fill: str = "share",
    change: str = "scaled",
    interval: str = "common",
    key: str = "country",
    day: str = "day",
    value: str = "cases",
    bounds: DataFrame | None = None,
) -> DataFrame:
    """The scored series, restricted to the days that get rankings.

    The restriction is applied after the windows, so the averages on the first
    ranked days still use the history before them. Under ``span`` every row
    of the scored series lies in the span, so no restriction is needed.
    ``bounds`` is the one-row interval when the caller has a cheaper way to
    compute it than from ``reports``.
    """
    scored = series_statistics(reports, fill=fill, change=change, key=key, day=day, value=value)
    if interval == "span":
        return scored
    if bounds is None:
        bounds = reporting_interval(key_ranges(reports, key, day), interval)
    return within_interval(scored, bounds, interval, day)


def daily_top_k(
    reports: DataFrame,
    k: int = 10,
    fill: str = "share",
    change: str = "scaled",
    interval: str = "common",
    key: str = "country",
    day: str = "day",
    value: str = "cases",
    precision: int = DEFAULT_PRECISION,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Rows ``(day, rank, key, score)``: the ``k`` best keys of every ranked day."""
    scored = scored_in_interval(reports, fill, change, interval, key, day, value, bounds)
    return top_k_per_day(scored, k, SCORE_COLUMNS[change], key, day, precision)


def daily_leaders(
    reports: DataFrame,
    k: int = 10,
    fill: str = "share",
    change: str = "scaled",
    interval: str = "common",
    key: str = "country",
    day: str = "day",
    value: str = "cases",
    precision: int = DEFAULT_PRECISION,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """One row ``(day, top_ten)`` per ranked day: the ``k`` best keys, best first.

    ``fill`` is ``share`` (default), ``spread`` or ``zero``; ``change`` is
    ``scaled`` (default) or ``relative``; ``interval`` is ``common`` (default)
    or ``span``.
    """
    ranked = daily_top_k(reports, k, fill, change, interval, key, day, value, precision, bounds)
    return ranked_list(ranked, key, day)
