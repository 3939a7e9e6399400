"""Distributed analytics for keyed daily series on Apache Spark.

A keyed daily series is a table of ``(key, day, value)`` rows, such as cases
reported per territory and day or orders per nation and day. The package
cleans raw report lines, makes each series dense by filling missing days,
smooths it with a trailing moving average, scores the day-over-day change and
ranks the fastest-rising keys of every day. Every operator is a function from
DataFrame to DataFrame built from Spark's own expressions, so all keys are
processed together in one plan that Catalyst optimises as a whole.
"""

from seriesrank.operators.gaps import fill_missing_days
from seriesrank.operators.prepare import clean_reports
from seriesrank.operators.ranking import ranked_list, top_k_per_day
from seriesrank.operators.trend import series_statistics
from seriesrank.plans.leaders import daily_leaders

__all__ = [
    "clean_reports",
    "daily_leaders",
    "fill_missing_days",
    "ranked_list",
    "series_statistics",
    "top_k_per_day",
]
