"""Reference SQL for the final state of the feed streams, for DuckDB over ``case_feed``."""

from __future__ import annotations

from seriesrank.plans.case_reports_sql import top_ten_over

_FEED_REPORTS = """
  SELECT country, report_day AS day, sum(cases) AS cases
  FROM (SELECT DISTINCT * FROM case_feed)
  WHERE country IS NOT NULL AND report_day IS NOT NULL
  GROUP BY 1, 2"""

STREAM_DAILY_REPORTS = f"SELECT country, day, cases FROM ({_FEED_REPORTS})"

STREAM_DATE_RANGES = f"SELECT country, min(day) AS first_day, max(day) AS last_day FROM ({_FEED_REPORTS}) GROUP BY 1"

STREAM_DAILY_TOP_TEN = top_ten_over(_FEED_REPORTS)
