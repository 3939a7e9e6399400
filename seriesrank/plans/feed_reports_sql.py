"""Reference SQL for the feed jobs, for DuckDB over ``case_reports`` and ``case_feed``."""

from __future__ import annotations

from seriesrank.plans.case_reports_sql import CLEAN_REPORTS
from seriesrank.streaming.feed_sql import STREAM_DAILY_REPORTS

RECONCILE_SOURCES = f"""
SELECT country, day, f.cases AS file_cases, s.cases AS feed_cases,
       CASE WHEN s.here IS NULL THEN 'only_file' WHEN f.here IS NULL THEN 'only_feed'
            WHEN round(f.cases, 6) IS NOT DISTINCT FROM round(s.cases, 6) THEN 'same' ELSE 'different' END AS status
FROM (SELECT *, true AS here FROM ({CLEAN_REPORTS})) f FULL JOIN (SELECT *, true AS here FROM ({STREAM_DAILY_REPORTS})) s
USING (country, day)"""
