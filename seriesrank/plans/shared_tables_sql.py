"""Reference SQL for the jobs on the shared order and event tables, for DuckDB."""

from __future__ import annotations

from seriesrank.plans.case_reports_sql import scored_over, top_k_rows_over

_NATION_REPORTS = """
  SELECT n_name AS country, CAST(o_orderdate AS DATE) AS day, CAST(count(*) AS DOUBLE) AS cases
  FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
  WHERE o_orderdate IS NOT NULL
  GROUP BY 1, 2"""

_USER_REPORTS = """
  SELECT user_id AS country, CAST(ts AS DATE) AS day, CAST(count(*) AS DOUBLE) AS cases
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2"""

NATION_DAILY_TOP_TEN = top_k_rows_over(_NATION_REPORTS)

NATION_SERIES_STATISTICS = scored_over(_NATION_REPORTS)

USER_DAILY_TOP_TEN = (
    f"SELECT day, rank, country AS user_id, perc_increase FROM ({top_k_rows_over(_USER_REPORTS)})"
)

USER_SERIES_STATISTICS = (
    "SELECT country AS user_id, day, cases, imputed, mov_average, perc_increase "
    f"FROM ({scored_over(_USER_REPORTS)})"
)
