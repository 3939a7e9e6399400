"""Every batch job against its reference SQL, run by DuckDB over the same parquet tables."""

from __future__ import annotations

import pytest

from seriesrank.plans import case_reports as cr
from seriesrank.plans import case_reports_sql as sql
from seriesrank.plans import feed_reports as fr
from seriesrank.plans import feed_reports_sql as fr_sql
from seriesrank.plans import shared_tables as st
from seriesrank.plans import shared_tables_sql as st_sql
from tests.support import assert_same_rows, duck_rows, table_dir

CASES = {
    "country_date_range": (cr.country_date_range, sql.COUNTRY_DATE_RANGE),
    "reporting_interval_span": (cr.reporting_interval_span, sql.REPORTING_INTERVAL_SPAN),
    "reporting_countries": (cr.reporting_countries, sql.REPORTING_COUNTRIES),
    "day_spine": (cr.day_spine, sql.DAY_SPINE),
    "daily_active_keys": (cr.daily_active_keys, sql.DAILY_ACTIVE_KEYS),
    "daily_top_ten_span": (cr.daily_top_ten_span, sql.DAILY_TOP_TEN_SPAN),
    "distinct_countries": (cr.distinct_countries, sql.DISTINCT_COUNTRIES),
    "dataset_size": (cr.dataset_size, sql.DATASET_SIZE),
    "first_n_countries": (cr.first_n_countries, sql.FIRST_N_COUNTRIES),
    "detect_gaps": (cr.detect_gaps, sql.DETECT_GAPS),
    "gap_intervals": (cr.gap_intervals, sql.GAP_INTERVALS),
    "missing_days": (cr.missing_days, sql.MISSING_DAYS),
    "next_report_asof": (cr.next_report_asof, sql.NEXT_REPORT_ASOF),
    "impute_gap_values": (cr.impute_gap_values, sql.IMPUTE_GAP_VALUES),
    "union_missing_rows": (cr.union_missing_rows, sql.UNION_MISSING_ROWS),
    "fill_missing_days_spread": (cr.fill_missing_days_spread, sql.FILL_MISSING_DAYS_SPREAD),
    "gap_summary": (cr.gap_summary, sql.GAP_SUMMARY),
    "longest_gaps": (cr.longest_gaps, sql.LONGEST_GAPS),
    "fill_totals": (cr.fill_totals, sql.FILL_TOTALS),
    "clean_reports": (cr.clean_reports, sql.CLEAN_REPORTS),
    "preprocess": (cr.preprocess_first_ten, sql.PREPROCESS),
    "fill_missing_days": (cr.fill_missing_days, sql.FILL_MISSING_DAYS),
    "series_statistics": (cr.series_statistics, sql.SERIES_STATISTICS),
    "reporting_interval": (cr.reporting_interval, sql.REPORTING_INTERVAL),
    "daily_top_ten": (cr.daily_top_ten, sql.DAILY_TOP_TEN),
    "summary_json": (cr.summary_json_first_ten, sql.SUMMARY_JSON),
    "nation_daily_top_ten": (st.nation_daily_top_ten, st_sql.NATION_DAILY_TOP_TEN),
    "user_daily_top_ten": (st.user_daily_top_ten, st_sql.USER_DAILY_TOP_TEN),
    "restrict_countries": (cr.restrict_countries, sql.RESTRICT_COUNTRIES),
    "unmatched_watchlist": (cr.unmatched_watchlist, sql.UNMATCHED_WATCHLIST),
    "restrict_then_top_ten": (cr.restrict_then_top_ten, sql.RESTRICT_THEN_TOP_TEN),
    "validate_reports": (cr.validate_reports, sql.VALIDATE_REPORTS),
    "sort_by_day": (cr.sort_by_day, sql.SORT_BY_DAY),
    "nation_series_statistics": (st.nation_series_statistics, st_sql.NATION_SERIES_STATISTICS),
    "user_series_statistics": (st.user_series_statistics, st_sql.USER_SERIES_STATISTICS),
    "daily_top_ten_spread": (cr.daily_top_ten_spread, sql.DAILY_TOP_TEN_SPREAD),
    "frozen_buffer_top_ten": (cr.frozen_buffer_top_ten, sql.FROZEN_BUFFER_TOP_TEN),
    "delivery_audit": (cr.delivery_audit, sql.DELIVERY_AUDIT),
    "drop_header_rows": (cr.drop_header_rows, sql.DROP_HEADER_ROWS),
    "project_reports": (cr.project_reports, sql.PROJECT_REPORTS),
    "parse_day": (cr.parse_day_texts, sql.PARSE_DAY),
    "cast_cases": (cr.cast_case_texts, sql.CAST_CASES),
    "format_day": (cr.format_days, sql.FORMAT_DAY),
    "day_arithmetic": (cr.day_arithmetic, sql.DAY_ARITHMETIC),
    "sql_view": (cr.sql_view, sql.SQL_VIEW),
    "preview_rows": (cr.preview_rows, sql.PREVIEW_ROWS),
    "filter_country": (cr.filter_country, sql.FILTER_COUNTRY),
    "moving_average": (cr.moving_average, sql.MOVING_AVERAGE),
    "perc_increase": (cr.perc_increase, sql.PERC_INCREASE),
    "relative_increase": (cr.relative_increase, sql.RELATIVE_INCREASE),
    "default_null_score": (cr.default_null_score, sql.DEFAULT_NULL_SCORE),
    "lookup_day": (cr.lookup_day, sql.LOOKUP_DAY),
    "daily_top_k": (cr.daily_top_k, sql.DAILY_TOP_K),
    "ranked_list": (cr.ranked_list, sql.RANKED_LIST),
    "daily_top_ten_relative": (cr.daily_top_ten_relative, sql.DAILY_TOP_TEN_RELATIVE),
    "daily_rank_all": (cr.daily_rank_all, sql.DAILY_RANK_ALL),
    "top_ten_days_per_key": (cr.top_ten_days_per_key, sql.TOP_TEN_DAYS_PER_KEY),
    "daily_top_ten_zero": (cr.daily_top_ten_zero, sql.DAILY_TOP_TEN_ZERO),
    "incidence_14_day": (cr.incidence_14_day, sql.INCIDENCE_14_DAY),
    "weekly_situation_report": (cr.weekly_situation_report, sql.WEEKLY_SITUATION_REPORT),
    "repair_report_dates": (cr.repair_report_dates, sql.REPAIR_REPORT_DATES),
    "reconcile_sources": (fr.reconcile_sources, fr_sql.RECONCILE_SOURCES),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, reference = CASES[name]
    folder = table_dir(scale)
    cols, rows = duck_rows(folder, reference)
    assert_same_rows(job(spark, folder), cols, rows, f"{name}@{scale}")
