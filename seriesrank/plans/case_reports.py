"""Jobs over the delivered case report lines and users' watchlists.

Each function takes a session and the folder holding the tables
(``case_reports.parquet``, ``watchlist.parquet``) and returns a lazy
DataFrame. Parameters that a user would change are keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesrank.functions.dates import format_day, parse_day
from seriesrank.functions.numbers import parse_number
from seriesrank.operators import bulletins, coverage, gaps, outlook, prepare, ranking, repair, shifts, trend
from seriesrank.operators.ordering import position_in_series
from seriesrank.plans import leaders
from seriesrank.sources.preview import preview
from seriesrank.sources.scratch import fresh_folder
from seriesrank.sources.summary import read_summary, write_summary
from seriesrank.sources.tables import read_table, task_count
from seriesrank.sources.views import query_view

HOT_TERRITORY = "Grand_Valmora_Federation"
DEFAULT_KEYS = 10
DEFAULT_TOP = 10
LOOKUP_DAY = "2021-06-15"
WATCH_LIST = "core"


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_reports")


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean reports; the number of tasks follows from the number of lines, so that no task's share grows."""
    raw = raw_lines(spark, folder)
    return prepare.clean_reports(raw, tasks=task_count(raw))


def _report_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (country, day) pairs of the clean reports, taken from the lines with one partial aggregate."""
    return prepare.report_days(raw_lines(spark, folder))


def _ranges(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.key_ranges(_report_days(spark, folder))


def _common_interval(spark: SparkSession, folder: str, keys: DataFrame | None = None) -> DataFrame:
    """The common interval, taken straight from the valid-key lines (see ``prepare.line_days``).

    ``keys`` restricts it to the territories of a key set.
    """
    days = prepare.line_days(raw_lines(spark, folder))
    if keys is not None:
        days = prepare.restrict_keys(days, keys)
    return coverage.reporting_interval(coverage.key_ranges(days), "common")


def _series(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reports with each territory's in one task, for jobs that fill, smooth or rank series.

    Those sort a series more than once, with its missing days, so the memory of a task is a multiple of
    its reports. ``clean`` already deals them out by territory, among tasks whose share stays the same.
    """
    return clean(spark, folder)


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return trend.series_statistics(_series(spark, folder))


def _filled(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.fill_missing_days(_series(spark, folder))


def _averaged(spark: SparkSession, folder: str) -> DataFrame:
    return trend.moving_average(_filled(spark, folder))


def watched_keys(spark: SparkSession, folder: str, list_name: str = WATCH_LIST) -> DataFrame:
    """Distinct non-null names of one watchlist, exactly as typed."""
    watch = read_table(spark, folder, "watchlist")
    return watch.where((F.col("list_name") == list_name) & F.col("country").isNotNull()).select("country").distinct()


# Raw lines and their fields


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.drop_header_rows(raw_lines(spark, folder))


def project_reports(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.project_reports(raw_lines(spark, folder))


def parse_day_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct date text with the date it spells, or null."""
    texts = raw_lines(spark, folder).select(F.col("date_rep").alias("date_text")).where("date_text IS NOT NULL")
    return texts.distinct().select("date_text", parse_day("date_text").alias("day"))


def cast_case_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cases text with the number it spells, or null."""
    texts = raw_lines(spark, folder).select(F.col("cases").alias("cases_text")).where("cases_text IS NOT NULL")
    return texts.distinct().select("cases_text", parse_number("cases_text").alias("value"))


def validate_reports(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Classify every distinct line and set the rejected ones aside in a quarantine table.

    The rejected lines (status other than ``ok``) are written whole, with
    their status, to ``quarantine_path``, by default a fresh folder in the shared checkpoint
    folder; the returned classification is lazy.
    """
    raw = raw_lines(spark, folder)
    prepare.write_quarantine(raw, quarantine_path or fresh_folder(spark, "quarantine"))
    return prepare.validate_reports(raw)


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: times loaded, usable lines and rejected lines by reason.

    Copies of a line are counted per line first (a partial aggregate by line),
    then per file; both aggregates combine map-side, so a file holding a large
    share of all lines does not overload one task.
    """
    raw = raw_lines(spark, folder)
    per_line = raw.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.first(prepare.line_status()).alias("status")
    )
    status = F.col("status")
    return per_line.groupBy("source_file").agg(
        F.max("copies").alias("loads"),
        F.count(F.when(status != prepare.STATUS_HEADER, 1)).alias("lines"),
        F.count(F.when(status == prepare.STATUS_OK, 1)).alias("ok_lines"),
        F.count(F.when(status == prepare.STATUS_BAD_DATE, 1)).alias("bad_date"),
        F.count(F.when(status == prepare.STATUS_NO_COUNTRY, 1)).alias("no_country"),
    )


# Clean reports and what is derived from them directly


def clean_reports(spark: SparkSession, folder: str) -> DataFrame:
    return clean(spark, folder)


def distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.distinct_keys(_report_days(spark, folder))


def dataset_size(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and territories of the clean reports: one row per distinct (country, day) pair."""
    return prepare.dataset_size(_report_days(spark, folder))


def approx_dataset_size(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.dataset_size(_report_days(spark, folder), approximate=True)


def first_n_countries(spark: SparkSession, folder: str, n: int = DEFAULT_KEYS) -> DataFrame:
    return prepare.first_keys(_report_days(spark, folder), n)


def preprocess(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """Clean reports of all keys, or of the ``n`` smallest keys that have valid lines."""
    raw = raw_lines(spark, folder)
    return prepare.clean_reports(prepare.lines_of_first_keys(raw, n), tasks=task_count(raw))


def preprocess_first_ten(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reports of the ten smallest keys."""
    return preprocess(spark, folder, DEFAULT_KEYS)


def sort_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reports numbered in series order: key, then day."""
    return position_in_series(clean(spark, folder), name="seq").select("seq", "country", "day", "cases")


def format_days(spark: SparkSession, folder: str) -> DataFrame:
    days = _report_days(spark, folder).select("day").distinct()
    return days.select("day", format_day("day").alias("day_text"))


def sql_view(spark: SparkSession, folder: str, country: str = HOT_TERRITORY) -> DataFrame:
    """One key's report days in SQL, the key bound as a named parameter."""
    return query_view(
        clean(spark, folder),
        "clean_reports",
        "SELECT day, cases FROM clean_reports WHERE country = :country",
        {"country": country},
    )


def restrict_countries(spark: SparkSession, folder: str, list_name: str = WATCH_LIST) -> DataFrame:
    """Clean reports of the territories on one watchlist, matched byte for byte.

    Cleaning keeps keys unchanged, so the raw lines are restricted first and
    only the watched territories' lines reach the dedupe and the sums.
    """
    raw = raw_lines(spark, folder)
    lines = prepare.restrict_keys(raw, watched_keys(spark, folder, list_name))
    return prepare.clean_reports(lines, tasks=task_count(raw))


def unmatched_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct watchlist entries whose name matches no reporting territory.

    Only names on a watchlist matter, so the raw lines are first restricted
    to those names; the territories among them that have clean reports are
    then removed from the entries with an anti join.
    """
    watch = read_table(spark, folder, "watchlist")
    entries = watch.where(F.col("country").isNotNull()).select("list_name", "country").distinct()
    raw = raw_lines(spark, folder)
    named = prepare.restrict_keys(raw, entries.select("country").distinct())
    reporting = prepare.distinct_keys(prepare.clean_reports(named, tasks=task_count(raw)))
    return entries.join(reporting, on="country", how="left_anti").select("list_name", "country")


# Ranges and coverage


def country_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return _ranges(spark, folder)


def reporting_interval(spark: SparkSession, folder: str) -> DataFrame:
    return _common_interval(spark, folder)


def reporting_interval_span(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.reporting_interval(_ranges(spark, folder), "span")


def day_spine(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.day_spine(reporting_interval(spark, folder))


def reporting_countries(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.reporting_keys(_ranges(spark, folder))


def daily_active_keys(spark: SparkSession, folder: str) -> DataFrame:
    days = _report_days(spark, folder)
    return coverage.daily_active_keys(days, coverage.key_ranges(days))


def day_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.day_arithmetic(_ranges(spark, folder))


# Gaps and filling (jobs that use only report days read the distinct report days)


def detect_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.detect_gaps(_report_days(spark, folder))


def gap_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.gap_intervals(_report_days(spark, folder))


def missing_days(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.missing_days(_report_days(spark, folder))


def next_report_asof(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.next_report_asof(clean(spark, folder))


def impute_gap_values(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.impute_gap_values(clean(spark, folder))


def union_missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.union_missing_rows(_series(spark, folder))


def fill_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    return _filled(spark, folder)


def fill_missing_days_spread(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.fill_missing_days(_series(spark, folder), "spread")


def gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.gap_summary(_report_days(spark, folder))


def longest_gaps(spark: SparkSession, folder: str, n: int = DEFAULT_TOP) -> DataFrame:
    return gaps.longest_gaps(_report_days(spark, folder), n)


def fill_totals(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.fill_totals(clean(spark, folder))


# Smoothing and scores


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return _averaged(spark, folder).select("country", "day", "mov_average")


def perc_increase(spark: SparkSession, folder: str) -> DataFrame:
    return trend.daily_change(_averaged(spark, folder), "scaled").select("country", "day", "perc_increase")


def relative_increase(spark: SparkSession, folder: str) -> DataFrame:
    return trend.daily_change(_averaged(spark, folder), "relative").select("country", "day", "relative")


def default_null_score(spark: SparkSession, folder: str) -> DataFrame:
    return trend.default_null_score(_averaged(spark, folder)).select("country", "day", "change", "score")


def series_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("country", "day", "cases", "imputed", "mov_average", "perc_increase")


def filter_country(spark: SparkSession, folder: str, country: str = HOT_TERRITORY) -> DataFrame:
    """One key's scored series. The key filter is pushed below the windows to the file scan."""
    scored = prepare.select_series(trend.series_statistics(clean(spark, folder)), country)
    return scored.select("day", "cases", "imputed", "mov_average", "perc_increase")


def lookup_day(spark: SparkSession, folder: str, day: str = LOOKUP_DAY) -> DataFrame:
    """All territories' scores on one day, filling only the reports around that day."""
    scored = trend.statistics_on_day(clean(spark, folder), day)
    return scored.select("country", "day", "mov_average", "perc_increase")


# Rankings


def daily_top_k(spark: SparkSession, folder: str, k: int = DEFAULT_TOP) -> DataFrame:
    ranked = leaders.daily_top_k(_series(spark, folder), k, bounds=_common_interval(spark, folder))
    return ranked.select("day", "rank", "country", F.col("perc_increase").alias("score"))


def daily_top_ten(spark: SparkSession, folder: str) -> DataFrame:
    return leaders.daily_leaders(_series(spark, folder), bounds=_common_interval(spark, folder))


def ranked_list(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.ranked_list(daily_top_k(spark, folder))


def daily_top_ten_relative(spark: SparkSession, folder: str) -> DataFrame:
    return leaders.daily_leaders(_series(spark, folder), change="relative", bounds=_common_interval(spark, folder))


def daily_top_ten_spread(spark: SparkSession, folder: str) -> DataFrame:
    return leaders.daily_leaders(_series(spark, folder), fill="spread", bounds=_common_interval(spark, folder))


def daily_top_ten_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Daily top ten when missing days count as zero instead of a share of the next report."""
    return leaders.daily_leaders(_series(spark, folder), fill="zero", bounds=_common_interval(spark, folder))


def daily_top_ten_span(spark: SparkSession, folder: str) -> DataFrame:
    return leaders.daily_leaders(_series(spark, folder), interval="span")


def restrict_then_top_ten(spark: SparkSession, folder: str, list_name: str = WATCH_LIST) -> DataFrame:
    keys = watched_keys(spark, folder, list_name)
    bounds = _common_interval(spark, folder, keys)
    return leaders.daily_leaders(restrict_countries(spark, folder, list_name), bounds=bounds)


def daily_rank_all(spark: SparkSession, folder: str) -> DataFrame:
    scored = leaders.scored_in_interval(_series(spark, folder), bounds=_common_interval(spark, folder))
    return ranking.rank_all_per_day(scored)


def top_ten_days_per_key(spark: SparkSession, folder: str, k: int = DEFAULT_TOP) -> DataFrame:
    ranked = leaders.daily_top_k(_series(spark, folder), k, bounds=_common_interval(spark, folder))
    return ranking.top_days_per_key(ranked)


def preview_rows(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return preview(daily_top_ten(spark, folder), ["day"], n)


def frozen_buffer_top_ten(spark: SparkSession, folder: str) -> DataFrame:
    """The daily list of a ten-slot buffer that is filled once and never reset (see ``ranking.frozen_top_ten``).

    Only the ten smallest keys can enter the buffer, so only their lines are cleaned and scored.
    """
    valid = prepare.line_days(raw_lines(spark, folder)).where(F.col("day").isNotNull())
    scored = trend.series_statistics(preprocess(spark, folder, DEFAULT_TOP))
    return ranking.frozen_top_ten(
        scored, _common_interval(spark, folder), DEFAULT_TOP, keys=prepare.distinct_keys(valid)
    )


# Run summary


def summary_json(
    spark: SparkSession, folder: str, summary_path: str | None = None, n: int | None = None
) -> DataFrame:
    """Write the size of the preprocessed reports as JSON, then read it back.

    The summary goes to ``summary_path`` (by default a fresh folder in the
    shared checkpoint folder) with mode ``overwrite``; the returned row is the
    one read back with the declared schema.
    """
    path = summary_path or fresh_folder(spark, "summary")
    write_summary(prepare.dataset_size(preprocess(spark, folder, n)), path, mode="overwrite")
    return read_summary(spark, path)


def summary_json_first_ten(spark: SparkSession, folder: str) -> DataFrame:
    """The summary of the ten smallest keys."""
    return summary_json(spark, folder, n=DEFAULT_KEYS)


# Bulletins, repairs and outlooks


def incidence_14_day(spark: SparkSession, folder: str) -> DataFrame:
    """Cases of the last 14 days per 100,000 inhabitants for every territory and report day."""
    found = bulletins.incidence(clean(spark, folder), bulletins.populations(raw_lines(spark, folder)))
    return found.select("country", "day", F.col("cases_in_window").alias("cases_14_days"), "population", "incidence")


def weekly_situation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cases and deaths of every continent and the world."""
    return bulletins.weekly_bulletin(raw_lines(spark, folder))


def repair_report_dates(spark: SparkSession, folder: str, repaired_path: str | None = None) -> DataFrame:
    """Lines whose date text is wrong or unreadable, with the day that their other fields name.

    The repaired lines are written whole to ``repaired_path``, by default a
    fresh folder in the shared checkpoint folder, where cleaning can read them.
    """
    lines = repair.lines_with_other_dates(raw_lines(spark, folder))
    repair.write_repaired_lines(lines, repaired_path or fresh_folder(spark, "repaired-lines"))
    return lines.select("source_file", "line_no", "country", F.col("date_rep").alias("date_text"), "text_day", "day")


def suggest_watchlist_names(spark: SparkSession, folder: str) -> DataFrame:
    """For every watched name that no territory has, the reporting territory most likely meant."""
    return repair.nearest_names(unmatched_watchlist(spark, folder), distinct_countries(spark, folder))


def forecast_next_week(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of every territory's coming week, beside the same forecast for all past weeks."""
    return outlook.forecast_weeks(clean(spark, folder)).select("country", "week", "previous_cases", "forecast", "actual_cases")


def level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which each territory's reported level shifts."""
    return shifts.level_shifts(clean(spark, folder))
