"""Checks on the physical plans: built-in expressions only, partitioned windows, pushed filters."""

from __future__ import annotations

import pytest

from seriesrank.plans import case_reports as cr
from seriesrank.plans import shared_tables as st
from tests.support import table_dir


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder():
    return table_dir("sf0.001")


@pytest.mark.parametrize(
    "job", [cr.daily_top_ten, cr.series_statistics, cr.delivery_audit, st.nation_daily_top_ten, cr.restrict_then_top_ten]
)
def test_no_python_functions_and_no_single_partition_window(spark, folder, job):
    text = plan_text(job(spark, folder))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    for line in text.splitlines():
        if "windowspecdefinition(" in line:
            assert "windowspecdefinition(specifiedwindowframe" not in line, line
    assert "Exchange SinglePartition" not in text.split("===== Subqueries =====")[0]


def test_daily_ranking_limits_rows_before_the_shuffle(spark, folder):
    text = plan_text(cr.daily_top_ten(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text and "Final" in text


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, folder):
    text = plan_text(cr.daily_top_ten(spark, folder))
    assert "ReadSchema: struct<source_file:string,line_no:bigint,date_rep:string,cases:string,country:string>" in text
    assert "PushedFilters: [Not(EqualNullSafe(date_rep,dateRep)), IsNotNull(country)]" in text


def test_key_filter_reaches_the_scan(spark, folder):
    text = plan_text(cr.filter_country(spark, folder))
    assert "EqualTo(country,Grand_Valmora_Federation)" in text


def test_watchlist_restriction_is_applied_before_the_aggregates(spark, folder):
    df = cr.restrict_countries(spark, folder)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    semi_join = optimized.find("Join LeftSemi")
    line_dedupe = optimized.find("Aggregate [source_file")
    assert line_dedupe != -1 and semi_join > line_dedupe


@pytest.mark.parametrize("job", [cr.first_n_countries, cr.longest_gaps])
def test_bounded_top_n_limits_each_task_before_the_merge(spark, folder, job):
    text = plan_text(job(spark, folder)).split("\n\n")[0]
    window = text.find("Window (")
    bounded = max(text.find("TakeOrderedAndProject"), text.find("WindowGroupLimit"))
    assert window != -1 and bounded > window, text
