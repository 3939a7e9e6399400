"""Invariants that hold between the jobs' outputs on the tables with nulls and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seriesrank.plans import case_reports as cr
from tests.support import table_dir


@pytest.fixture(scope="module")
def folder():
    return table_dir("odd")


def test_reporting_keys_never_exceed_active_keys(spark, folder):
    assert cr.daily_active_keys(spark, folder).where(F.col("reporting") > F.col("active")).count() == 0


def test_report_days_and_missing_days_fill_each_range(spark, folder):
    summary = cr.gap_summary(spark, folder)
    broken = summary.where(
        F.col("report_days") + F.col("missing_days") != F.datediff("last_day", "first_day") + 1
    )
    assert broken.count() == 0


def test_spread_keeps_totals_and_share_never_lowers_non_negative_ones(spark, folder):
    totals = cr.fill_totals(spark, folder)
    assert totals.where(F.abs(F.col("spread") - F.col("reported")) > 1e-6 * F.greatest(F.abs("reported"), F.lit(1.0))).count() == 0
    negatives = cr.clean_reports(spark, folder).where(F.col("cases") < 0).select("country").distinct()
    non_negative = totals.join(negatives, "country", "left_anti")
    assert non_negative.where(F.col("share") < F.col("reported") - 1e-9).count() == 0


def test_audit_statuses_add_up_to_lines(spark, folder):
    audit = cr.delivery_audit(spark, folder)
    assert audit.where(F.col("ok_lines") + F.col("bad_date") + F.col("no_country") != F.col("lines")).count() == 0
    ok = cr.validate_reports(spark, folder).where("status = 'ok'").count()
    assert audit.agg(F.sum("ok_lines")).first()[0] == ok
