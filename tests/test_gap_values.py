"""Hand-written values for gaps, their filling and which territories report when."""

from __future__ import annotations

import datetime as dt

import pytest

from seriesrank.operators import coverage, gaps

# Made-up reports: A misses 3 and 4 January and 6 January; B has no gap; C reports once, long after.
REPORTS = [
    ("A", 1, 10.0),
    ("A", 2, 20.0),
    ("A", 5, 40.0),
    ("A", 7, None),
    ("B", 4, 1.0),
    ("B", 5, 2.0),
    ("C", 10, 5.0),
]


def january(n):
    return dt.date(2021, 1, n)


def found(df):
    """Rows in order, with days as their number in January."""
    rows = [tuple(v.day if isinstance(v, dt.date) else v for v in r) for r in df.collect()]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def reports(spark):
    rows = [(country, january(n), cases) for country, n, cases in REPORTS]
    return spark.createDataFrame(rows, "country string, day date, cases double")


def test_gaps_by_their_reports_and_by_their_missing_days(reports):
    assert found(gaps.detect_gaps(reports)) == [("A", 2, 5, 3), ("A", 5, 7, 2)]
    assert found(gaps.gap_intervals(reports)) == [("A", 3, 4, 3), ("A", 6, 6, 2)]
    assert found(gaps.missing_days(reports)) == [("A", 3), ("A", 4), ("A", 6)]


def test_missing_days_find_the_next_report_and_its_share(reports):
    assert found(gaps.next_report_asof(reports)) == [("A", 3, 5, 40.0, 3), ("A", 4, 5, 40.0, 3), ("A", 6, 7, None, 2)]
    assert found(gaps.impute_gap_values(reports)) == [("A", 3, 10.0, 3), ("A", 4, 10.0, 3), ("A", 6, None, 2)]


def test_missing_days_join_the_reports_as_zero(reports):
    assert found(gaps.union_missing_rows(reports)) == [
        ("A", 1, 10.0, False),
        ("A", 2, 20.0, False),
        ("A", 3, 0.0, True),
        ("A", 4, 0.0, True),
        ("A", 5, 40.0, False),
        ("A", 6, 0.0, True),
        ("A", 7, None, False),
        ("B", 4, 1.0, False),
        ("B", 5, 2.0, False),
        ("C", 10, 5.0, False),
    ]


def test_longest_gaps_are_ranked(reports):
    assert found(gaps.longest_gaps(reports, 1)) == [(1, "A", 3, 4, 3)]
    assert found(gaps.longest_gaps(reports, 5)) == [(1, "A", 3, 4, 3), (2, "A", 6, 6, 2)]


def test_territories_active_and_reporting_each_day(reports):
    ranges = coverage.key_ranges(reports)
    # Nobody is active on 8 and 9 January.
    assert found(coverage.daily_active_keys(reports, ranges).where("day < '2021-01-10'")) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 0),
        (4, 2, 1),
        (5, 2, 2),
        (6, 1, 0),
        (7, 1, 1),
    ]
    assert found(coverage.daily_active_keys(reports, ranges).where("day >= '2021-01-08'")) == [(10, 1, 1)]
    assert found(coverage.reporting_keys(ranges).where("day between '2021-01-04' and '2021-01-10'")) == [
        (10, "C"),
        (4, "A"),
        (4, "B"),
        (5, "A"),
        (5, "B"),
        (6, "A"),
        (7, "A"),
    ]


def test_calendar_arithmetic_on_ranges(reports):
    assert found(coverage.day_arithmetic(coverage.key_ranges(reports), probe_day="2021-01-05")) == [
        ("A", 6, 8, 31, True),
        ("B", 1, 6, 3, True),
        ("C", 0, 11, 9, False),
    ]
