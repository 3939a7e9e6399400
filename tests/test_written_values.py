"""Small jobs on report lines written for the tests, against values worked out by hand. Names are invented."""

from __future__ import annotations

import datetime as dt

import pytest
from seriesrank.sources.preview import preview

D = dt.date
LINES = [
    ("dateRep", "cases", "countriesAndTerritories"),
    ("03/03/2020", "700", "Borea"),
    ("01/03/2020", "5", "Élan"),
    ("02/03/2020", "70", "Borea"),
    ("2020-03-01", "n/a", "Borea"),
    ("01/03/2020", "3", "alba"),
    ("31/02/2020", "9", "Gone"),
    (None, "1", "Borea"),
    ("01/03/2020", "8", None),
    ("01/03/2020", "2", "Borea "),
]


def in_order(df):
    return [tuple(r) for r in df.collect()]


def test_a_preview_shows_the_first_rows_in_order(spark):
    rows = spark.createDataFrame([(3, "c"), (1, "z"), (2, "a"), (1, "b")], "day int, name string").repartition(3)
    assert in_order(preview(rows, ["day", "name"], 3)) == [(1, "b"), (1, "z"), (2, "a")]
    assert len(in_order(preview(rows, ["day"], 9))) == 4
