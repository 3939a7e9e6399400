"""Name suggestions and level shifts against trying everything, on made-up names and series."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from seriesrank.operators import repair, shifts


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_suggestions_equal_comparing_all_names(spark, most):
    rng = random.Random(6)
    known = ["", "A", "Ab", "Côte_d'Or", "Saint_Élan", "𝔸bra"] + ["".join(rng.choices("abÉ ", k=rng.randint(1, 9))) for _ in range(60)]
    names = [" A ", "zzzzzzzz", "cÔte_d'ar", "𝔹bra", " ", "saint_elan"] + ["".join(rng.choices("abé ", k=rng.randint(1, 9))) for _ in range(60)]

    def plain(name):
        return name.lower().strip(" ")

    expected = {}
    for name in names:
        distance, found = min((edit_distance(plain(name), plain(k)), k.encode()) for k in known)
        expected[name] = (found.decode(), distance) if distance <= most else (None, None)
    typed, spelt = (spark.createDataFrame([(n,) for n in rows], "country string") for rows in (names, known))
    got = {r.country: (r.suggestion, r.distance) for r in repair.nearest_names(typed, spelt, most).collect()}
    assert got == expected


def cheapest_by_trying(values):
    n = len(values)
    price = 3 * (np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0) * math.log(n)
    cuts = itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n))
    return min(
        (sum(((run - run.mean()) ** 2).sum() for run in np.split(values, cut)) + price * len(cut), len(cut)) for cut in cuts
    )


def test_runs_cost_as_little_as_any_cut():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 7, 11):
        for _ in range(8):
            values = rng.integers(0, 4, n) + rng.choice([0.0, 9.0], n).cumsum()
            cost, starts = shifts.cheapest_runs(values)
            assert cost == pytest.approx(cheapest_by_trying(values)[0])
            assert shifts.cheapest_runs(values + 1e5)[1] == starts
    assert shifts.cheapest_runs(np.full(500, 0.1)) == (0.0, [0])


def test_a_planted_shift_is_found(spark):
    first = dt.date(2020, 1, 1)
    rows = [("Alba", first + dt.timedelta(days=2 * i), float(i % 3 + (50 if i >= 40 else 0))) for i in range(90)]
    rows += [("Borea", first, 5.0), ("Borea", first + dt.timedelta(days=1), None), ("Dune", first, None)]
    found = {r.country: r for r in shifts.level_shifts(spark.createDataFrame(rows, "country string, day date, cases double")).collect()}
    assert set(found) == {"Alba", "Borea"}
    assert found["Alba"].shift_days == [first + dt.timedelta(days=80)]
    assert found["Alba"].levels == pytest.approx([39 / 40, 51.02], abs=0.1)
    assert (found["Borea"].reports, found["Borea"].cost, found["Borea"].shift_days, found["Borea"].levels) == (1, 0.0, [], [5.0])


def test_series_cut_side_by_side_are_cut_as_if_alone():
    rng = np.random.default_rng(5)
    series = [rng.integers(0, 4, n) + rng.choice([0.0, 9.0], n).cumsum() for n in (1, 11, 2, 7, 9, 1, 10)]
    for values, (cost, starts) in zip(series, shifts.cheapest_runs_of_all(series)):
        assert cost == pytest.approx(cheapest_by_trying(values)[0])
        assert starts == shifts.cheapest_runs(values)[1]


def test_series_stay_whole_when_batches_part_them():
    names = ["a"] * 5 + ["b"] + ["c"] * 4 + ["d"] * 2
    rows = pa.record_batch({"country": names, "cases": [float(n) for n in range(12)]})
    for size in (1, 3, 5, 12):
        batches = [rows.slice(first, size) for first in range(0, 12, size)]
        groups = list(shifts.whole_series(iter(batches), together=3))
        assert [len(group) for group in groups] == [3, 1]
        assert [one["cases"].to_pylist() for group in groups for one in group] == [
            [0.0, 1.0, 2.0, 3.0, 4.0], [5.0], [6.0, 7.0, 8.0, 9.0], [10.0, 11.0]
        ]
