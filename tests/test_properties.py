"""Properties of filling and scoring on random series, checked against plain Python.

The series are generated: a few keys, report days with random gaps, values
that may be negative or null.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seriesrank.operators import gaps, trend

SCHEMA = "country string, day date, cases double"
BASE = dt.date(2020, 2, 20)


@st.composite
def series(draw):
    rows = []
    for key in draw(st.lists(st.sampled_from(["a", "b", "Val_d'c", "d d"]), min_size=1, max_size=3, unique=True)):
        offsets = sorted(draw(st.sets(st.integers(0, 40), min_size=1, max_size=12)))
        for off in offsets:
            value = draw(st.one_of(st.none(), st.integers(-5, 50).map(float)))
            rows.append((key, BASE + dt.timedelta(days=off), value))
    return rows


def brute_force(rows, method):
    """Dense filled series per key by walking the days, then a 7-row mean and the scaled change."""
    out = {}
    for key in {r[0] for r in rows}:
        reports = sorted((r[1], r[2]) for r in rows if r[0] == key)
        filled = [(reports[0][0], reports[0][1], False)]
        for (d1, _), (d2, v2) in zip(reports, reports[1:]):
            diff = (d2 - d1).days
            for i in range(1, diff):
                share = None if v2 is None else (v2 / (diff + 1) if method == "share" else v2 / diff)
                filled.append((d1 + dt.timedelta(days=i), share, True))
            own = v2 if (method == "share" or diff == 1 or v2 is None) else v2 / diff
            filled.append((d2, own, False))
        prev_ma = None
        for i, (day, value, imputed) in enumerate(filled):
            window = [v for _, v, _ in filled[max(0, i - 6): i + 1] if v is not None]
            ma = sum(window) / len(window) if window else None
            change = (ma - prev_ma) / 100 if ma is not None and prev_ma is not None else None
            out[(key, day)] = (value, imputed, ma, 0.0 if change is None else change)
            prev_ma = ma
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series(), method=st.sampled_from(["share", "spread"]))
def test_fill_and_scores_match_brute_force(spark, rows, method):
    reports = spark.createDataFrame(rows, SCHEMA).repartition(3)
    scored = trend.series_statistics(reports, fill=method).collect()
    expected = brute_force(rows, method)
    got = {(r["country"], r["day"]): (r["cases"], r["imputed"], r["mov_average"], r["perc_increase"]) for r in scored}
    assert got.keys() == expected.keys()
    for k, (value, imputed, ma, pi) in expected.items():
        g = got[k]
        assert g[1] is imputed
        assert close(g[0], value) and close(g[2], ma) and close(g[3], pi), (k, g, expected[k])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series())
def test_filled_series_dense_unique_and_totals(spark, rows):
    reports = spark.createDataFrame(rows, SCHEMA)
    filled = gaps.fill_missing_days(reports).collect()
    by_key = {}
    for r in filled:
        by_key.setdefault(r["country"], []).append(r["day"])
    for key, days in by_key.items():
        assert len(days) == len(set(days))
        assert len(days) == (max(days) - min(days)).days + 1
    reported = {(r[0], r[1]): r[2] for r in rows}
    for r in filled:
        if not r["imputed"]:
            assert r["cases"] == reported[(r["country"], r["day"])]
    totals = {r["country"]: r for r in gaps.fill_totals(reports).collect()}
    for key, t in totals.items():
        assert close(t["spread"], t["reported"])
        if all(v is None or v >= 0 for k, _, v in rows if k == key) and t["reported"] is not None:
            assert t["share"] >= t["reported"] - 1e-9
