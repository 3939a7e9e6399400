"""Helpers shared by the tests: DuckDB over the parquet tables, and result comparison."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def table_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every parquet table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in (_norm(v) for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected_cols: list[str], expected_rows: list[tuple], label: str = "") -> None:
    """The Spark result equals the expected multiset of rows, by column name, floats to 1e-9."""
    got_cols = spark_df.columns
    assert got_cols == expected_cols, f"{label}: columns {got_cols} != {expected_cols}"
    got = [tuple(list(v) if isinstance(v, list) else v for v in r) for r in spark_df.collect()]
    exp = [tuple(list(v) if isinstance(v, (list, tuple)) else v for v in r) for r in expected_rows]
    assert len(got) == len(exp), f"{label}: {len(got)} rows != {len(exp)} expected"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y) for x, y in zip(g, e))]
    assert not bad, f"{label}: {len(bad)} rows differ, first {bad[:3]}"
