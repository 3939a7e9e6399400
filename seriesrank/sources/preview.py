"""Bounded, ordered slices of a result for a person to look at."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order; the caller may ``show`` it.

    Planned as a per-task top-n and one merge of at most ``n`` rows per task.
    The order must be total for the slice to be the same on every run.
    """
    return df.orderBy(*order_by).limit(n)
