"""SQL over named views, with values bound as parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame


def query_view(df: DataFrame, view_name: str, sql_text: str, args: dict | None = None) -> DataFrame:
    """Register ``df`` as the temporary view ``view_name`` and run ``sql_text`` on it.

    Values are passed in ``args`` and referenced as ``:name`` markers, so a
    key holding a quote or backtick stays data and is never pasted into the
    query text.
    """
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(sql_text, args=args or {})
