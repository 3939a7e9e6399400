"""Parquet tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Rows that one task sorts in memory at ease.
ROWS_PER_TASK = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` in ``folder``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def task_count(rows: DataFrame) -> int:
    """Among how many tasks to deal ``rows`` out, so that a task's share stays the same as tables grow.

    Shuffles are otherwise divided by their compressed size, which says little
    about the memory that sorting them takes. ``rows`` should come straight
    from a Parquet table, whose rows are counted from the file footers.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))
