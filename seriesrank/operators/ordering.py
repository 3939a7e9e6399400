"""Positions in an order, computed without pulling a group into one task.

``top_n`` keeps the first ``n`` rows of an order. Every task keeps its own
first ``n`` rows (``TakeOrderedAndProject``), one merge sees at most ``n`` rows
per task, and a window then numbers only the ``n`` rows that are left.

``position_in_order`` numbers all rows of a (possibly huge) group. A plain
``row_number`` window would sort each whole group in one task. Instead the
rows are range-partitioned on the order, each task numbers its own slice, and
a small table of per-slice counts turns local numbers into global ones. The
count table has at most one row per (slice, group) that meets, which is at
most the number of slices plus the number of groups, so it is broadcast.

Slice numbers and local numbers depend on how a shuffle was read, which
adaptive execution may change between two reads of the same shuffle. So the
numbered slices are written once as a table in the shared checkpoint folder
and both the counts and the rows are read from that table; a lost executor
cannot make them disagree either.

``position_in_series`` numbers the rows of many short series, key by key. The
number of rows of each key says where its rows begin, so the rows go straight
to their place and no sample of them is taken to find the slices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesrank.sources import tables
from seriesrank.sources.scratch import fresh_folder

_PART = "__slice"
_ROW_ID = "__row_id"
_COUNT = "__count"
_FIRST_ID = "__first_id"
_OFFSET = "__offset"
_SLICE = "__slice_no"
_SLICE_OFFSET = "__slice_offset"

# The lower bits of monotonically_increasing_id, which number the rows of one partition.
_ROW_BITS = (1 << 33) - 1


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``, numbered 1 to n in ``rank_col``.

    ``order`` must be a total order for the result to be the same on every run.
    """
    if n <= 0:
        return df.withColumn(rank_col, F.lit(0)).where(F.lit(False))
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return df.orderBy(*order).limit(n).withColumn(rank_col, F.row_number().over(w))


def position_in_order(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within its ``group``.

    ``group`` columns and ``order`` together must be a total order (unique per
    row). Positions are 1, 2, 3 ... without gaps in each group.

    Runs one job that writes the numbered slices to a fresh folder in the
    session's shared checkpoint folder; the result reads that table.
    """
    group = list(group)
    sort_keys = [F.col(g).asc() for g in group] + list(order)
    spark = df.sparkSession
    folder = fresh_folder(spark, "positions")
    (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW_ID, F.monotonically_increasing_id())
        .write.parquet(folder)
    )
    sliced = spark.read.parquet(folder)
    counts = sliced.groupBy(_PART, *group).agg(
        F.count(F.lit(1)).alias(_COUNT), F.min(_ROW_ID).alias(_FIRST_ID)
    )
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(_OFFSET, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0))).select(
        _PART, *group, _OFFSET, _FIRST_ID
    )
    joined = sliced.join(F.broadcast(offsets), on=[_PART, *group], how="inner")
    return joined.withColumn(
        name, (F.col(_OFFSET) + (F.col(_ROW_ID) - F.col(_FIRST_ID)) + 1).cast("bigint")
    ).drop(_PART, _ROW_ID, _OFFSET, _FIRST_ID)


def position_in_series(df: DataFrame, key: str = "country", day: str = "day", name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row by key, then day; the rows come in that order.

    Keys must not be null and have one row per day, as in the clean reports.

    Runs one job that writes ``df`` to a fresh folder in the session's shared
    checkpoint folder, so that it is computed once. The rows of each key are
    counted from there, and a table of one row per key, with the position at
    which the key begins, is broadcast. Slices hold whole keys.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, "series")
    df.write.parquet(folder)
    rows = spark.read.schema(df.schema).parquet(folder)
    slices = max(1, math.ceil(rows.count() / tables.ROWS_PER_TASK))
    earlier = Window.partitionBy(F.lit(0)).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias(_COUNT))
        .select(key, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_OFFSET))
        .withColumn(_SLICE, F.floor(F.col(_OFFSET) / tables.ROWS_PER_TASK).cast("int"))
        .withColumn(_SLICE_OFFSET, F.min(_OFFSET).over(Window.partitionBy(_SLICE)))
    )
    # A given number of partitions is kept as it is, so each holds exactly one slice.
    placed = rows.join(F.broadcast(starts), on=key).repartitionById(slices, _SLICE).sortWithinPartitions(_OFFSET, day)
    row_no = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))
    return placed.withColumn(name, F.col(_SLICE_OFFSET) + row_no + 1).drop(_OFFSET, _SLICE, _SLICE_OFFSET)
