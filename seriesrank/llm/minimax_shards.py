"""Shards of nearly equal size in which equal texts stay together.

Texts are put in the order of their digests, which scatters related documents,
and all copies of one text are one group. The shards are runs of groups in that
order. The smallest capacity at which the groups fit the shards is found by
binary search: a capacity is checked greedily, by filling one shard after the
other. The order is then cut so that no shard exceeds that capacity and each
comes as near as it can to an even part of what is left.

Everything runs as DataFrame operations. A greedy step looks up the last group
that ends within a capacity. The cuts for a larger capacity never lie before
those for a smaller one, so the search narrows the ranges in which cuts can
fall; once they hold at most ``KNOWN_ENDS`` groups, their ends are fetched and
the remaining steps need no further jobs.

Odd rows: a null text counts as an empty one; repeated ids are placed row by
row; only with fewer groups than shards do shards stay empty.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesrank.sources.scratch import fresh_folder

KNOWN_ENDS = 100_000
_SLICE_BITS = 33


def _written(table: DataFrame, purpose: str) -> DataFrame:
    folder = fresh_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _group_ends(rows: DataFrame) -> DataFrame:
    """``group, bytes, end``: each group's size and the running sum of sizes up to it, in the order of groups."""
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.max("row").alias("row"))
    groups = groups.withColumn("slice", F.shiftright("row", _SLICE_BITS))
    slices = groups.groupBy("slice").agg(F.sum("bytes").alias("slice_bytes"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("slice", F.coalesce(F.sum("slice_bytes").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("slice").orderBy("row")
    return groups.withColumn("end", F.sum("bytes").over(within)).join(slices, "slice").select(
        "group", "bytes", (F.col("end") + F.col("before")).alias("end")
    )


def _nearest(ends: list[int]) -> Callable[[int], int]:
    return lambda position: ends[bisect_right(ends, position) - 1]


def greedy_cuts(capacity: int, shards: int, last_end: Callable[[int], int]) -> list[int]:
    """Where each shard ends if every one is filled up to ``capacity``; ``last_end(x)`` is the last group end up to x."""
    cuts, at = [], 0
    for _ in range(shards):
        at = last_end(at + capacity)
        cuts.append(at)
    return cuts


def smallest_capacity(ends: DataFrame, shards: int) -> list[int]:
    """The ends of the shards at the smallest capacity for which ``shards`` shards hold all groups."""
    total, largest = ends.agg(F.max("end"), F.max("bytes")).first()
    if not total:
        return [0] * shards

    def look_up(position: int) -> int:
        return ends.where(F.col("end") <= position).agg(F.coalesce(F.max("end"), F.lit(0))).first()[0]

    low = max(-(-total // shards), largest)
    cuts = greedy_cuts(low, shards, look_up)
    if cuts[-1] == total:
        return cuts
    high = low + largest
    low_cuts, high_cuts = cuts, greedy_cuts(high, shards, look_up)
    last_end = look_up
    while high - low > 1:
        if last_end is look_up:
            ranges = F.lit(False)
            for first, last in zip(low_cuts, high_cuts, strict=True):
                ranges |= F.col("end").between(first, last)
            known = [x[0] for x in ends.where(ranges).select("end").limit(KNOWN_ENDS + 1).collect()]
            if len(known) <= KNOWN_ENDS:
                known = sorted({0, *known})
                last_end = _nearest(known)
        middle = (low + high) // 2
        cuts = greedy_cuts(middle, shards, last_end)
        if cuts[-1] == total:
            high, high_cuts = middle, cuts
        else:
            low, low_cuts = middle, cuts
    return high_cuts


def even_cuts(ends: DataFrame, shards: int, capacity: int) -> list[int]:
    """Ends of shards of even size within ``capacity``, each with a group at least while there are enough.

    Going back from the end, full shards show how far each cut must have come for the rest to fit.
    """
    tail = [x[0] for x in ends.orderBy(F.col("end").desc()).limit(shards).select("end").collect()]
    if not tail:
        return [0] * shards
    end = F.col("end")
    needed = [tail[0]]
    for _ in range(shards - 1):
        first = ends.where(end >= needed[-1] - capacity).agg(F.min("end")).first()[0] if needed[-1] > capacity else 0
        needed.append(first)
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        aim = at + (tail[0] - at) // left
        following, below, above, most = ends.agg(
            F.min(F.when(end > at, end)), F.max(F.when(end <= aim, end)), F.min(F.when(end > aim, end)), F.max(F.when(end <= at + capacity, end))
        ).first()
        if following is not None:
            nearest = min((x for x in (below, above) if x is not None), key=lambda x: abs(x - aim))
            latest = tail[left - 1] if len(tail) >= left else 0
            at = max(min(nearest, most, latest), needed[left - 1], following)
        cuts.append(at)
    return [*cuts, tail[0]]


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document; slots count from 0 in each shard."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.substring(F.sha2(text, 256), 1, 32).alias("group"),
    )
    order = ["group", "doc_id"]
    rows = _written(rows, "shard-sizes").repartitionByRange(*order).sortWithinPartitions(*order)
    rows = _written(rows.withColumn("row", F.monotonically_increasing_id()), "shard-order")
    ends = _written(_group_ends(rows), "shard-groups")

    fullest = smallest_capacity(ends, shards)
    capacity = max(after - before for before, after in zip([0, *fullest], fullest))
    cuts = sorted(set(even_cuts(ends, shards, capacity)))
    last_groups = sorted(x[0] for x in ends.where(F.col("end").isin(cuts)).select("group").collect())
    shard = F.lit(0)
    for group in last_groups[:-1]:
        shard += (F.col("group") > group).cast("int")
    rows = rows.withColumn("shard", shard).withColumn("slice", F.shiftright("row", _SLICE_BITS))

    runs = rows.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first_row"))
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "slice", "first_row", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    return rows.join(runs, ["shard", "slice"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row") + F.col("before")).alias("slot")
    )
