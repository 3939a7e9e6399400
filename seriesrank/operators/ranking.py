"""Daily rankings of keys by score.

Scores that are equal on paper can differ in their last bits, so keys are
compared on the score rounded to ``precision`` decimals (9 by default), and
equal rounded scores are ordered by key ascending. Spark compares strings by
their UTF-8 bytes, which is code-point order.

``top_k_per_day`` is a ``row_number`` window partitioned by day with a
``<= k`` filter. Spark plans it as a partial ``WindowGroupLimit`` before the
shuffle by day and a final one after it, so each task sends at most ``k`` rows
per day however many keys exist. The rounded score is a column of its own: inside
a sort order it would be rounded anew for every comparison. Ranking every key (``rank_all_per_day``)
cannot be cut down that way; it numbers range-partitioned slices instead of
sorting a whole day in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesrank.operators.ordering import position_in_order, top_n
from seriesrank.sources.scratch import fresh_folder

DEFAULT_PRECISION = 9

_ROUNDED = "__rounded_score"


def with_rounded_score(scored: DataFrame, score: str, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Add the score as it is compared.

    Adding 0.0 turns a rounded -0.0 into 0.0, so it ties with 0.0 and the tie
    is broken by key.
    """
    return scored.withColumn(_ROUNDED, F.round(F.col(score), precision) + F.lit(0.0))


def ranking_order(key: str) -> list[Column]:
    """Best first, on rows ``with_rounded_score``: rounded score descending, then key ascending."""
    return [F.col(_ROUNDED).desc(), F.col(key).asc()]


def top_k_per_day(
    scored: DataFrame,
    k: int = 10,
    score: str = "perc_increase",
    key: str = "country",
    day: str = "day",
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """The ``k`` best keys of each day as rows ``(day, rank, key, score)``; each day ranked afresh."""
    w = Window.partitionBy(day).orderBy(*ranking_order(key))
    return (
        with_rounded_score(scored.select(day, key, score), score, precision)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(day, "rank", key, score)
    )


def ranked_list(ranked: DataFrame, key: str = "country", day: str = "day", name: str = "top_ten") -> DataFrame:
    """Pack each day's ranked rows into one list of keys in rank order, rank 1 first.

    The input is already partitioned by day, so this aggregate adds no
    shuffle; each list holds at most ``k`` entries.
    """
    pairs = F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(key).alias("key"))))
    return ranked.groupBy(day).agg(F.transform(pairs, lambda p: p.getField("key")).alias(name))


def rank_all_per_day(
    scored: DataFrame,
    score: str = "perc_increase",
    key: str = "country",
    day: str = "day",
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Every key's rank on every day: 1, 2, 3 ... without gaps, in ranking order.

    Numbering reads its rows twice, first to divide their order into slices. So
    the scores are written to the shared folder once instead of computed twice.
    """
    folder = fresh_folder(scored.sparkSession, "scores")
    with_rounded_score(scored.select(day, key, score), score, precision).write.parquet(folder)
    written = scored.sparkSession.read.parquet(folder)
    ranked = position_in_order(written, ranking_order(key), group=[day], name="rank")
    return ranked.select(day, key, "rank", score)


def top_days_per_key(ranked: DataFrame, key: str = "country", day: str = "day") -> DataFrame:
    """Per ranked key: days in the ranking, best rank, first and last ranked day."""
    return ranked.groupBy(key).agg(
        F.count(F.lit(1)).alias("days_in_top"),
        F.min("rank").alias("best_rank"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def frozen_top_ten(
    scored: DataFrame,
    interval: DataFrame,
    size: int = 10,
    score: str = "perc_increase",
    key: str = "country",
    day: str = "day",
    name: str = "top_ten",
    keys: DataFrame | None = None,
) -> DataFrame:
    """The daily list of a ten-slot ranking buffer that is filled once and never reset.

    Earlier daily rankings were produced this way, and this operator lets them
    be reproduced and compared. The buffer is filled by offering every key on
    every day of the common interval, one day after another, and is never
    reset; a full buffer never changes, and entries are kept in ascending
    score order, ties in the order they were offered. So every day shows the buffer as it stands after that
    day's offers: the first ``size`` offers, sorted ascending. Keys are
    offered in ascending key order each day, the order in which the clean
    reports list them.

    The offer at position ``p = i * K + r`` (day index ``i``, key number
    ``r`` of ``K`` keys) enters the buffer when ``p < size``, so only the first
    ``ceil(size / K)`` days and the first ``size`` keys matter. Those at most
    ``size`` entries are found with bounded top-n steps, and the day spine is
    joined to their at most ``size`` cumulative buffers on an equality key.
    ``keys`` lists all keys when ``scored`` holds only the first ``size`` of them.
    """
    from seriesrank.operators.coverage import day_spine, interval_bounds

    start, end = interval_bounds(interval)
    keys = scored.select(key).distinct() if keys is None else keys
    key_count = keys.agg(F.count(F.lit(1)).alias("n")).scalar()
    first_keys = top_n(keys, size, [F.col(key).asc()], "__key_no").withColumn("__key_no", F.col("__key_no") - 1)
    day_no = F.datediff(F.col(day), start)
    entries = (
        scored.where((F.col(day) >= start) & (F.col(day) < end) & (day_no < size))
        .join(F.broadcast(first_keys), on=key, how="inner")
        .select(
            key,
            day_no.alias("__day_no"),
            (day_no * key_count + F.col("__key_no")).alias("__offer"),
            F.col(score).alias("__score"),
        )
        .where(F.col("__offer") < size)
    )
    grown = Window.partitionBy(F.lit(0)).orderBy("__day_no").rangeBetween(Window.unboundedPreceding, 0)
    buffers = (
        entries.withColumn(
            "__buffer", F.collect_list(F.struct("__score", "__offer", F.col(key).alias("key"))).over(grown)
        )
        .groupBy("__day_no")
        .agg(F.first("__buffer").alias("__buffer"))
        .select(
            "__day_no",
            F.transform(F.array_sort("__buffer"), lambda e: e.getField("key")).alias(name),
        )
    )
    last_fill_day = buffers.agg(F.max("__day_no").alias("m")).scalar()
    spine = day_spine(interval).withColumn("__day_no", F.least(F.datediff(F.col("day"), start), last_fill_day))
    return spine.join(F.broadcast(buffers), on="__day_no", how="inner").select(F.col("day").alias(day), name)
