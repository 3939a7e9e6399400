"""Find phrases: words of one language that stand together far more often than apart.

Counts come from suffix trees over words, three words deep. The text of a corpus is
too large for one tree, so its suffixes are dealt out by their first word, in groups that
each fit a memory budget. A word with more occurrences than the budget is extended: its
suffixes are dealt out by the second word as well, and by all three if the
second is as common. Every group is built on its own from its leaves, the different word
triples with their numbers, and the number of a shorter phrase is the total of
the leaves below it.

Scale notes. Two passes read the texts. The first counts words, which gives the groups
and leaves out words too rare for any phrase. The second sends leaves, combined by
each task and packed by group, so frequent phrases travel as one entry per
task and no group outgrows the budget, whatever the texts repeat. What is sent to all
tasks is a table of fixed size plus the words over the budget, at most one for each group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesrank.llm import texts as tx
from seriesrank.sources.scratch import fresh_folder

FEWEST = 10
TOP = 2000
COVERED_PERCENT = 50
GROUP_WORDS = 500_000
SLICE_BYTES = 2 << 20
NO_LANGUAGE = "und"

_BUCKET_BITS = 20
_FLAG_BITS = 6
_LEAF = np.dtype([("first", "<u8"), ("second", "<u8"), ("third", "<u8"), ("n", "<u4")])
_NODES = "first long, second long, third long, n long"

PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(10, 14)]] = True
WORD_BYTES = ~PIECE_ENDS
WORD_BYTES[[32, 9]] = False


class Sequence(NamedTuple):
    """Words of several texts in order; ``joined`` is true where the next word follows in the same piece."""

    low: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    keys: np.ndarray
    joined: np.ndarray


class Groups(NamedTuple):
    """Which group of suffixes a first word belongs to, and which words are frequent.

    ``of_bucket`` and ``flags`` are looked up by a word's key; ``common`` lists the
    words over the budget, whose suffixes have ``parts`` groups from ``start`` on.
    Suffixes of two common words have the last groups, from ``pairs`` on.
    """

    of_bucket: np.ndarray
    flags: np.ndarray
    common: np.ndarray
    start: np.ndarray
    parts: np.ndarray
    pairs: int
    pair_parts: int


def _language_key(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def word_sequence(batch: pa.RecordBatch) -> Sequence:
    """Words in lower case; a word's key holds its language."""
    data, offsets = tx.text_bytes(batch.column("text"))
    low = tx.LOWER[data]
    words = tx.find_words(low, offsets, WORD_BYTES)
    texts = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
    langs = batch.column("lang").dictionary_encode()
    salts = np.array([_language_key(lang) for lang in langs.dictionary.to_pylist()], np.uint64)
    keys = tx.mixed(words.keys + salts[langs.indices.to_numpy()][texts]) if texts.size else words.keys
    piece = np.cumsum(PIECE_ENDS[low], dtype=np.int64)[words.starts] + texts
    joined = np.append(piece[1:] == piece[:-1], False)[: keys.size]
    return Sequence(low, words.starts, words.ends, texts, np.maximum(keys, np.uint64(1)), joined)


def _spans(low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans as strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(starts.size, pa.py_buffer(offsets), pa.py_buffer(low[at])).cast(pa.string())


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.text_slices(batches, SLICE_BYTES):
        words = word_sequence(batch)
        keys, at, n = np.unique(words.keys, return_index=True, return_counts=True)
        lang = batch.column("lang").take(pa.array(words.texts[at]))
        spelt = _spans(words.low, words.starts[at], words.ends[at])
        yield pa.record_batch([pa.array(keys.view(np.int64)), lang, spelt, pa.array(n)], names=["key", "lang", "word", "f"])


def count_words(texts: DataFrame) -> DataFrame:
    """All words of every language with their keys and numbers, kept in the shared folder."""
    spark = texts.sparkSession
    folder = fresh_folder(spark, "phrase-words")
    found = texts.mapInArrow(_count_words, "key long, lang string, word string, f long")
    found.groupBy("key", "lang", "word").agg(F.sum("f").alias("f")).write.parquet(folder)
    words = spark.read.parquet(folder)
    if words.groupBy("key").count().where("count > 1").limit(1).count():
        raise RuntimeError("two words have the same 64-bit key, so phrases cannot be counted exactly")
    return words


def plan_groups(frequent: DataFrame, group_words: int) -> Groups:
    """Deal out suffixes by their first word so that no group has many more than ``group_words``."""
    common = frequent.where(F.col("f") > group_words).select("key", "f").toArrow()
    bucket = F.shiftrightunsigned("key", 64 - _BUCKET_BITS)
    flag = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - _BUCKET_BITS - _FLAG_BITS}) & 63 as int))")
    summed = frequent.groupBy(bucket.alias("bucket")).agg(
        F.sum(F.when(F.col("f") <= group_words, F.col("f")).otherwise(0)), F.bit_or(flag)
    )
    buckets, sizes, bits = (column.to_numpy() for column in summed.toArrow().columns)
    size, flags = np.zeros(1 << _BUCKET_BITS, np.int64), np.zeros(1 << _BUCKET_BITS, np.uint64)
    size[buckets], flags[buckets] = sizes, bits.view(np.uint64)
    of_bucket = ((np.cumsum(size) - size) // group_words).astype(np.int32)
    keys, f = common["key"].to_numpy().view(np.uint64), common["f"].to_numpy()
    order = np.argsort(keys)
    parts = -(-f[order] // group_words)
    start = int(of_bucket[-1]) + 1 + np.cumsum(parts) - parts
    pairs = int(of_bucket[-1]) + 1 + int(parts.sum())
    return Groups(of_bucket, flags, keys[order], start, parts, pairs, max(int(parts.sum()), 1))


def _is_frequent(keys: np.ndarray, groups: Groups) -> np.ndarray:
    """True for every frequent word, and for a few others that share a flag."""
    flag = (keys >> np.uint64(64 - _BUCKET_BITS - _FLAG_BITS)) & np.uint64(63)
    return (groups.flags[keys >> np.uint64(64 - _BUCKET_BITS)] >> flag) & np.uint64(1) == 1


def _group_of(first: np.ndarray, second: np.ndarray, third: np.ndarray, groups: Groups) -> np.ndarray:
    found = groups.of_bucket[first >> np.uint64(64 - _BUCKET_BITS)].astype(np.int64)
    if not groups.common.size:
        return found
    at = np.minimum(np.searchsorted(groups.common, first), groups.common.size - 1)
    extended = groups.common[at] == first
    both = extended & np.isin(second, groups.common)
    part = tx.mixed(second) % groups.parts[at].astype(np.uint64)
    found = np.where(extended, groups.start[at] + part.astype(np.int64), found)
    spread = tx.mixed(first + tx.mixed(second + tx.mixed(third))) % np.uint64(groups.pair_parts)
    return np.where(both, groups.pairs + spread.astype(np.int64), found)


def _leaves(words: Sequence, groups: Groups) -> tuple[np.ndarray, np.ndarray]:
    """The different suffixes of two or three frequent words with their numbers, and their groups, in order."""
    frequent = _is_frequent(words.keys, groups)
    follows = np.append(words.joined[:-1] & frequent[1:], False)[: frequent.size]
    at = np.flatnonzero(frequent & follows)
    first, second = words.keys[at], words.keys[at + 1]
    third = np.where(follows[at + 1], words.keys[np.minimum(at + 2, words.keys.size - 1)], np.uint64(0))
    group = _group_of(first, second, third, groups)
    order = np.lexsort((third, second, first, group))
    columns = [column[order] for column in (first, second, third)]
    starts = _changes(columns)
    leaves = np.empty(starts.size, _LEAF)
    for name, column in zip(("first", "second", "third"), columns):
        leaves[name] = column[starts]
    leaves["n"] = np.diff(np.append(starts, at.size))
    return leaves, group[order][starts]


def _changes(columns: list[np.ndarray]) -> np.ndarray:
    """Where sorted rows differ from the one before."""
    new = np.zeros(columns[0].size, bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _read_group(table: pa.Table, fewest: int, pairs: int) -> pa.Table:
    """Build one group's tree from its leaves and read the numbers of all phrases of two and three words."""
    leaves = np.concatenate([np.frombuffer(packed, _LEAF) for packed in table["leaves"].to_pylist()])
    leaves = leaves[np.lexsort((leaves["third"], leaves["second"], leaves["first"]))]
    first, second, third = leaves["first"], leaves["second"], leaves["third"]
    n = leaves["n"].astype(np.int64)
    found = []
    for columns, least in (([first, second], 1 if table["part"][0].as_py() >= pairs else fewest), ([first, second, third], fewest)):
        starts = _changes(columns)
        total = np.add.reduceat(n, starts)
        kept = total >= least
        if len(columns) == 3:
            kept &= third[starts] != 0
        words = [column[starts][kept].view(np.int64) for column in columns]
        found.append([*words, *[np.zeros(kept.sum(), np.int64)] * (3 - len(columns)), total[kept]])
    return pa.table([np.concatenate(column) for column in zip(*found)], names=["first", "second", "third", "n"])


def count_phrases(texts: DataFrame, frequent: DataFrame, fewest: int = FEWEST, group_words: int = GROUP_WORDS) -> DataFrame:
    """Numbers of all phrases of two (``third`` is 0) and three words with ``fewest`` or more, in the shared folder."""
    groups = plan_groups(frequent, group_words)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.text_slices(batches, SLICE_BYTES):
            leaves, group = _leaves(word_sequence(batch), groups)
            starts = _changes([group])
            packed = [part.tobytes() for part in np.split(leaves, starts[1:])] if starts.size else []
            yield pa.record_batch([pa.array(group[starts]), pa.array(packed, pa.binary())], names=["part", "leaves"])

    pairs = groups.pairs
    counted = (
        texts.mapInArrow(pack, "part long, leaves binary")
        .groupBy("part")
        .applyInArrow(lambda table: _read_group(table, fewest, pairs), _NODES)
    )
    folder = fresh_folder(texts.sparkSession, "phrase-counts")
    counted.groupBy("first", "second", "third").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest).write.parquet(folder)
    return texts.sparkSession.read.parquet(folder)


def _score(a: str, left: str, right: str) -> Column:
    """``1000000 * a * a / (left * right)``, rounded down; exact for up to 1e14 words."""
    a, left, right = (f"cast({name} as decimal(14, 0))" for name in (a, left, right))
    return F.expr(f"cast(({a} * {a} * cast(1000000 as decimal(7, 0))) div ({left} * {right}) as long)")


def score_phrases(frequent: DataFrame, counted: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Each phrase with the cut that speaks least for it, without those that are mostly part of a longer one."""

    def word(place: int, key: str) -> DataFrame:
        return frequent.select(
            F.col("key").alias(key), F.col("word").alias(f"word{place}"), F.col("f").alias(f"f{place}"), F.col("lang").alias(f"lang{place}")
        )

    two = counted.where("third = 0").select("first", "second", F.col("n").alias("a"))
    three = counted.where("third != 0").withColumnRenamed("n", "a")
    inside = three.select("first", "second", "a").union(three.select("second", "third", "a"))
    longer = inside.groupBy("first", "second").agg(F.max("a").alias("longer"))
    alone = two.join(longer, ["first", "second"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent)
    )
    pairs = (
        alone.join(word(1, "first"), "first")
        .join(word(2, "second"), "second")
        .select("lang1", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", "f1", "f2", _score("a", "f1", "f2").alias("score"))
    )
    cuts = (
        three.join(two.select("first", "second", F.col("a").alias("head")), ["first", "second"])
        .join(two.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("tail")), ["second", "third"])
        .join(word(1, "first"), "first")
        .join(word(2, "second"), "second")
        .join(word(3, "third"), "third")
        .withColumns({"early": _score("a", "f1", "tail"), "late": _score("a", "head", "f3")})
    )
    late = F.col("late") < F.col("early")
    triples = cuts.select(
        "lang1",
        F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"),
        "a",
        F.when(late, F.col("head")).otherwise(F.col("f1")),
        F.when(late, F.col("f3")).otherwise(F.col("tail")),
        F.least("early", "late"),
    )
    return pairs.union(triples).toDF("lang", "phrase", "a", "l", "r", "score")


def mine_phrases(
    docs: DataFrame,
    fewest: int = FEWEST,
    top: int = TOP,
    covered_percent: int = COVERED_PERCENT,
    group_words: int = GROUP_WORDS,
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has two or three words, lower-cased in A-Z, that stand together ``a`` times, at
    least ``fewest``, without punctuation or a line break between them. Of its cuts into two parts,
    which occur ``l`` and ``r`` times, the one with the lowest score counts. A phrase is left out
    if a longer one holds ``covered_percent`` or more of its occurrences. ``n`` counts the
    language's words. Ties go to the more frequent phrase, then to the first in byte order.

    A null language is ``und`` and a null text is empty. Repeated rows count each time, other columns
    are left aside, and an empty table gives no phrases.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    words = count_words(texts)
    frequent = words.where(F.col("f") >= fewest)
    scored = score_phrases(frequent, count_phrases(texts, frequent, fewest, group_words), covered_percent)
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
