"""Benchmark passages in documents, found by a Wu-Manber search over words.

A benchmark item's windows are its runs of ``WINDOW`` consecutive words; a
shorter item is one window. For windows of one length, a shift table says for
each pair of words how far the search may jump when that pair ends the current
position, and pairs that end a window select a bucket of windows to compare
word by word. So most words of a document are never looked at.

The benchmark is searched in blocks of at most ``BLOCK_WORDS`` words, whose
tables are sent to the tasks one block at a time; a large benchmark takes more
passes, not more memory. All passes run in the same tasks, without a shuffle.

Odd rows: null or wordless texts and items have no windows; repeated items are
one item for each id; a null item id counts for hits but not in the item list.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesrank.llm import texts as tx

WINDOW = 10
# The tables of a block take about a kilobyte a word on the driver and in every worker.
BLOCK_WORDS = 200_000
_SPACED = np.where(tx.ALPHANUMERIC, tx.LOWER, 32).astype(np.uint8).tobytes()


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (in lower case), digits and characters outside ASCII."""
    return (text or "").encode().translate(_SPACED).split()


class WindowSearch:
    """Wu-Manber tables for windows of one length, and the search over a list of words."""

    def __init__(self, windows: dict[tuple[bytes, ...], set[str]], length: int) -> None:
        self.length = length
        self.block = min(2, length)
        self.most = length - self.block + 1
        self.shifts: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[tuple[list[bytes], set[str]]]] = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = b" ".join(window[end - self.block : end])
                self.shifts[pair] = min(self.shifts.get(pair, self.most), length - end)
            self.buckets[b" ".join(window[-self.block :])].append((list(window), items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The start of every occurrence and the items that have the window."""
        shift, most, two, n = self.shifts.get, self.most, self.block == 2, len(words)
        at = self.length
        while at <= n:
            pair = words[at - 2] + b" " + words[at - 1] if two else words[at - 1]
            step = shift(pair, most)
            if step:
                at += step
                continue
            start = at - self.length
            for window, items in self.buckets[pair]:
                if words[start:at] == window:
                    yield start, items
            at += 1


def search_tables(items: Iterable[tuple[str | None, str | None]], window: int = WINDOW) -> list[WindowSearch]:
    """One table for each length of window among ``(item id, text)`` pairs."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for at in range(len(words) - length + 1) if words else ():
            by_length[length][tuple(words[at : at + length])].update([] if item is None else [item])
    return [WindowSearch(windows, length) for length, windows in by_length.items()]


_FOUND = "n_words bigint, spans array<int>, items array<string>"


def _searcher(tables):
    """Add what one block of the benchmark finds to ``spans`` (starts and ends in turn) and ``items``."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = tables.value
        for batch in tx.text_slices(batches):
            counts, spans, found = [], batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = words_of(text)
                counts.append(len(words))
                for one in searches:
                    for start, items in one.find(words):
                        spans[i] += [start, start + one.length]
                        found[i] += items
            columns = [
                batch.column("doc_id"), batch.column("text"), pa.array(counts, pa.int64()),
                pa.array(spans, pa.list_(pa.int32())), pa.array([sorted(set(x)) for x in found], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "spans", "items"])

    return search


def _summary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits, digests = [], []
        for flat, items in zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True):
            reached = total = 0
            for start, end in sorted(zip(flat[::2], flat[1::2], strict=True)):
                total += max(0, end - max(start, reached))
                reached = max(reached, end)
            hits.append(total)
            digests.append(hashlib.sha256(",".join(items).encode()).hexdigest())
        columns = [
            batch.column("doc_id"), batch.column("n_words"), pa.array(hits, pa.int64()),
            pa.array([len(x) for x in batch.column("items").to_pylist()], pa.int64()), pa.array(digests),
            pa.array([h > 0 for h in hits]), batch.column("items"),
        ]
        names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items"]
        yield pa.RecordBatch.from_arrays(columns, names)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's ``(item id, text)`` rows in blocks of at most ``BLOCK_WORDS`` words, or one longer item."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct()
    for item, text in rows.toLocalIterator():
        words = len(words_of(text))
        if block and size + words > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += words
    yield block


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: words, words inside benchmark windows, and the items found there."""
    context = docs.sparkSession.sparkContext
    found = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<int>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in _blocks(benchmark):
        tables = context.broadcast(search_tables(block, window))
        found = found.mapInArrow(_searcher(tables), f"doc_id bigint, text string, {_FOUND}")
    return found.drop("text").mapInArrow(
        _summary,
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean, "
        "items array<string>",
    )
