"""Whole texts as numpy arrays: words, spans and their 64-bit keys, straight from Arrow string columns.

Arrow keeps all texts of a batch in one byte buffer. The functions here work
on that buffer as a whole, so a task spends no Python time per word. Batches
are cut into slices of about ``SLICE_BYTES`` of text; a longer text is a slice
of its own, so memory is bounded by the longest text and nothing is truncated.

The key of a byte span is a polynomial hash modulo 2**64, taken from running
sums, then mixed. Equal spans always have equal keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

# ASCII letters and digits, and every byte of a character outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Words(NamedTuple):
    """Words of several texts: byte positions, the index of each text's first word, and keys."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    keys: np.ndarray


def text_slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of ``text``, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column("text"))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the position where each begins (one more for the end); null is empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _powers[0].size <= n:
        size = max(2 * SLICE_BYTES, n + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def running_sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_keys`` takes the key of any span of ``values``."""
    up, _ = _power_tables(values.size)
    sums = np.zeros(values.size + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: values.size], out=sums[1:])
    return sums


def span_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit keys of the spans ``starts`` to ``ends`` (exclusive)."""
    _, down = _power_tables(sums.size)
    return mixed((sums[ends] - sums[starts]) * down[starts])


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit keys over all bits; different keys stay different."""
    keys = (keys ^ (keys >> np.uint64(32))) * _MIX
    return keys ^ (keys >> np.uint64(29))


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` within each text."""
    inside = np.zeros(data.size + 2, bool)
    inside[1:-1] = word_bytes[data]
    edge = np.zeros(data.size + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(starts, ends, np.searchsorted(starts, offsets), span_keys(running_sums(data), starts, ends))


def word_windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``length`` words within one text: index of its first word, its text's index, its key."""
    texts = np.repeat(np.arange(words.first.size - 1), np.diff(words.first))
    at = np.arange(words.keys.size)
    whole = at + length <= words.first[1:][texts]
    at = at[whole]
    return at, texts[whole], span_keys(running_sums(words.keys), at, at + length)


def counts_per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many ``marks`` are set between consecutive ``offsets``."""
    sums = np.zeros(marks.size + 1, np.int64)
    np.cumsum(marks, out=sums[1:])
    return np.diff(sums[offsets])


def repeated(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does its text hold it twice or more, and is it an extra one beyond the first."""
    salted = mixed(keys + texts.astype(np.uint64) * np.uint64(_BASE))
    order = np.argsort(salted, kind="stable")
    same = salted[order][1:] == salted[order][:-1]
    again, extra = np.zeros(keys.size, bool), np.zeros(keys.size, bool)
    extra[order[1:][same]] = True
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, extra
