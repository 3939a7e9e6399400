"""Remove passages that an earlier document already has, with a logarithmic family of suffix arrays.

A byte is removed where it lies in a string of ``LENGTH`` bytes that also
starts in a document with a smaller id. Every start of such a string is a
suffix. A suffix array holds the starts of suffixes, ordered by a key of their
first ``LENGTH`` bytes. Where keys are equal, the bytes are compared,
so strings that share a key by chance stay apart.

Suffixes are dealt out by the smallest hash among the short grams of their
first ``LENGTH`` bytes, so equal strings always meet, and a run of neighbouring
suffixes travels as one piece of text. Each task takes its suffixes in document
order, batch by batch: a batch's suffixes are sorted and scanned against the
arrays of earlier batches; then they join them, and arrays of like size are
merged, so that there are few and each suffix is merged few times.

Runs that repeat within one slice of text are settled before the shuffle, so a
copied text or passage does not fill the task that owns its strings.

Odd rows: a null text is empty; null ids count as smaller than all others; rows
with the same id never remove each other's text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesrank.llm import texts as tx

LENGTH = 50
GRAM = 12
SLICE_BYTES = 2 << 20
GROUP_BYTES = 16 << 20
BATCH_SUFFIXES = 1 << 18

_PACKED = {"ids": np.int64, "marks": np.int32, "runs": np.int32, "starts": np.int32, "counts": np.int32}
_RUNS = "part int, " + ", ".join(f"{name} binary" for name in _PACKED) + ", data binary"
_SPAN_TYPES = {"ids": np.int64, "marks": np.int32, "starts": np.int32, "lengths": np.int32}
_SPANS = "part int, " + ", ".join(f"{name} binary" for name in _SPAN_TYPES)
_TEXTS = "part int, ids binary, marks binary, nulls binary, sizes binary, data binary"


def _compress(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values), 3)


def suffix_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes with the same smallest gram hash: first suffix, number of suffixes, hash."""
    n = data.size
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    eight = np.ndarray((n - 7,), np.uint64, np.ascontiguousarray(data), strides=(1,))
    tail = GRAM - 8
    least = tx.mixed(tx.mixed(eight[:-tail]) + eight[tail:])
    width, grams = 1, LENGTH - GRAM + 1
    while 2 * width <= grams:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < grams:
        least = np.minimum(least[: width - grams], least[grams - width :])
    whole = np.ones(least.size + 1, bool)
    whole[-1] = False
    for end in offsets[1:-1]:
        whole[max(0, end - LENGTH + 1) : end] = False
    fresh = np.append(True, (least[1:] != least[:-1]) | ~whole[:-2]) & whole[:-1]
    starts = np.flatnonzero(fresh)
    broken = np.flatnonzero(fresh | ~whole[:-1])
    ends = np.append(broken, least.size)[np.searchsorted(broken, starts, "right")]
    return starts, ends - starts, least[starts]


def document_parts(ids: np.ndarray, marks: np.ndarray, parts: int) -> np.ndarray:
    """The part of the documents that each id and mark belongs to."""
    keys = tx.mixed(ids.astype(np.int64).view(np.uint64) + marks.astype(np.int64).view(np.uint64))
    return (keys % np.uint64(parts)).astype(np.int64)


def _by_owner(owners: np.ndarray, order: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every owner with its items; ``order`` sorts the items by owner."""
    cuts = np.flatnonzero(np.diff(owners[order], prepend=-1, append=-1))
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(owners[order[start]]), order[start:end]


def same_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the spans ``a`` hold the same bytes as the spans ``b``."""
    same = lengths[a] == lengths[b]
    a, b = a[same], b[same]
    sizes = lengths[a]
    begins = np.cumsum(sizes) - sizes
    step = np.arange(sizes.sum()) - np.repeat(begins, sizes)
    differs = data[np.repeat(starts[a], sizes) + step] != data[np.repeat(starts[b], sizes) + step]
    same[same] = np.add.reduceat(differs, begins, dtype=np.int64) == 0 if a.size else True
    return same


def _rows(part: int, picked: np.ndarray, texts: np.ndarray, ids: np.ndarray, marks: np.ndarray, starts, counts, data):
    """One row that carries the ``picked`` runs, text by text."""
    owners, runs = np.unique(texts[picked], return_counts=True)
    values = (ids[owners], marks[owners], runs, starts[picked], counts[picked])
    packed = [_compress(v.astype(t)) for v, t in zip(values, _PACKED.values(), strict=True)]
    return [part, *packed, data]


def _dealer(parts: int):
    schema = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in _PACKED), ("data", pa.binary())])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.text_slices(batches, SLICE_BYTES):
            data, offsets = tx.text_bytes(batch.column("text"))
            starts, counts, hashes = suffix_runs(data, offsets)
            if not starts.size:
                continue
            ids, marks = batch.column("id").to_numpy(), batch.column("mark").to_numpy()
            texts = np.searchsorted(offsets, starts, "right") - 1
            lengths = counts + LENGTH - 1
            keys = tx.span_keys(tx.running_sums(data), starts, starts + lengths)
            order = np.lexsort((ids[texts], keys))
            first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
            earliest = np.empty(starts.size, np.int64)
            earliest[order] = np.repeat(order[first], np.diff(np.append(first, order.size)))
            known = ids[texts] > ids[texts[earliest]]
            later = np.flatnonzero(known)
            known[later] = same_spans(data, starts, lengths, later, earliest[later])

            places = starts - offsets[texts]
            rows = []
            if known.any():
                part = int(tx.mixed(keys[:1])[0] % np.uint64(parts))
                rows.append(_rows(part, np.flatnonzero(known), texts, ids, marks, places, counts, None))
            owners = np.where(known, parts, (tx.mixed(hashes) % np.uint64(parts)).astype(np.int64))
            order = np.argsort(owners, kind="stable")
            for part, picked in _by_owner(owners, order):
                if part == parts:
                    continue
                sizes = lengths[picked]
                at = np.repeat(starts[picked] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
                rows.append(_rows(part, picked, texts, ids, marks, places, counts, _compress(data[at])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, t) for column, t in zip(zip(*rows, strict=True), schema.types, strict=True)],
                schema=schema,
            )

    return deal


class SuffixFamily:
    """Suffix arrays over ``data``; sizes at least double from each array to the one before it.

    An array holds distinct strings of ``LENGTH`` bytes. An entry is one number: the start of a string in its
    ``low`` bits and above them as much of the string's key as fits, so that numbers sort as keys do.
    """

    def __init__(self, data: np.ndarray) -> None:
        self.strings = sliding_window_view(data, LENGTH)
        self.low = np.uint64((1 << data.size.bit_length()) - 1)
        self.levels: list[np.ndarray] = []

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the strings that start at ``a`` equal those at ``b``."""
        return (self.strings[a] == self.strings[b]).all(axis=1)

    def sort(self, keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The order of suffixes, equal strings side by side; their entries; which differ from the one before."""
        numbered = np.sort((keys & ~self.low) | np.arange(keys.size, dtype=np.uint64))
        order, heads = (numbered & self.low).astype(np.int64), numbered & ~self.low
        again = np.flatnonzero(heads[1:] == heads[:-1]) + 1
        equal = self.same(starts[order[again]], starts[order[again - 1]])
        if not equal.all():
            shared = np.unique(heads[again[~equal]])
            for at, end in zip(np.searchsorted(heads, shared), np.searchsorted(heads, shared, "right"), strict=True):
                group = order[at:end]
                strings = self.strings[starts[group]].view(f"S{LENGTH}")[:, 0]
                order[at:end] = group[np.argsort(strings, kind="stable")]
            equal = self.same(starts[order[again]], starts[order[again - 1]])
        fresh = np.ones(keys.size, bool)
        fresh[again[equal]] = False
        return order, heads | starts[order].astype(np.uint64), fresh

    def known(self, entries: np.ndarray) -> np.ndarray:
        """Which of the sorted entries have their string in some level."""
        found = np.zeros(entries.size, bool)
        heads = entries & ~self.low
        for level in self.levels:
            at = np.searchsorted(level, heads)
            left = np.flatnonzero((level[np.minimum(at, level.size - 1)] ^ heads) <= self.low)
            while left.size:
                equal = self.same(level[at[left]] & self.low, entries[left] & self.low)
                found[left[equal]] = True
                # Another string with the same head may follow.
                left = left[~equal]
                at[left] += 1
                left = left[at[left] < level.size]
                left = left[(level[at[left]] ^ heads[left]) <= self.low]
        return found

    def add(self, entries: np.ndarray) -> None:
        """Add sorted entries whose strings no level has, and merge levels of like size."""
        if entries.size:
            self.levels.append(entries)
        while len(self.levels) > 1 and self.levels[-2].size < 2 * self.levels[-1].size:
            self.levels[-2:] = [np.concatenate(self.levels[-2:])]
            self.levels[-1].sort()


def repeated_suffixes(family: SuffixFamily, keys: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which suffixes of a batch, in document order, an earlier document has; the batch joins the family."""
    order, entries, fresh = family.sort(keys, starts)
    known = family.known(entries[fresh])
    family.add(entries[fresh][~known])
    group = np.cumsum(fresh) - 1
    out = np.empty(keys.size, bool)
    out[order] = known[group] | (ids[order] > ids[order[fresh]][group])
    return out


def _unpacked(table: pa.Table) -> dict[str, np.ndarray]:
    """All runs of a table: id and mark of their text, place, number of suffixes."""
    out = {
        name: np.concatenate([np.frombuffer(zstandard.decompress(x), kind) for x in table.column(name).to_pylist()])
        for name, kind in _PACKED.items()
    }
    runs = out.pop("runs")
    return out | {name: np.repeat(out[name], runs) for name in ("ids", "marks")}


def _spans(parts: int, ids: np.ndarray, marks: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Removed spans, packed in one row for each part of the documents."""
    owners = document_parts(ids, marks, parts)
    order = np.lexsort((starts, ids, owners))
    rows = []
    for part, own in _by_owner(owners, order):
        values = (ids[own], marks[own], starts[own], counts[own] + LENGTH - 1)
        rows.append([part, *(_compress(v.astype(_SPAN_TYPES[k])) for k, v in zip(_SPAN_TYPES, values, strict=True))])
    schema = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in _SPAN_TYPES)])
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _scanner(parts: int):
    return lambda table: _scan(table, parts)


def _scan(table: pa.Table, parts: int) -> pa.Table:
    settled = table.filter(pc.is_null(table.column("data")))
    table = table.filter(pc.is_valid(table.column("data")))
    out = []
    if settled.num_rows:
        runs = _unpacked(settled)
        out.append(_spans(parts, runs["ids"], runs["marks"], runs["starts"], runs["counts"]))
    if table.num_rows:
        runs = _unpacked(table)
        lengths = runs["counts"].astype(np.int64) + LENGTH - 1
        offsets = np.cumsum(lengths) - lengths
        data, filled = np.empty(lengths.sum(), np.uint8), 0
        for packed in table.column("data"):
            piece = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8)
            data[filled : filled + piece.size] = piece
            filled += piece.size
        order = np.argsort(runs["ids"], kind="stable")
        ids, counts = runs["ids"][order], runs["counts"][order].astype(np.int64)
        family, at = SuffixFamily(data), 0
        reached = np.cumsum(counts)
        while at < order.size:
            end = int(np.searchsorted(reached, reached[at] + BATCH_SUFFIXES))
            end = int(np.searchsorted(ids, ids[min(end, order.size - 1)], "right"))
            out.append(_spans(parts, *_scanned(family, data, offsets, runs, order[at:end])))
            at = end
    return pa.concat_tables(out)


def _scanned(family: SuffixFamily, data: np.ndarray, offsets: np.ndarray, runs: dict, batch: np.ndarray):
    """Removed spans of one batch of runs: id and mark of their text, place, number of suffixes."""
    counts = runs["counts"][batch].astype(np.int64)
    sizes = counts + LENGTH - 1
    begins = np.cumsum(sizes) - sizes
    text = data[np.repeat(offsets[batch] - begins, sizes) + np.arange(sizes.sum())]
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(begins, counts) + step
    keys = tx.span_keys(tx.running_sums(text), at, at + LENGTH)
    ids = np.repeat(runs["ids"][batch], counts)
    places = np.repeat(offsets[batch], counts) + step
    hit = np.flatnonzero(repeated_suffixes(family, keys, places, ids))
    # Neighbouring suffixes of one run make one span.
    fresh = np.append(True, (np.diff(hit) > 1) | (step[hit][1:] == 0))[: hit.size]
    first = hit[fresh]
    lengths = np.diff(np.append(np.flatnonzero(fresh), hit.size))
    places = np.repeat(runs["starts"][batch], counts)[first] + step[first]
    return ids[first], np.repeat(runs["marks"][batch], counts)[first], places, lengths


def _sender(parts: int):
    """Pack whole texts into one row for each slice and part of the documents."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.text_slices(batches, SLICE_BYTES):
            data, offsets = tx.text_bytes(batch.column("text"))
            ids, marks = batch.column("id").to_numpy(), batch.column("mark").to_numpy()
            nulls = batch.column("unnamed").to_numpy(zero_copy_only=False).astype(np.uint8)
            owners, rows = document_parts(ids, marks, parts), []
            for part in np.unique(owners):
                own = np.flatnonzero(owners == part)
                sizes = np.diff(offsets)[own]
                text = b"".join(data[offsets[i] : offsets[i + 1]].tobytes() for i in own)
                packed = [_compress(x) for x in (ids[own], marks[own], nulls[own], sizes)]
                rows.append([part, *packed, zstandard.compress(text, 3)])
            types = [pa.int32(), *[pa.binary()] * 5]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _TEXTS.split(", ")])

    return send


def cut_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> tuple[int, bytes]:
    """The number of separate removed stretches and the bytes that stay; ``spans`` are starts and lengths, in order."""
    edges = [0]
    for start, length in spans:
        if len(edges) > 1 and start <= edges[-1]:
            edges[-1] = max(edges[-1], start + length)
        else:
            edges += [start, start + length]
    edges.append(len(text))
    return len(edges) // 2 - 1, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _cut(texts: pa.Table, found: pa.Table) -> pa.Table:
    spans: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
    for row in found.to_pylist():
        ids, marks, starts, lengths = (
            np.frombuffer(zstandard.decompress(row[name]), kind).tolist() for name, kind in _SPAN_TYPES.items()
        )
        for i, mark, start, length in zip(ids, marks, starts, lengths, strict=True):
            spans[i, mark].append((start, length))
    rows = []
    for row in texts.to_pylist():
        ids, marks, nulls, sizes = (
            np.frombuffer(zstandard.decompress(row[name]), kind).tolist()
            for name, kind in (("ids", np.int64), ("marks", np.int32), ("nulls", np.uint8), ("sizes", np.int64))
        )
        data, at = zstandard.decompress(row["data"]) if sum(sizes) else b"", 0
        for i, mark, null, size in zip(ids, marks, nulls, sizes, strict=True):
            count, kept = cut_spans(data[at : at + size], sorted(spans.get((i, mark), ())))
            rows.append((None if null else i, size, size - len(kept), count, kept))
            at += size
    schema = pa.schema([*((n, pa.int64()) for n in ("doc_id", "n_bytes", "n_removed", "n_spans")), ("kept", pa.binary())])
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document; ``kept`` holds the bytes that stay."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.col("doc_id").cast("bigint")
    plain = docs.select(
        F.coalesce(doc_id, F.lit(-(1 << 63))).alias("id"),
        doc_id.isNull().alias("unnamed"),
        F.hash(text).alias("mark"),
        text.alias("text"),
    )
    size = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // GROUP_BYTES) or 1
    spans = (
        plain.select("id", "mark", "text")
        .mapInArrow(_dealer(parts), _RUNS)
        .groupBy("part")
        .applyInArrow(_scanner(parts), _SPANS)
    )
    texts = plain.mapInArrow(_sender(parts), _TEXTS)
    return texts.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
