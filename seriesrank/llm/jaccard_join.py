"""Near copies among documents: pairs whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Documents with equal shingle sets form a class; only classes are compared.
2. MinHash values are cut into bands. Classes that share a band are compared
   hash by hash: after every few values, the posterior probability that the
   pair reaches the threshold is known, and the pair is dropped once it falls
   below ``TOLERANCE``. What survives joins classes into candidate groups.
3. Within a candidate group, pairs pass the same pruning with whole hashes, and
   the rest are compared exactly on their shingles.

Tasks give back sums and spanning links, never all pairs of a group. Groups of
more than ``BLOCK`` classes are dealt out as pairs of blocks, so that any two
classes meet in exactly one task. A pair at the threshold shares a band with
probability 0.9998, and one more similar almost surely.

Odd rows: texts without words are alone; texts of fewer than five words have
one shingle; null document ids are members but never name a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesrank.llm import texts as tx
from seriesrank.llm.components import connected_components
from seriesrank.sources.scratch import fresh_folder

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-5
HASHES = 64
BAND = 4
STEP = 16
BLOCK = 1000
PAIRS = 1 << 16

_FACTORS = tx.mixed(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, text by text, and where each text's begin."""
    data, offsets = tx.text_bytes(texts)
    words = tx.find_words(tx.LOWER[data], offsets, tx.ALPHANUMERIC)
    at, owners, keys = tx.word_windows(words, SHINGLE_WORDS)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = tx.span_keys(tx.running_sums(words.keys), words.first[short], words.first[short + 1])
    owners, keys = np.concatenate([owners, short]), np.concatenate([keys, whole])
    order = np.lexsort((keys, owners))
    owners, keys = owners[order], keys[order]
    fresh = np.append(True, (owners[1:] != owners[:-1]) | (keys[1:] != keys[:-1]))[: keys.size]
    owners, keys = owners[fresh], keys[fresh]
    return keys, np.searchsorted(owners, np.arange(len(texts) + 1))


def min_hashes(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``HASHES`` MinHash values of 32 bits for every text that has shingles."""
    starts = first[:-1][np.diff(first) > 0]
    out = np.empty((starts.size, HASHES), np.uint32)
    for i, factor in enumerate(_FACTORS if starts.size else ()):
        out[:, i] = np.minimum.reduceat(keys * factor, starts) >> np.uint64(32)
    return out


@cache
def least_matches(bits: int) -> np.ndarray:
    """For 0 to ``HASHES`` compared values: the fewest matches at which a pair is still worth comparing.

    With a uniform prior, the similarity reaches the threshold after m matches in
    n values with the probability that n + 1 trials at the threshold give at most
    m successes. Values of few ``bits`` also match by chance.
    """
    match = THRESHOLD + (1 - THRESHOLD) / 2**bits
    out = np.zeros(HASHES + 1, np.int64)
    for n in range(1, HASHES + 1):
        reached, m = 0.0, -1
        while reached < TOLERANCE:
            m += 1
            reached += comb(n + 1, m) * match**m * (1 - match) ** (n + 1 - m)
        out[n] = m
    return out


def promising_pairs(hashes: np.ndarray, blocks: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that survive the comparison; with two ``blocks``, only pairs across them.

    About ``PAIRS`` are compared at a time, so the memory does not depend on the number of rows.
    """
    least, n = least_matches(bits), hashes.shape[0]
    crossed = blocks.min() != blocks.max()
    found, step = [], max(1, PAIRS // n)
    for top in range(0, n, step):
        a, b = np.meshgrid(np.arange(top, min(top + step, n)), np.arange(n), indexing="ij")
        keep = (blocks[a] < blocks[b]) if crossed else a < b
        a, b = a[keep], b[keep]
        matches = np.zeros(a.size, np.int64)
        for at in range(0, HASHES, STEP):
            matches += (hashes[a, at : at + STEP] == hashes[b, at : at + STEP]).sum(axis=1)
            keep = matches >= least[at + STEP]
            a, b, matches = a[keep], b[keep], matches[keep]
        found.append((a, b))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def spanning_links(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every linked node to the smallest node that it reaches through the pairs ``a, b``."""
    order = np.argsort(nodes)
    rank = np.empty_like(order)
    rank[order] = np.arange(order.size)
    a, b, labels = rank[a], rank[b], np.arange(order.size)
    while True:
        low = np.minimum(labels[a], labels[b])
        after = labels.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == labels).all():
            break
        labels = after
    moved = labels < np.arange(order.size)
    return nodes[order[moved]], nodes[order[labels[moved]]]


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.text_slices(batches):
        keys, first = shingle_sets(batch.column("text"))
        counts = np.diff(first)
        filled = counts > 0
        hashes = min_hashes(keys, first)
        sums = [np.zeros(batch.num_rows, np.uint64) for _ in range(2)]
        for total, salt in zip(sums, (1, 2), strict=True):
            running = np.append(np.uint64(0), np.cumsum(tx.mixed(keys + np.uint64(salt))))
            total[:] = running[first[1:]] - running[first[:-1]]
        bands = tx.mixed(
            (hashes.reshape(-1, BAND).astype(np.uint64) * _FACTORS[:BAND]).sum(axis=1, dtype=np.uint64)
            + np.tile(np.arange(HASHES // BAND, dtype=np.uint64), hashes.shape[0])
        )
        per_text = np.append(0, np.cumsum(filled * (HASHES // BAND))).astype(np.int32)
        low = iter((hashes & 0xFF).astype(np.uint8))
        columns = [
            batch.column("doc_id"), batch.column("digest"), *(pa.array(x.view(np.int64)) for x in sums),
            pa.array([next(low).tobytes() if x else None for x in filled], pa.binary()),
            pa.ListArray.from_arrays(pa.array(per_text), pa.array(bands.view(np.int64))),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "sum_1", "sum_2", "hashes", "bands"])


def _written(table: DataFrame, purpose: str) -> DataFrame:
    folder = fresh_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Bring rows of one ``key`` together so that any two of them meet in one group of ``key, low, high``."""
    large = rows.groupBy(key).count().where(F.col("count") > BLOCK)
    large = _written(large.select(key, F.ceil(F.col("count") / BLOCK).alias("blocks")), "large-groups")
    met = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
        lambda x: F.struct(F.least("block", x).alias("low"), F.greatest("block", x).alias("high")),
    )
    return (
        rows.join(large, key, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
        .select(*rows.columns, "block", F.inline(met))
        .repartition(key, "low", "high")
        .sortWithinPartitions(key, "low", "high")
    )


def _groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``key, low, high``, where there are two or more."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        if not table.num_rows:
            continue
        changed = np.zeros(table.num_rows - 1, bool)
        for name in (key, "low", "high"):
            values = table.column(name).to_numpy()
            changed |= values[1:] != values[:-1]
        starts = np.append(0, np.flatnonzero(changed) + 1)
        for i in np.flatnonzero(np.diff(starts) > 1):
            yield table.slice(starts[i], starts[i + 1] - starts[i])
        rest = table.slice(starts[-1])
    if rest is not None and rest.num_rows > 1:
        yield rest


def _candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches, "band"):
        hashes = np.frombuffer(b"".join(group.column("hashes").to_pylist()), np.uint8).reshape(-1, HASHES)
        a, b = promising_pairs(hashes, group.column("block").to_numpy(), 8)
        if a.size:
            links = spanning_links(group.column("class").to_numpy(), a, b)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links], ["a", "b"])


def exact_links(keys: np.ndarray, first: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs ``a, b`` of shingle sets reach the threshold."""
    _, numbers = np.unique(keys, return_inverse=True)
    sizes, linked = np.diff(first), np.zeros(a.size, bool)
    held = np.zeros(numbers.max(initial=0) + 1, bool)
    order = np.argsort(a, kind="stable")
    cuts = np.flatnonzero(np.diff(a[order], prepend=-1, append=-1))
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        pairs = order[start:end]
        own = numbers[first[a[pairs[0]]] : first[a[pairs[0]] + 1]]
        held[own] = True
        for pair in pairs:
            other = b[pair]
            common = np.count_nonzero(held[numbers[first[other] : first[other + 1]]])
            linked[pair] = common >= THRESHOLD * (own.size + sizes[other] - common)
        held[own] = False
    return linked


def _group_shingles(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """``shingle_sets`` of a whole group, taken slice by slice, so that only the shingles of all its texts are held."""
    sets = [shingle_sets(part.column("text")) for part in tx.text_slices(group.select(["text"]).to_batches())]
    counts = np.concatenate([np.diff(first) for _, first in sets])
    return np.concatenate([keys for keys, _ in sets]), np.append(0, np.cumsum(counts))


def _verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches, "component"):
        keys, first = _group_shingles(group)
        a, b = promising_pairs(min_hashes(keys, first), group.column("block").to_numpy(), 32)
        linked = exact_links(keys, first, a, b)
        a, b = a[linked], b[linked]
        if not a.size:
            continue
        classes, sizes = group.column("class").to_numpy(), group.column("size").to_numpy()
        counts = np.bincount(a, sizes[b], classes.size) + np.bincount(b, sizes[a], classes.size)
        some = counts > 0
        smaller = dict(zip(*(x.tolist() for x in spanning_links(classes, a, b)), strict=True))
        roots = [smaller.get(x, x) for x in classes[some].tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(classes[some]), pa.array(roots, pa.int64()), pa.array(counts[some].astype(np.int64))],
            ["a", "b", "links"],
        )


def join_similar(docs: DataFrame) -> DataFrame:
    """One row per document.

    ``class_id`` is the smallest document id of the group that it is linked to,
    directly or through others; ``copy_id`` is the smallest with equal shingles;
    ``n_links`` counts the other documents that are similar to it, copies included.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.xxhash64(text).alias("digest"))
    summaries = _written(
        plain.mapInArrow(
            _summaries,
            "doc_id bigint, digest bigint, sum_1 bigint, sum_2 bigint, hashes binary, bands array<bigint>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "shingle-summaries",
    )
    classes = _written(
        summaries.where(F.col("hashes").isNotNull())
        .groupBy("sum_1", "sum_2")
        .agg(
            F.min("row").alias("class"),
            F.count(F.lit(1)).alias("size"),
            F.min("doc_id").alias("copy_id"),
            F.min_by(F.struct("digest", "hashes", "bands"), "row").alias("one"),
        )
        .select("sum_1", "sum_2", "class", "size", "copy_id", "one.*"),
        "shingle-classes",
    )
    banded = classes.select("class", "hashes", F.explode("bands").alias("band"))
    candidates = _in_blocks(banded, "band").mapInArrow(_candidates, "a bigint, b bigint")
    groups = connected_components(candidates)

    members = classes.join(groups, classes["class"] == groups["node"]).select("class", "size", "component", "digest")
    texts = plain.select("digest", "text").join(members, "digest")
    texts = texts.dropDuplicates(["class"]).select("class", "size", "component", "text")
    links = _written(
        _in_blocks(texts, "component").mapInArrow(_verified, "a bigint, b bigint, links bigint"), "similar-classes"
    )
    components = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    named = (
        classes.select("sum_1", "sum_2", "class", "size", "copy_id")
        .join(components.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
        .join(counts, "class", "left")
    )
    firsts = named.groupBy("component").agg(F.min("copy_id").alias("class_id"))
    named = named.join(firsts, "component").select(
        "sum_1", "sum_2", "class_id", "copy_id", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links")
    )
    return (
        summaries.select("doc_id", "sum_1", "sum_2", "row")
        .join(_written(named, "similar-documents"), ["sum_1", "sum_2"], "left")
        .select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("copy_id", "doc_id").alias("copy_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )
