"""Quality rules: measures of each text, and lines that too many documents of one host share.

A line's normal form is its letters and digits in lower case. For every host,
the distinct texts that hold a line are counted over all documents. Copies of
one text count once, so a copied article does not make its own lines frequent.
A line is boilerplate where it stands in at least ``MIN_TEXTS`` texts and in
more than ``MAX_SHARE`` of the host's texts. Boilerplate lines are removed, and
a document that they leave depleted is rejected.

Odd rows: a null text has no words and fails the base rules; a null host is a
host of its own; repeated or null document ids are judged row by row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesrank.llm import texts as tx
from seriesrank.sources.scratch import fresh_folder

MIN_TEXTS = 10
MAX_SHARE = 0.05
MIN_WORDS = 10
MIN_SHARE_LEFT = 0.3
MAX_REPEATED_PERCENT = 20

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEWLINE = 10

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SCHEMA = (
    "doc_id bigint, host string, digest bigint, text_key bigint, "
    + ", ".join(f"{m} bigint" for m in MEASURES)
    + ", lines array<struct<line: bigint, words: int>>"
)


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line and the index of its text; empty texts have one empty line."""
    breaks = np.flatnonzero(data == NEWLINE)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    texts = np.concatenate([np.arange(offsets.size - 1), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort((starts, texts))
    starts, texts = starts[order], texts[order]
    last = np.append(texts[1:] != texts[:-1], True)
    ends = np.where(last, offsets[1:][texts], np.append(starts[1:], 0) - 1)
    return starts, ends, texts


def line_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Keys of the lines' letters and digits in lower case."""
    kept = tx.ALPHANUMERIC[data]
    at = np.zeros(data.size + 1, np.int64)
    np.cumsum(kept, out=at[1:])
    return tx.span_keys(tx.running_sums(tx.LOWER[data[kept]]), at[starts], at[ends])


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.text_slices(batches):
        data, offsets = tx.text_bytes(batch.column("text"))
        n = batch.num_rows
        words = tx.find_words(data, offsets, tx.NOT_SPACE)
        characters = tx.NOT_SPACE[data] & ((data & 0xC0) != 0x80)

        starts, ends, texts = _lines(data, offsets)
        in_line = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)
        filled = in_line > 0
        starts, ends, texts, in_line = starts[filled], ends[filled], texts[filled], in_line[filled]
        _, copied = tx.repeated(tx.span_keys(tx.running_sums(data), starts, ends), texts)

        at, owners, keys = tx.word_windows(words, 5)
        again, _ = tx.repeated(keys, owners)
        covered = np.zeros(words.keys.size + 5, bool)
        for shift in range(5):
            covered[at[again] + shift] = True

        lines = pa.StructArray.from_arrays(
            [pa.array(line_keys(data, starts, ends).view(np.int64)), pa.array(in_line.astype(np.int32))],
            ["line", "words"],
        )
        per_text = np.searchsorted(texts, np.arange(n + 1)).astype(np.int32)
        whole = line_keys(data, offsets[:-1], offsets[1:]).view(np.int64)
        columns = [
            batch.column("doc_id"),
            batch.column("host"),
            batch.column("digest"),
            pa.array(whole),
            pa.array(np.diff(words.first)),
            pa.array(tx.counts_per_text(characters, offsets)),
            pa.array(tx.counts_per_text(SYMBOLS[data], offsets)),
            pa.array(np.bincount(texts[copied], minlength=n)),
            pa.array(tx.counts_per_text(covered[: words.keys.size], words.first)),
            pa.ListArray.from_arrays(pa.array(per_text), lines),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "host", "digest", "text_key", *MEASURES, "lines"])


def _failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def _digest(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def _measured(docs: DataFrame, host: str) -> DataFrame:
    """Measures and line keys of every document, written once to the shared folder."""
    spark = docs.sparkSession
    folder = fresh_folder(spark, "line-frequency")
    docs.select(
        F.col("doc_id").cast("bigint"), F.col(host).cast("string").alias("host"), F.col("text").cast("string"), _digest(F.col("text")).alias("digest")
    ).mapInArrow(_measure, _SCHEMA).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def frequent_lines(measured: DataFrame) -> DataFrame:
    """``host, line`` of the lines that stand in too many of a host's distinct texts."""
    keys = F.array_distinct(F.transform("lines", lambda x: x["line"]))
    texts = measured.groupBy("host", "text_key").agg(F.any_value(keys).alias("keys"))
    hosts = texts.groupBy("host").agg(F.count(F.lit(1)).alias("host_texts"))
    lines = texts.select("host", F.explode("keys").alias("line")).groupBy("host", "line").count()
    lines = lines.where(F.col("count") >= MIN_TEXTS)
    return (
        lines.join(hosts, lines["host"].eqNullSafe(hosts["host"]))
        .where(F.col("count") > MAX_SHARE * F.col("host_texts"))
        .select(lines["host"], "line")
    )


def _with_verdict(measured: DataFrame) -> DataFrame:
    """Add ``removed`` (keys of the lines to remove), ``n_removed_words``, ``base_failed`` and ``kept``."""
    frequent = frequent_lines(measured).withColumnRenamed("host", "frequent_host")
    lines = measured.select("row", "host", F.inline("lines"))
    removed = (
        lines.join(
            frequent.withColumnRenamed("line", "frequent_line"),
            F.col("host").eqNullSafe(F.col("frequent_host")) & (F.col("line") == F.col("frequent_line")),
        )
        .groupBy("row")
        .agg(F.sum("words").alias("n_removed_words"), F.collect_set("line").alias("removed"))
    )
    left = F.col("n_words") - F.col("n_removed_words")
    return (
        measured.drop("lines")
        .join(removed, "row", "left")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
        .withColumn("base_failed", _failed())
        .withColumn(
            "kept",
            ~F.col("base_failed") & (left >= MIN_WORDS) & (left >= MIN_SHARE_LEFT * F.col("n_words")),
        )
    )


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``kept`` and the words in its boilerplate lines."""
    return _with_verdict(_measured(docs, host)).select(
        "doc_id", *MEASURES, "base_failed", "kept", "n_removed_words"
    )


def _strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.text_slices(batches):
        found = batch.column(batch.num_columns - 1).to_pylist()
        texts = batch.column("text").to_pylist()
        data, offsets = tx.text_bytes(batch.column("text"))
        starts, ends, owners = _lines(data, offsets)
        keys = line_keys(data, starts, ends).view(np.int64)
        first = np.searchsorted(owners, np.arange(batch.num_rows + 1))
        for i, gone in enumerate(found):
            if gone:
                drop = np.isin(keys[first[i] : first[i + 1]], np.array(gone, np.int64))
                texts[i] = "\n".join(x for x, y in zip(texts[i].split("\n"), drop, strict=True) if not y)
        at = batch.schema.get_field_index("text")
        batch = batch.set_column(at, "text", pa.array(texts, batch.schema.field("text").type))
        yield pa.RecordBatch.from_arrays(batch.columns[:-1], schema=pa.schema(list(batch.schema)[:-1]))


def clean_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with all their columns; boilerplate lines are cut from the texts.

    Host and whole text decide a verdict, so documents find theirs by those
    two, and rows with null or repeated ids need no key of their own.
    """
    verdicts = (
        _with_verdict(_measured(docs, host))
        .where("kept")
        .groupBy("host", "digest")
        .agg(F.any_value("removed").alias("removed"))
        .select(F.col("host").alias("verdict_host"), F.col("digest").alias("verdict_digest"), "removed")
    )
    kept = docs.alias("docs").join(
        verdicts.alias("verdicts"),
        docs[host].cast("string").eqNullSafe(F.col("verdicts.verdict_host"))
        & (_digest(docs["text"]) == F.col("verdicts.verdict_digest")),
    )
    columns = [F.col(f"docs.`{c}`") for c in docs.columns]
    last = "_".join(["removed", *docs.columns])
    return kept.select(*columns, F.col("verdicts.removed").alias(last)).mapInArrow(_strip, docs.schema)
