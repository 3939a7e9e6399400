"""Token ids in Parquet files that can be read in part.

The files hold one row per document in ascending id order: ``doc_id``, its
number of tokens, its place in the file's stream of tokens, and the ids as a
list. Ids are dictionary-encoded, the other columns delta-encoded. Row groups
and pages are small and sorted by ``doc_id``, and every column has a page index,
so a reader of some documents or of the token counts alone skips the rest.

Odd rows: a null text has only the end id; null document ids come first;
repeated ids keep all their rows, each with its own place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesrank.llm.token_ids import WorkerEncoder, encoded_slices

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1000

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.page.row.count.limit": str(PAGE_ROWS),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#first_token": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def _encoder(shared: Broadcast[WorkerEncoder], end_id: int):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch, encoded, kind in encoded_slices(batches, shared.value.encoder, end_id):
            ends = np.cumsum([len(ids) // kind.itemsize for ids in encoded])
            sizes = np.diff(ends, prepend=0)
            flat = np.frombuffer(b"".join(encoded), kind).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(flat))
            columns = [batch.column("doc_id"), pa.array(total + ends - sizes), pa.array(sizes), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first_token", "n_tokens", "ids"])
            total += int(ends[-1])

    return encode


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode all texts and write them to ``folder``, in document order over files and rows."""
    shared = docs.sparkSession.sparkContext.broadcast(WorkerEncoder(tokenizer))
    (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_encoder(shared, end_id), "doc_id bigint, first_token bigint, n_tokens bigint, ids array<int>")
        .withColumn("part", F.spark_partition_id())
        .write.options(**FILE_OPTIONS)
        .parquet(folder)
    )


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        offsets = ids.offsets.to_numpy()
        flat = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
        sums = [zlib.crc32(flat[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        at = batch.schema.get_field_index("ids")
        yield batch.set_column(at, "ids_crc32", pa.array(sums, pa.int64()))


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of written files; ``start`` counts the tokens of all documents before.

    Only the chosen columns are read: without ``ids``, a small part of the files.
    The offsets that are broadcast hold one row for each written partition, however many documents there are.
    """
    files = spark.read.parquet(folder)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return files.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("first_token")).alias("start"), "n_tokens", "ids"
    )


def token_checksums(index: DataFrame) -> DataFrame:
    """Replace ``ids`` by the CRC-32 of its little-endian unsigned 32-bit ids."""
    return index.mapInArrow(_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
