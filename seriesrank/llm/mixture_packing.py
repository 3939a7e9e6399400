"""Pack documents into sequences that all hold the same mixture of sources.

Each source is a queue of documents. For every sequence, a deficit round-robin
credits each queue with its share of the sequence's tokens; the queue that is
owed most serves next, as many tokens as it is owed. The rest of its document goes
on when the queue's turn comes again. To spare tiny pieces, a queue may serve up to
``GRAIN`` tokens too early. What it is owed, or has served too much, is carried along.

To pack in parallel, every queue is cut at the same fractions of its tokens, so
each part of the work has the whole mixture, however large one source is. The
credit that a source carries into a part is known beforehand from sums: its
share of all earlier parts less the tokens of its documents there. Sequences
are numbered without gaps over all parts. Only the last sequence of each part
can be short.

Odd rows: a null text has only the end id; null sources are one source;
repeated document ids are packed row by row.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesrank.llm.token_ids import WorkerEncoder, encoded_slices
from seriesrank.sources.scratch import fresh_folder

END_ID = 1
SEQUENCE_TOKENS = 2048
PART_TOKENS = 1 << 21
GRAIN = 16

_PIECES = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


def _encoder(shared: Broadcast[WorkerEncoder], end_id: int):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queued: dict[str | None, int] = defaultdict(int)
        for batch, encoded, kind in encoded_slices(batches, shared.value.encoder, end_id):
            sizes = [len(ids) // kind.itemsize for ids in encoded]
            places = []
            for source, size in zip(batch.column("source").to_pylist(), sizes, strict=True):
                places.append(queued[source])
                queued[source] += size
            columns = [
                batch.column("doc_id"), batch.column("source"), pa.array(sizes, pa.int64()),
                pa.array(places, pa.int64()), pa.array(encoded, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "n_tokens", "place", "ids"])

    return encode


def fill_sequences(
    queues: dict[str | None, deque[tuple[int, int]]], shares: dict, owed: dict, room: int = SEQUENCE_TOKENS
) -> Iterator[tuple[int, int, int, int, int]]:
    """Serve ``queues`` of ``(document, tokens)`` until all are empty.

    Yields ``(document, start, length, sequence, offset)``. ``shares`` are the
    queues' parts of a sequence, ``owed`` the tokens that each is owed at first.
    """
    names = list(queues)
    credit = np.array([owed[x] for x in names], float)
    quantum = np.array([shares[x] for x in names], float) * room
    credit[[not queues[x] for x in names]] = -np.inf
    sequence, offset, served = 0, 0, {}
    credit += quantum
    while credit[i := int(np.argmax(credit))] > -np.inf:
        if credit[i] < 1:
            # Queues have run dry, so the others share what is left of the sequence.
            left = credit > -np.inf
            credit[left] += quantum[left] * ((room - offset) / quantum[left].sum())
            continue
        queue = queues[names[i]]
        document, tokens = queue[0]
        start = served.get(names[i], 0)
        length = min(tokens - start, room - offset, max(int(credit[i]), GRAIN))
        yield document, start, length, sequence, offset
        credit[i] -= length
        served[names[i]] = start + length
        if start + length == tokens:
            queue.popleft()
            served[names[i]] = 0
            if not queue:
                credit[i] = -np.inf
        offset += length
        if offset == room:
            sequence, offset = sequence + 1, 0
            credit += quantum


def _packer(room: int):
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        column = {name: table.column(name).to_pylist() for name in table.column_names if name != "ids"}
        part, n_parts, total = column["part"][0], column["n_parts"][0], column["total"][0]
        queues: dict[str | None, deque[tuple[int, int]]] = {}
        shares, owed = {}, {}
        for i, source in enumerate(column["source"]):
            if source not in queues:
                queues[source] = deque()
                shares[source] = column["source_tokens"][i] / total
                owed[source] = column["source_tokens"][i] * part / n_parts - column["place"][i]
            queues[source].append((i, column["n_tokens"][i]))
        rows, start, length, sequence, offset = np.array(list(fill_sequences(queues, shares, owed, room)), np.int64).T
        ids = [
            np.frombuffer(x.as_buffer(), f"<u{len(x.as_buffer()) // n}")
            for x, n in zip(table.column("ids"), column["n_tokens"], strict=True)
        ]
        cut = [ids[i][a : a + n].astype("<u4").tobytes() for i, a, n in zip(rows, start, length, strict=True)]
        taken = table.select(["doc_id", "source", "n_tokens"]).take(pa.array(rows))
        columns = [
            taken.column("doc_id"), taken.column("source"), pa.array(start), pa.array(length), taken.column("n_tokens"),
            pa.array(sequence + column["first_sequence"][0]), pa.array(offset), pa.array(cut, pa.binary()),
        ]
        return pa.table(columns, [x.split()[0] for x in _PIECES.split(", ")])

    return pack


def part_of(place: str, source_tokens: str, n_parts: int) -> Column:
    """The part that a document belongs to, by its place among the tokens of its source."""
    return F.expr(f"cast({place} as decimal(18, 0)) * cast({n_parts} as decimal(18, 0)) div {source_tokens}")


def _written(table: DataFrame, purpose: str) -> DataFrame:
    """A small table written and read again, so that Spark knows its size and broadcasts it only if it fits."""
    folder = fresh_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = END_ID, room: int = SEQUENCE_TOKENS, part_tokens: int = PART_TOKENS
) -> DataFrame:
    """All tokens of all documents as pieces of sequences of ``room`` tokens.

    ``ids`` holds each piece's tokens as little-endian unsigned 32-bit integers;
    ``start`` is its place in the document and ``offset`` its place in the sequence.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "token-queues")
    shared = spark.sparkContext.broadcast(WorkerEncoder(tokenizer))
    (
        docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.col("text").cast("string"))
        .mapInArrow(
            _encoder(shared, end_id), "doc_id bigint, source string, n_tokens bigint, place bigint, ids binary"
        )
        .withColumn("slice", F.spark_partition_id())
        .write.option("compression", "zstd")
        .parquet(folder)
    )
    encoded = spark.read.parquet(folder)

    # A source's queue is its documents in the order of slices, and of rows within a slice.
    slices = encoded.groupBy("source", "slice").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col("source").alias("slice_source"),
        F.col("slice").alias("slice_id"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("slice_start"),
        F.sum("tokens").over(Window.partitionBy("source")).alias("source_tokens"),
    )
    total = encoded.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    n_parts = max(1, -(-total // part_tokens))
    placed = (
        encoded.join(
            _written(slices, "queue-slices"),
            F.col("source").eqNullSafe(F.col("slice_source")) & (F.col("slice") == F.col("slice_id")),
        )
        .withColumn("place", F.col("place") + F.col("slice_start"))
        .withColumn("part", part_of("place", "source_tokens", n_parts))
        .drop("slice", "slice_id", "slice_source", "slice_start")
    )
    sequences = placed.groupBy("part").agg(F.ceil(F.sum("n_tokens") / room).alias("sequences"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sequences = sequences.select("part", F.coalesce(F.sum("sequences").over(earlier), F.lit(0)).alias("first_sequence"))
    return (
        placed.join(_written(sequences, "part-sequences"), "part")
        .withColumns({"total": F.lit(total), "n_parts": F.lit(n_parts)})
        .groupBy("part")
        .applyInArrow(_packer(room), _PIECES)
    )
