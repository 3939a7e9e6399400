"""Score documents by a masked language model: every word is predicted from both sides.

The network is trained on all documents. Each task starts from the same
weights, masks every word of its texts once and learns to predict it; then the
tasks' weights are averaged by the words they learned from, one weight at a
time, so nothing but the averages reaches the driver.

The network predicts a word's number, which several words share. A word's part
of its number's probability is its part of that number's occurrences in all
documents, so every word of the corpus has a probability of its own, and all
words that the corpus lacks share that of one more occurrence. The table of
word counts grows with the corpus and is joined to the texts' words. Only the
words that make up more than ``COMMON_SHARE`` of the corpus, of which there
cannot be more than ``1 / COMMON_SHARE``, are sent to every task instead.

A document's score is the sum of the log-probabilities of all its words.

Odd rows: texts without words score 0 and have no mean; repeated rows score
alike; an empty table trains nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesrank.llm import texts as tx
from seriesrank.llm.word_network import NEIGHBOURS, WORDS, WordNetwork
from seriesrank.sources.scratch import fresh_folder

BATCH_WORDS = 2048
COUNTED_WORDS = 1 << 20
COMMON_SHARE = 1e-6


class LanguageModel(NamedTuple):
    """The network, how often each word stands in the corpus (``word, times``), and the sums of these by number."""

    network: WordNetwork
    counts: DataFrame
    number_counts: np.ndarray


def word_neighbours(texts: pa.Array) -> tuple[tx.Words, np.ndarray, np.ndarray]:
    """The words of all texts, the number of each, and its neighbours' numbers."""
    data, offsets = tx.text_bytes(texts)
    found = tx.find_words(tx.LOWER[data], offsets, tx.ALPHANUMERIC)
    words = (found.keys % np.uint64(WORDS)).astype(np.int64)
    margin = max(NEIGHBOURS)
    owners = np.repeat(np.arange(len(texts)), np.diff(found.first))
    places = np.arange(words.size) + margin * (owners + 1)
    padded = np.full(words.size + margin * (len(texts) + 1), WORDS)
    padded[places] = words
    return found, words, np.stack([padded[places + shift] for shift in NEIGHBOURS])


def _learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    network, learned = WordNetwork(), 0
    for batch in tx.text_slices(batches):
        _, words, near = word_neighbours(batch.column("text"))
        masked = np.random.default_rng(words.size).permutation(words.size)
        for at in range(0, masked.size, BATCH_WORDS):
            some = masked[at : at + BATCH_WORDS]
            network.learn(near[:, some], words[some])
        learned += masked.size
    if learned:
        weights = pa.array([network.flat], pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([pa.array([learned], pa.int64()), weights], ["learned", "weights"])


def _counted(keys: list[np.ndarray]) -> pa.RecordBatch:
    words, times = np.unique(np.concatenate(keys), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept, size = [], 0
    for batch in tx.text_slices(batches):
        data, offsets = tx.text_bytes(batch.column("text"))
        kept.append(tx.find_words(tx.LOWER[data], offsets, tx.ALPHANUMERIC).keys)
        size += kept[-1].size
        if size >= COUNTED_WORDS:
            yield _counted(kept)
            kept, size = [], 0
    if size:
        yield _counted(kept)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, times``: the key of every word of the corpus and its occurrences, written once to the shared folder."""
    folder = fresh_folder(docs.sparkSession, "word-counts")
    counted = docs.select(F.col("text").cast("string")).mapInArrow(_count, "word bigint, times bigint")
    counted.groupBy("word").agg(F.sum("times").alias("times")).write.parquet(folder)
    return docs.sparkSession.read.schema("word bigint, times bigint").parquet(folder)


def train_network(docs: DataFrame) -> LanguageModel:
    """The average of the networks that the tasks learn from all texts, with the counts of all words."""
    learned = docs.select(F.col("text").cast("string")).mapInArrow(_learn, "learned bigint, weights array<float>")
    averages = (
        learned.select("learned", F.posexplode("weights").alias("at", "weight"))
        .groupBy("at")
        .agg((F.sum(F.col("weight") * F.col("learned")) / F.sum("learned")).cast("float").alias("weight"))
        .toPandas()
    )
    network = WordNetwork(averages.sort_values("at")["weight"].to_numpy() if len(averages) else None)
    counts = count_words(docs)
    sums = counts.groupBy(F.pmod("word", F.lit(WORDS)).alias("number")).agg(F.sum("times").alias("times")).toArrow()
    number_counts = np.zeros(WORDS, np.int64)
    number_counts[sums["number"].to_numpy()] = sums["times"].to_numpy()
    return LanguageModel(network, counts, number_counts)


def _scorer(model):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, number_counts, common, times = model.value
        network, number_logs = WordNetwork(weights), np.log(number_counts + 1)
        # The last entry stands for all words that are not common.
        common, logs = np.append(common, 0), np.append(np.log(times), 0)
        for batch in tx.text_slices(batches):
            found, words, near = word_neighbours(batch.column("text"))
            keys = found.keys.view(np.int64)
            at = np.searchsorted(common[:-1], keys)
            rare = (common[at] != keys) | (at == common.size - 1)
            at[rare] = -1
            sums = np.zeros(words.size + 1)
            sums[1:] = logs[at] - number_logs[words]
            for start in range(0, words.size, 4 * BATCH_WORDS):
                some = slice(start, start + 4 * BATCH_WORDS)
                sums[1:][some] += network.log_probabilities(near[:, some], words[some])
            totals = np.diff(np.cumsum(sums)[found.first])
            ends = np.append(0, np.cumsum(rare))[found.first]
            rare_words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[rare]))
            columns = [batch.column("doc_id"), pa.array(np.diff(found.first)), pa.array(totals), rare_words]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "common_part", "rare_words"])

    return score


def score_documents(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """``doc_id, n_words, log_probability, mean_log_probability`` of every document."""
    spark = docs.sparkSession
    network, counts, number_counts = model or train_network(docs)
    is_common = F.col("times") > COMMON_SHARE * float(number_counts.sum())
    common = counts.where(is_common).orderBy("word").toArrow()
    sent = spark.sparkContext.broadcast(
        (network.flat, number_counts, common["word"].to_numpy(), common["times"].to_numpy())
    )
    folder = fresh_folder(spark, "word-scores")
    docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _scorer(sent), "doc_id bigint, n_words bigint, common_part double, rare_words array<bigint>"
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    scored = spark.read.parquet(folder)
    # The logarithm of a single occurrence is 0, as for a word that the corpus lacks.
    rare = (
        scored.select("row", F.explode("rare_words").alias("word"))
        .join(counts.where(~is_common & (F.col("times") > 1)), "word")
        .groupBy("row")
        .agg(F.sum(F.log("times")).alias("rare_part"))
    )
    total = F.col("common_part") + F.coalesce("rare_part", F.lit(0.0))
    mean = F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words"))
    return (
        scored.join(rare, "row", "left")
        .select("doc_id", "n_words", total.alias("log_probability"))
        .withColumn("mean_log_probability", mean)
    )
