"""Ready jobs over a folder of tables; each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesrank.llm import (
    benchmark_search,
    jaccard_join,
    license_scan,
    line_frequency,
    minimax_shards,
    mixture_packing,
    personal_data,
    phrases,
    pseudo_likelihood,
    repeated_passages,
    token_files,
    toxicity,
)
from seriesrank.llm.token_ids import default_tokenizer
from seriesrank.sources.scratch import fresh_folder
from seriesrank.sources.tables import read_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return line_frequency.judge_documents(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents")).drop("expressions")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    found = benchmark_search.find_benchmark(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.drop("items")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files and read back each document's place and checksum."""
    files = fresh_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), files, default_tokenizer())
    return token_files.token_checksums(token_files.read_token_index(spark, files))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences that each hold the corpus's mixture of sources."""
    pieces = mixture_packing.pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes; equal texts share a shard."""
    placed = minimax_shards.shard_documents(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and its number of similar documents."""
    return jaccard_join.join_similar(read_table(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents already have, and the checksum of the rest."""
    cut = repeated_passages.remove_repeated(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a masked language model trained on all of them."""
    return pseudo_likelihood.score_documents(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels, chosen by their ids, is held out for measuring."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    scored = toxicity.score_documents(docs, read_table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))
