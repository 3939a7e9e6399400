"""Prepare training documents in five stages, each written and read again before the next.

Every stage takes ``(spark, docs, folder)``. All but the last return documents
with the columns they came with; the last returns packed sequences. Stages
keep their working columns apart from the documents' own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesrank.llm import (
    benchmark_search,
    jaccard_join,
    line_frequency,
    mixture_packing,
    personal_data,
)
from seriesrank.llm.token_ids import default_tokenizer
from seriesrank.sources.scratch import fresh_folder
from seriesrank.sources.tables import read_table


def _with_lengths(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with texts that a stage changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules; cut boilerplate lines from the others."""
    return _with_lengths(line_frequency.clean_documents(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Documents without an id stay, and rows that share an id stay or go together.
    """
    groups = jaccard_join.join_similar(docs)
    first = groups.where(F.col("doc_id") == F.col("class_id")).select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = benchmark_search.find_benchmark(docs, read_table(spark, folder, "benchmark"))
    hit = found.where("contaminated").select(F.col("doc_id").alias("hit_id"))
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in all texts by its kind."""
    return _with_lengths(personal_data.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents' tokens in training sequences that each hold the mixture of sources."""
    return mixture_packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        written = fresh_folder(spark, "pipeline")
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
