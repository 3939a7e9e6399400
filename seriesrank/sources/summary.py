"""The run summary: dataset size and key count, stored as JSON in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

SUMMARY_SCHEMA = StructType(
    [StructField("dataset_size", LongType(), True), StructField("country_count", LongType(), True)]
)


def write_summary(summary: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the one-row summary as JSON to ``path``.

    ``overwrite`` replaces an earlier summary, so the folder then holds one
    row; the default refuses to write into an existing summary.
    """
    summary.select(*SUMMARY_SCHEMA.fieldNames()).coalesce(1).write.mode(mode).json(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary stored at ``path``, read with the declared schema."""
    return spark.read.schema(SUMMARY_SCHEMA).json(path)
