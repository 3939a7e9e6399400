"""The whole job from delivered CSV files to daily rankings and a run summary.

Read every file of a folder with the declared twelve-column text schema,
remove each file's header line, clean and sum the lines, keep the ``N``
smallest territories, write the run summary as JSON and return the daily
top-ten rankings. A rerun writes the same summary over the old one and
returns the same rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesrank.operators import prepare
from seriesrank.plans.leaders import daily_leaders
from seriesrank.sources.csv_reports import read_reports_csv
from seriesrank.sources.scratch import fresh_folder
from seriesrank.sources.summary import write_summary


def preprocess_csv(spark: SparkSession, input_folder: str, max_keys: int | None = None, multiline: bool = False) -> DataFrame:
    """Clean reports of all territories in the delivered files, or of the ``max_keys`` smallest.

    Every line read other than a file's header counts, even when two lines
    have equal text, since text files carry no line identity.
    """
    raw = read_reports_csv(spark, input_folder, header=True, multiline=multiline)
    return prepare.clean_reports(prepare.lines_of_first_keys(raw, max_keys), line_identity=None)


def run_csv_job(
    spark: SparkSession,
    input_folder: str,
    max_keys: int | None,
    summary_path: str,
    mode: str = "overwrite",
    k: int = 10,
    multiline: bool = False,
) -> DataFrame:
    """Write the summary of the kept reports to ``summary_path`` and return the daily rankings.

    The kept reports are written once to the shared folder; the summary and
    the rankings, lazy ``(day, top_ten)`` rows, are taken from that table, so
    the text is not parsed again. ``multiline`` reads line breaks inside quoted
    fields, at the cost of reading each file in one task.
    """
    written = fresh_folder(spark, "kept-reports")
    preprocess_csv(spark, input_folder, max_keys, multiline).write.parquet(written)
    kept = spark.read.parquet(written)
    write_summary(prepare.dataset_size(kept), summary_path, mode=mode)
    return daily_leaders(kept, k=k)
