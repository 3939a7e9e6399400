"""The command line runs a named job over a folder of tables and writes its result."""

from __future__ import annotations

import os

from seriesrank.__main__ import JOBS, main
from tests.support import table_dir


def test_query_writes_the_job_result(spark, scratch):
    folder = table_dir("sf0.001")
    out = os.path.join(scratch, "size")
    main(["query", "dataset_size", "--tables", folder, "--out", out])
    written = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert written == [tuple(r) for r in JOBS["dataset_size"](spark, folder).collect()]


def test_every_listed_job_is_callable_with_session_and_folder():
    assert {"daily_top_ten", "nation_daily_top_ten", "frozen_buffer_top_ten", "user_series_statistics"} <= set(JOBS)
    assert all(callable(job) for job in JOBS.values())
