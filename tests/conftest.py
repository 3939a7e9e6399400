"""A local Spark session shared by all tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("seriesrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.maxMetadataStringLength", "4096")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="seriesrank-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for files a test writes."""
    return str(tmp_path)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
