"""State store choice for the continuous jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A commit saves what changed, not the whole store, and writes need no lookup to keep a count of rows.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk instead of in executor memory.

    The dedupe state of the report streams grows with the number of distinct
    lines and events, so it must not have to fit in memory. The session's
    choice is left alone when one was made; a checkpoint keeps the provider
    it was started with.
    """
    current = spark.conf.get(PROVIDER_KEY, None)
    if current in (None, "", DEFAULT_PROVIDER):
        spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)
    for name, value in ROCKSDB_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
