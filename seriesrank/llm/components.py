"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesrank.sources.scratch import fresh_folder


def _written(table: DataFrame, purpose: str) -> DataFrame:
    folder = fresh_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Every node repeatedly takes the smallest label among itself and its
    neighbours, then that label's own label, so labels travel ever longer ways
    at each step. Each step is written to the shared folder, which keeps plans
    short and lets lost executors be replaced. Minima are taken before each
    shuffle, so a node with very many neighbours is no hot spot.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    links = _written(both, "links")
    labels = _written(links.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = (
            links.join(labels, links["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        moved = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("jumped"))
        moved = _written(moved.join(jump, "next", "left").select(
            "node", "old", F.least("next", "jumped").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("component != old").isEmpty():
            return labels
