"""Connected groups of linked rows, found by Spark without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import scratch_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: a short, fixed lineage that survives lost executors."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node reachable from it.

    Every round gives each node the smallest label among its neighbours and
    then the label of its label, which halves long chains.  A round is made of
    equi-joins and of aggregations that combine before the shuffle, so a node
    with links to a third of all others is no bottleneck.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        lower = labels.join(near, "node").select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        updated = stored(lower.join(jump, "component", "left").select(
            "node", F.least("component", "further").alias("component"), "before"), "labels")
        labels = updated.select("node", "component")
        if updated.where("component < before").isEmpty():
            return labels
