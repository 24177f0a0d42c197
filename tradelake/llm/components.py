"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the component is its smallest node.

    Each round gives every node the smallest label around it and then the
    label of that label, so long chains shrink fast. Only counts reach the
    driver.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        around = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(around, "node").select("node", "component", F.least("component", "near").alias("next"))
        of_label = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = lower.join(of_label, "next").select("node", F.col("component").alias("old"), F.least("next", "further").alias("component"))
        moved = stored(moved, "labels")
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels
