"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.sources.workspace import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (left, right); the smallest node names it.

    Every pass gives each node the smallest label next to it and then the label of that label,
    so that chains shorten by half or more. Passes end when no label changes. Each is written
    to the checkpoint folder, so that a lost executor costs one pass at most.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("left", "right").union(links.select("right", "left")).distinct().checkpoint()
    labels = both.groupBy(F.col("left").alias("node")).agg(F.min("right").alias("near"))
    labels = labels.select("node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "right"), "right")
            .groupBy(F.col("left").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        stepped = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("step")
        )
        jumps = stepped.select(F.col("node").alias("step"), F.col("step").alias("jump"))
        passed = stepped.join(jumps, "step").select(
            "node", "old", F.least("step", "jump").alias("component")
        )
        passed = passed.checkpoint()
        labels = passed.select("node", "component")
        if passed.where("old != component").isEmpty():
            return labels
