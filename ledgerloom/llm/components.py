"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component``: for each end of an edge (``a``, ``b``), the smallest id that it can reach.

    In each step every id takes the smallest label around it and then the label of that label, so
    that long chains shorten fast. Labels are checkpointed, which keeps plans short.
    """
    both = edges.select(F.col("a").alias("id"), F.col("b").alias("next")).union(edges.select("b", "a")).distinct()
    both = both.checkpoint()
    labels = both.groupBy("id").agg(F.least(F.min("next"), F.col("id")).alias("component"))
    while True:
        around = both.join(labels.withColumnRenamed("id", "next"), "next").groupBy("id").agg(
            F.min("component").alias("least"))
        nearer = labels.join(around, "id").select("id", F.col("component").alias("old"),
                                                  F.least("component", "least").alias("via"))
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("far"))
        moved = nearer.join(jump, "via", "left").select("id", "old", F.least("via", "far").alias("component")).checkpoint()
        labels = moved.select("id", "component")
        if moved.where("component <> old").isEmpty():
            return labels
