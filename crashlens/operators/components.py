"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.locations import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every item in ``links`` (``a``, ``b``).

    Each round an item takes the smallest label among its neighbours and then the label of
    that label, so the rounds grow with the logarithm of the longest path in practice. Each
    round is checkpointed in the session's shared folder.
    """
    work_root(links.sparkSession)  # names a checkpoint folder where a local session has none
    pairs = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    pairs = pairs.where("a != b").distinct().checkpoint()
    labels = pairs.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("component")).checkpoint()
    while True:
        near = pairs.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("component").alias("_near"))
        stepped = labels.join(near.withColumnRenamed("a", "id"), "id")
        stepped = stepped.select("id", F.least("component", "_near").alias("_step"), F.col("component").alias("_old")).checkpoint()
        ahead = stepped.select(F.col("id").alias("_step"), F.col("_step").alias("component"))
        jumped = stepped.join(ahead, "_step").select("id", "component", "_old").checkpoint()
        labels = jumped.select("id", "component")
        if jumped.where("component != _old").isEmpty():
            return labels
