"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.columns import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest id it reaches over ``links`` (``a``, ``b``).

    Each pass takes the smallest label among a node and its neighbours and then the
    label of that label, so paths shorten by more than half per pass. Labels are
    checkpointed, so a lost executor costs at most one pass. Only nodes with a link
    are returned.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    labels = checkpointed(labels.select("node", F.least("node", "component").alias("component")))
    while True:
        offered = both.join(labels, both.b == labels.node).select(
            F.col("a").alias("node"), "component", F.lit(None).cast("long").alias("old")
        )
        nearest = (
            labels.withColumn("old", F.col("component"))
            .union(offered)
            .groupBy("node")
            .agg(F.min("component").alias("component"), F.max("old").alias("old"))
        )
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = checkpointed(
            nearest.join(further, "component", "left")
            .select("node", F.coalesce("further", "component").alias("component"), "old")
        )
        labels = moved.select("node", "component")
        if moved.filter("component <> old").isEmpty():
            return labels
