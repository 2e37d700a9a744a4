"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwise.workspace import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round a node takes the smallest name among its neighbours and then that name's own
    name, so the number of rounds grows with the logarithm of the longest chain. Only a count
    reaches the driver. Self-links and repeated links are harmless.
    """
    both = freeze(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    names = freeze(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("name")).select("node", F.least("node", "name").alias("component")))
    while True:
        near = both.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = names.join(near, "node").select("node", F.least("component", "near").alias("next"), F.col("component").alias("before"))
        own = names.select(F.col("node").alias("next"), F.col("component").alias("further"))
        names_now = freeze(lower.join(own, "next").select("node", F.least("next", "further").alias("component"), "before"))
        changed = names_now.filter("component != before").limit(1).count()
        names = names_now.select("node", "component")
        if not changed:
            return names
