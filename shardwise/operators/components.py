"""Which records belong together when links between pairs of them form chains of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwise.workspace import freeze


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that a row of ``links(a, b)`` joins to another one.

    A component is named by its smallest node. Links are rewired until each component is a star
    around that node: in turn, every node hangs its larger neighbours, then its smaller ones, on the
    smallest it knows. Each turn shortens chains by far more than one link, so long ones take few
    turns. (Alternating large and small stars, Kiveris et al. 2014.) Only a yes or no reaches the
    driver, and neighbours are reduced to their minimum before they are shuffled.
    """
    edges = freeze(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    while not _are_stars(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        edges = freeze(_small_stars(freeze(large)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(edges.select("b", "b").distinct())


def _small_stars(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b")
    return moved.unionAll(lowest.select("a", "low")).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """True if every node has one smaller neighbour and no larger one, or the other way round."""
    sides = edges.select("a", F.lit(1).alias("lower"), F.lit(0).alias("higher")).unionAll(edges.select("b", F.lit(0), F.lit(1)))
    per_node = sides.groupBy("a").agg(F.sum("lower").alias("lower"), F.max("higher").alias("higher"))
    return per_node.filter("lower + higher > 1").isEmpty()


def same_record(rows: DataFrame, key: str, values: dict[str, Column], staged: str) -> DataFrame:
    """``key, record``: rows that share any of ``values``, directly or through others, are one record.

    Values of one name are compared with each other only, and null equals nothing. ``record`` is the
    smallest key of the record. Equal combinations of values are reduced to one row first, so a
    combination that fills a third of the table is a single node. ``staged`` is a new folder.
    """
    names = list(values)
    keyed = rows.select(key, *(v.alias(n) for n, v in values.items()))
    known = F.coalesce(*names).isNotNull()
    keyed.filter(known).groupBy(*names).agg(F.min(key).alias("node")).write.parquet(f"{staged}/combinations")
    combinations = rows.sparkSession.read.parquet(f"{staged}/combinations")
    links = None
    for name in names:
        # Everything that shares a value hangs on one node, instead of all pairs being linked.
        hubs = combinations.filter(F.col(name).isNotNull()).groupBy(name).agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1")
        own = combinations.join(hubs, name).select(F.col("node").alias("a"), "b")
        links = own if links is None else links.unionAll(own)
    found = combinations.join(connected(links), "node", "left").select(*(F.col(n).alias(f"_{n}") for n in names), F.coalesce("component", "node").alias("record"))
    same = F.lit(True)
    for name in names:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    alone = keyed.filter(~known).select(key, F.col(key).alias("record"))
    return keyed.filter(known).join(found, same).select(key, "record").unionAll(alone)
