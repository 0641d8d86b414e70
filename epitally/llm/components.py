"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.workspace import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; nodes are connected if their roots are equal.

    Each round merges every node into its first neighbour in an order of hashes and keeps the
    links between different merged nodes, until none is left. As the order is random, a round
    merges a constant share of the nodes, whatever the graph's shape.
    """
    shared_root(links.sparkSession)
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        both = links.unionAll(links.select("b", "a"))
        order = lambda name: F.struct(F.xxhash64(name), name)
        into = both.groupBy("a").agg(F.min(order("b")).alias("into"))
        into = into.select(F.col("a").alias("old"), F.least(F.struct(F.xxhash64("a"), F.col("a").alias("b")), "into")["b"].alias("new")).checkpoint()
        moved = lambda df, name: df.join(into, df[name] == into["old"], "left").withColumn(name, F.coalesce("new", name)).drop("old", "new")
        roots = moved(roots, "root").checkpoint()
        links = moved(moved(links, "a"), "b").where("a <> b").distinct().checkpoint()
    return roots
