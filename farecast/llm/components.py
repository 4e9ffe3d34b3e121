"""Connected components of a large graph, by alternating large-star and small-star steps.

Each round moves every node's links to the smallest node it knows, first for the larger
neighbours, then for the smaller ones, until only stars are left. Rounds grow with the
logarithm of the graph, and each is a few joins and aggregates that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecast.session import checkpoint_dir


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """id and component (the smallest id that links lead to) of every node with a link to another.

    `edges` has long columns a and b in any order; loops, nulls and repeats don't matter.
    A graph without links gives an empty table.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least_neighbour(both).withColumn("least", F.least("a", "least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _least_neighbour(large)
        moved = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        seen = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        del both, least, large, moved
        # Executors keep the shuffle files of all earlier rounds until the driver collects its garbage.
        links.sparkSession.sparkContext._jvm.System.gc()
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
