"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.plans.materialize import stored


def _linked_to_smallest(links: DataFrame) -> DataFrame:
    """Links each node's neighbours, and the node, to the smallest of them; ``a`` > ``b`` in the result."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    own = smallest.select("a", F.col("root").alias("b"))
    return moved.unionByName(own).where("a > b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of ``links`` (``a``, ``b``).

    Repeats two steps until nothing changes: link the larger neighbours of each node to its smallest neighbour,
    then do the same over the smaller neighbours only. The number of repeats grows with the logarithm of the longest
    path. The least neighbour of a node is found before the shuffle, so a node with very many links is no burden to one
    task, and no step holds a component together. Each repeat is stored in the shared folder, which keeps
    the lineage short. Nodes without a link to another node are left out.
    """
    spark = links.sparkSession
    links = stored(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = (both.where("b > a").join(smallest, "a")
                  .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        links = stored(spark, _linked_to_smallest(larger), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
