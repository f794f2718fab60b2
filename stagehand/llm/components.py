"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one ordered type; returns ``node, component`` for every node
    that has a link.  Alternates two steps until nothing changes: every node sends its larger
    neighbours to its smallest one, then its smaller neighbours.  The number of edges never
    grows, a node with very many neighbours is never gathered in one place, and long chains
    shrink by half or more a round.
    """
    a, b = links.columns
    edges = saved(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        # Stored, so that the joins have their own shuffles and can split a node with very many neighbours.
        least = saved(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least")
        edges = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        edges = saved(edges, "links")
        least = saved(edges.groupBy("u").agg(F.min("v").alias("m")), "least")
        edges = saved(edges.join(least, "u")
                      .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                              .alias("e")).select("e.*").where("u != v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return (edges.union(edges.select("v", "v").distinct()).toDF("node", "component"))
        before = now
