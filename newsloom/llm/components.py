"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.session import materialize


def _to_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest one among them and itself.

    With ``only_larger`` the neighbours larger than the node move, otherwise the smaller ones and itself.
    The smallest neighbour comes from an aggregation, so a node with very many neighbours is spread.
    """
    if only_larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        moved = both.filter(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("low").alias("a"), "b")
    else:
        smallest = edges.groupBy("b").agg(F.min("a").alias("low"))
        moved = edges.join(smallest, "b").select(F.col("low").alias("a"), F.col("a").alias("b"))
        moved = moved.unionByName(smallest.select(F.col("low").alias("a"), "b"))
    return moved.filter(F.col("a") < F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that an edge touches.

    ``edges`` has ``a`` and ``b``; direction, order and repeats don't matter, loops and nulls are ignored.
    Large-star and small-star steps alternate until each component is a star around its smallest node,
    which takes a number of rounds logarithmic in the component's size. Each round is written to the
    checkpoint folder.
    """
    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    links = materialize(edges.filter("a <> b").select(low, high).distinct())
    signature = None
    while True:
        links = materialize(_to_smallest(_to_smallest(links, True), False))
        # A star forest is the only fixed point; count and hash sum tell when the links stay the same.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == signature:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )
        signature = now
