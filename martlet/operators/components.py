"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.sources.store import checkpointed


def _to_smallest(edges: DataFrame, to: Column) -> DataFrame:
    """Each row's v with the smallest node that its u is joined to, u included."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("k"), F.least("u", "m").alias("m"))
    return edges.join(smallest, F.col("u") == F.col("k")).select(to.alias("u"), F.col("m").alias("v")).where("u != v").distinct()


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that has an edge to another.

    Alternating stars: the larger neighbours of a node move to its smallest
    neighbour, then the node itself and the smaller ones do. Both steps keep the
    components and end in one star for each, after a number of rounds that grows
    with the logarithm of the graph. No node's neighbours are ever gathered.
    """
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    edges = checkpointed(edges)
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, F.col("v")).where("u > v").distinct()
        # A node whose neighbours are all smaller keeps its edge to the smallest of them.
        kept = both.groupBy("u").agg(F.min("v").alias("v")).where("v < u")
        large = large.unionByName(kept).distinct()
        small = _to_smallest(large, F.col("v")).unionByName(large.groupBy("u").agg(F.min("v").alias("v"))).distinct()
        edges = checkpointed(small.where("u > v"))
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = found
