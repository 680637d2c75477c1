"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.tables import stored


def _attach(edges: DataFrame, centre: str, other: str) -> DataFrame:
    """Columns ``other`` and ``low``: the least neighbour of each edge's centre."""
    least = edges.groupBy(centre).agg(F.least(F.min(other), F.first(centre)).alias("low"))
    return edges.join(least, centre)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _attach(both, "a", "b").where("b > a").select(F.col("low").alias("a"), "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    near = _attach(edges, "b", "a")
    return (near.select(F.col("low").alias("a"), F.col("a").alias("b"))
            .union(near.select(F.col("low").alias("a"), "b")).where("a < b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """The least node reachable from every node that has a link.

    ``edges`` has columns ``a`` < ``b``.  Returns ``node`` and ``component``;
    the least node of a component is not listed.  Only counts reach the
    Spark driver.  Every step is written to the shared folder, and the number of steps
    grows with the logarithm of a component's size.
    """
    edges = stored(edges.select("a", "b").distinct(), "links")
    before = None
    while True:
        # In a forest of stars every node but the centres has exactly one link, to its centre.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")
