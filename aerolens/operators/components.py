"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from aerolens.operators.staging import stored
from aerolens.session import delete_work_dir, new_work_dir, note_made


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

    ``edges`` has columns ``a`` < ``b``.  Returns ``node`` and ``component``; the least node of a
    component is not listed.  Only counts reach the Spark driver.  Every step is written to
    the shared folder and replaces the one before; their number grows with the logarithm of a component's size.
    """
    spark, before, step = edges.sparkSession, None, 0
    work = new_work_dir(spark, "components")
    edges = stored(edges.select("a", "b").distinct(), "0", work)
    while True:
        # In a forest of stars every node but the centres has exactly one link, to its centre.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before, step = state, step + 1
        edges = stored(_small_star(_large_star(edges)), str(step), work)
        note_made(f"{work}/{step - 1}")
        delete_work_dir(spark, f"{work}/{step - 1}")
