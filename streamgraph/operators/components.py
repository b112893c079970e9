"""Connected components of a graph given as edges, in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgraph.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: each end of an edge with the smallest node that it
    is linked to, however remotely (itself included).

    ``edges`` has two columns of one comparable type; direction, repeated
    edges and order don't matter, edges with a null end are ignored and a node
    linked only to itself is not returned.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node around it, which turns each component into a star in a
    number of rounds that grows with the logarithm of its width. A hub's edges
    are joined to its one minimum, never gathered; each round is written, so a
    lost executor repeats part of one round. They are merge joins, as broadcast
    tables would pass through the driver in every round.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    links, before = materialize(links, "component-links"), None
    while True:
        links = materialize(_small_star(_large_star(links)), "component-links")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
        if state == before:
            return _with_roots(links)
        before = state


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    larger = links.select(F.col("to").alias("node"), F.col("node").alias("other"))
    return larger.join(least.hint("merge"), "node").select(F.col("other").alias("node"), F.col("least").alias("to")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    others = links.join(least.hint("merge"), "node").where(F.col("to") != F.col("least")).select(F.col("to").alias("node"), F.col("least").alias("to"))
    return least.select("node", F.col("least").alias("to")).unionByName(others).distinct()


def _with_roots(stars: DataFrame) -> DataFrame:
    roots = stars.select("to").distinct().select(F.col("to").alias("node"), F.col("to").alias("component"))
    return stars.select("node", F.col("to").alias("component")).unionByName(roots)
