"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.llm.common import staged


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Per node ``a`` the smallest of its neighbours and itself."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    return both.join(_smallest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    smallest = _smallest_neighbour(edges)
    rest = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rest.union(smallest.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component = its smallest node.

    Alternates the large-star and small-star steps until the edges are stars
    around the smallest node of each component, a number of passes that grows
    with the logarithm of the graph.  Neighbours are never gathered in lists:
    each step is a pre-combined minimum and a join, so one node with very many
    neighbours does not load one task.  Self-links and repeated links are
    ignored; nodes without a link to another node do not appear.
    """
    edges = staged(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        edges = staged(_small_star(_large_star(edges)).distinct(), "edges")
