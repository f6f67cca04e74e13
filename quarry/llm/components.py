"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir


def _smallest(edges: DataFrame) -> DataFrame:
    """For every node ``a``: its smallest neighbour, itself included."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def _larger_to_least(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_smallest(both), "a").filter("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").distinct())


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges run from large to small."""
    least = _smallest(edges)
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the smallest node it can reach.

    Each step links nodes to the smallest node two links away, which joins even long
    chains in about log(n) steps; only minima and single links are shuffled, never the
    neighbours of a node as a list. Steps are checkpointed, so lost executors cost one step.
    Nodes without links are not in the result.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .filter("a <> b").distinct().checkpoint()
    seen = None
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen or not now[0]:
            break
        seen = now
        edges = _smaller_to_least(_larger_to_least(edges)).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
