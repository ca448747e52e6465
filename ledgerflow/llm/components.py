"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import cut


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, whose first two columns are linked nodes.

    ``component`` is the smallest node that can be reached. Links to oneself and
    nulls are ignored; a node without other links gets no row.

    Every step hangs each node's larger neighbours, then its smaller ones, on the
    smallest neighbour, until all nodes hang directly on their component's
    smallest. That takes a number of steps in the order of the logarithm of the
    longest path, and never gathers a node's neighbours in one place.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = cut(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    )
    before = None
    while (state := _state(edges)) != before:
        before = state
        edges = cut(_hang_smaller(_hang_larger(edges)))
    return edges.select("node", F.col("to").alias("component")).union(
        edges.select("to", "to").distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """A count and a hash of all links, to see whether a step has changed any."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("to"), F.col("node")))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("to") > F.col("node"))
        .select(F.col("to").alias("node"), F.col("least").alias("to"))
        .distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    moved = edges.join(least, "node").where(F.col("to") != F.col("least")).select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.union(least).distinct()
