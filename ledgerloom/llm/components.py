"""Connected components of a graph held as a table of edges.

Two kinds of step alternate until nothing changes. The first links each node's larger
neighbours to the smallest one around it, the second links a node's smaller neighbours to
the smallest. Edges never grow in number, and each component ends as a star around its
smallest node. Minima are aggregated before they are joined back, so a node with very many
neighbours is not gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize


def _relinked(edges: DataFrame) -> DataFrame:
    """Link every row's ``far`` to the smallest node around its ``near``."""
    nearest = edges.groupBy(F.col("near").alias("centre")).agg(F.min("far").alias("lowest"))
    return edges.join(nearest, F.col("near") == F.col("centre")).select(
        "near", "far", F.least("near", "lowest").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("near"), F.col("b").alias("far")).unionByName(
        edges.select(F.col("b").alias("near"), F.col("a").alias("far"))
    )
    return _relinked(both).where("far > near").select(F.col("far").alias("a"), F.col("lowest").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _relinked(edges.select(F.col("a").alias("near"), F.col("b").alias("far")))
    ends = F.explode(F.array("near", "far")).alias("a")
    return linked.select(ends, F.col("lowest").alias("b")).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node reachable.

    Edges may repeat and point either way; loops and null ends are ignored. Nodes without
    an edge to another do not appear."""
    current = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        current = materialize(_small_star(_large_star(current)))
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
