"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a smaller node in its component.

    ``edges`` has the long columns ``a`` and ``b``. A component is named after its smallest node;
    that node itself, and nodes without edges, are not in the result. Alternates the large-star
    and small-star steps, which hang the nodes of a component under ever smaller neighbours until
    all hang under the smallest. A node keeps one edge, so the table shrinks to one row per node.
    """
    edges = reliable_checkpoint(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct())
    before = _signature(edges)
    while before[0]:
        edges = reliable_checkpoint(_small_star(_large_star(edges)))
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours move under the smallest of the node and its neighbours."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move under the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to tell when a step changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
