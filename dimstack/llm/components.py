"""Connected components of a graph by alternating large-star and small-star
steps, which keep the number of edges from growing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.session import cut_lineage


def _least_neighbour(arcs: DataFrame) -> DataFrame:
    """Per node the smallest of itself and its neighbours."""
    return arcs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    arcs = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return arcs.join(_least_neighbour(arcs), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    arcs = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = _least_neighbour(arcs)
    moved = arcs.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of undirected ``links`` (columns ``u``, ``v``, both long).

    Returns ``node``, ``component`` (its smallest node) for every node with a
    link to another one.  Nulls, self-links and repeated links are ignored; no
    links give no rows.  A node with very many links is never gathered: its
    neighbours are reduced to a minimum before the shuffle, and the join that
    follows may be split."""
    edges = cut_lineage(links.select("u", "v").where("u <> v").distinct())
    before = None
    while True:
        edges = cut_lineage(small_star(large_star(edges)))
        # The steps end at a fixed point: each node linked to its component.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
