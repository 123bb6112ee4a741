"""Connected components of a graph given as pairs of linked ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sources.store import cut_lineage


def _least(edges: DataFrame) -> DataFrame:
    """``node, low``: the smallest id that each ``a`` is linked with."""
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))


def _ends(edges: DataFrame, *pairs: tuple[Column, Column]) -> DataFrame:
    """One row ``a, b`` per edge and pair, from a single pass over ``edges``."""
    ends = F.array(*(F.struct(a.alias("a"), b.alias("b")) for a, b in pairs))
    return edges.select(F.explode(ends).alias("end")).select("end.a", "end.b")


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node with the smallest of the node and its neighbours.

    Edges lead from the larger id ``a`` to the smaller ``b``, so the edges from a node
    already hold its smallest neighbour; a node without any is the smallest itself.
    """
    linked = edges.join(_least(edges), F.col("b") == F.col("node"), "left")
    return linked.select("a", F.coalesce("low", "b").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours with the smallest of them.

    The result may repeat edges.
    """
    linked = edges.join(_least(edges), F.col("a") == F.col("node"))
    low = F.col("low")
    return _ends(linked, (F.col("a"), low), (F.col("b"), low)).where("a != b")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has one edge and no ``b`` is an ``a``; edges are distinct."""
    ends = _ends(edges, (F.col("a"), F.lit(1)), (F.col("b"), F.lit(0)))
    uses = ends.groupBy("a").agg(F.sum("b").alias("out"), F.min("b").alias("only_out"))
    return uses.where("out > 1 OR (out > 0 AND only_out = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every id in ``edges (a, b)``; a component is its smallest id.

    Small-star and large-star alternate until the edges are stars around the smallest ids.
    Small-star comes first, so stars that share a few members become one in a single round.
    Smallest neighbours are combined before the shuffle, and the joins have one row per
    node on one side, so adaptive execution can split a node with very many neighbours.
    Ids that are only linked with themselves are left out, and repeated links do no harm;
    without links the result is empty.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(edges.distinct())
    while not _are_stars(edges):
        edges = cut_lineage(large_star(small_star(edges)))
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
