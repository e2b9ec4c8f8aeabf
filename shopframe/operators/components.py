"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.session import shared_dir


def star_links(members: DataFrame, group: list[str], node: str) -> DataFrame:
    """Links that connect all nodes of each group: each one with the group's smallest.

    ``members`` has one row per group and node. A group of n nodes gives n - 1
    links, never all pairs.
    """
    least = members.groupBy(*group).agg(F.min(node).alias("b"), F.count(F.lit(1)).alias("_n"))
    return (members.join(least.where("_n > 1").drop("_n"), group)
            .select(F.col(node).alias("a"), "b").where("a != b").distinct())


def _hand_down(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours with the smallest node among it and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _gather(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours with the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least).where("a != b").distinct())


def _is_settled(edges: DataFrame) -> bool:
    """Whether each node either has links to smaller nodes, one at most, or to larger ones."""
    upper = edges.groupBy("a").agg(F.count(F.lit(1)).alias("roots"))
    roots = edges.select(F.col("b").alias("a")).distinct()
    return upper.where("roots > 1").isEmpty() and upper.join(roots, "a", "left_semi").isEmpty()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it can reach: columns node, root.

    ``links`` has the columns a and b of one orderable type. Two steps, which
    never add links, alternate until every component is a star around its
    smallest node. The links left after each turn are saved to the shared folder:
    this keeps the plan short, and a lost executor repeats one turn only.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    edges = edges.distinct().checkpoint()
    while not _is_settled(edges):
        edges = _gather(_hand_down(edges)).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
