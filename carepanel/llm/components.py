"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepanel.llm.staging import staged


def _drawn_together(edges: DataFrame) -> DataFrame:
    """One round on edges (a, b) with a > b."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    edges = (both.where("b > a").join(smallest, "a")
             .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    return staged(edges.join(smallest, "a")
                  .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                          .alias("a"), F.col("m").alias("b"))
                  .distinct(), "components")


def _edges(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                        F.least("a", "b").alias("b"))


def partial_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` after two rounds: nodes with one label are connected, but
    connected nodes may have different labels."""
    edges = _drawn_together(_drawn_together(_edges(links)))
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).groupBy("node")
            .agg(F.min("component").alias("component")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (a, b).

    Alternates two rewrites that keep all components: every node hands its larger neighbours to
    its smallest one, then its smaller neighbours. In the end each component is a star around its
    smallest node. Minima are taken before rows are joined, so a node with very many links is no
    single task's work. Loops and links with a null end are dropped.
    """
    edges = _edges(links)
    while True:
        edges = _drawn_together(edges)
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        ends = ends.union(edges.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(
            F.sum("up").alias("up"), F.max("down").alias("down"))
        # Unfinished: a node with two centres, or a centre below another.
        if ends.where("up > 1 OR up = 1 AND down = 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
