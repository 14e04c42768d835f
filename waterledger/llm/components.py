"""Connected components of an undirected graph held in a DataFrame.

Each round points every node's neighbours at the least node next to it,
first the larger neighbours, then the smaller ones, until every component
is a star around its least node.  A round is two aggregations and two joins;
the edges are written to the job's workspace in between, so neither plans nor
the work lost with an executor grow with the rounds.  Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterledger.sources.workspace import Workspace


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the larger (or the other) neighbours of each node at the least
    node of its neighbourhood."""
    seen = edges.select("a", "b").union(edges.select("b", "a")) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = seen.join(least, "a")
    moved = moved.where("b > a") if larger else moved.select("a", "b", "m")
    moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node points at one centre or is a centre, never both."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("leaf")), F.struct(F.col("b").alias("node"), F.lit(0).alias("leaf")))))
    nodes = ends.groupBy("node").agg(F.sum("leaf").alias("centres"), F.min("leaf").alias("leaf"))
    return nodes.where("centres > 1 or (centres = 1 and leaf = 0)").count() == 0


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``(node, component)`` of every node of ``edges(a, b)`` that has a
    neighbour, where the component is its least node.  Loops ``a = b`` count
    for nothing; repeated edges and either direction are fine."""
    down = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, rounds = work.write(down.distinct(), f"{name}_0"), 0
    while not _are_stars(current):
        rounds += 1
        current = work.write(_star(_star(current, True), False), f"{name}_{rounds}")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
