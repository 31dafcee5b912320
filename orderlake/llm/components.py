"""Connected components of a graph given as links between long node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.snapshots import stage_table


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("node", "root").union(links.select("root", "node"))


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours are linked to its smallest neighbour instead."""
    around = _both_ways(links).toDF("node", "other")
    least = around.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return (around.where("other > node").join(least, "node")
            .select(F.col("other").alias("node"), "root").distinct())


def _among_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").where("root > least").select(F.col("root").alias("node"),
                                                                  F.col("least").alias("root"))
    return moved.union(least.select("node", "least")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node, where root is the smallest node it can reach.

    ``links`` has two long columns; NULL ends and links to oneself are ignored, and a root
    has no row of its own.  Links are moved towards smaller nodes in alternating steps
    until every component is a star.  Each step is a join and a pre-aggregated minimum, so
    a node with many links is never gathered in one task, and each result is written to the
    shared checkpoint folder, so a lost executor costs one step at most.
    """
    one, other = (F.col(name) for name in links.columns)
    state = stage_table(
        links.where(one != other)
        .select(F.greatest(one, other).alias("node"), F.least(one, other).alias("root")).distinct(),
        "links")
    total = F.struct(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
    before = state.agg(total).first()[0]
    while before[0]:
        state = stage_table(_among_smaller(_towards_smaller(state)), "links")
        now = state.agg(total).first()[0]
        if now == before:
            break
        before = now
    return state
