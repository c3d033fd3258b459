"""Connected components of a graph of any size, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by one of its nodes.

    In each pass every node moves to the neighbour (or itself) that comes first in a random
    order, and equal nodes merge. The order changes with every pass, so long chains shrink by a
    constant factor as well. A node with very many edges costs one row per edge, never a group
    in memory. Null nodes and self-links are ignored; repeated edges count once.
    """
    links = edges.select("a", "b").union(edges.select("b", "a")).filter("a != b").distinct()
    links, moves = stage(links, "links", sampled=False), []
    while not links.isEmpty():
        order = lambda node: F.struct(F.xxhash64(F.lit(len(moves)), node).alias("rank"), F.col(node).alias("to"))
        best = links.groupBy("a").agg(F.min(order("b")).alias("best"))
        move = stage(best.select(F.col("a").alias("node"), F.least("best", order("a")).getField("to").alias("to")), "moves", sampled=False)
        moves.append(move)
        left, right = (move.select(F.col("node").alias(end), F.col("to").alias(f"new_{end}")) for end in "ab")
        links = links.join(left, "a").join(right, "b").filter("new_a != new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct()
        links = stage(links, "links", sampled=False)
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    found = moves.pop().select("node", F.col("to").alias("component"))
    for move in reversed(moves):
        later = found.select(F.col("node").alias("to"), "component")
        found = move.join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return found
