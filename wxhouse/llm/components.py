"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxhouse.llm.worktables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of an edge: the smallest node of its component.

    ``edges`` has the columns ``a`` and ``b``. Each round moves every node to
    its smallest neighbour and keeps the edges that still join two different
    nodes, so the graph shrinks until no edge is left. The moves of the rounds,
    applied one after another, lead to the label. Every round is a grouped
    minimum with partial sums and joins that Spark can split; nothing is
    collected. Null ends and loops are ignored.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "graph")
    moves = []
    while not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = stored(
            ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
            .select("node", F.least("node", "least").alias("label")),
            "graph",
        )
        moves.append(move)
        to_a = move.select(F.col("node").alias("a"), F.col("label").alias("new_a"))
        to_b = move.select(F.col("node").alias("b"), F.col("label").alias("new_b"))
        edges = stored(
            edges.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(),
            "graph",
        )
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))

    def follow(labels: DataFrame, move: DataFrame) -> DataFrame:
        step = move.select(F.col("node").alias("label"), F.col("label").alias("next"))
        return labels.join(step, "label", "left").select("node", F.coalesce("next", "label").alias("label"))

    return stored(reduce(follow, moves[1:], moves[0]), "graph")
