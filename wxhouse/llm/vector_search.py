"""Exact top-k inner products of many queries by dual-tree search over cover trees.

Vectors and queries are dealt into blocks of bounded size. For every pair of
blocks one task indexes both sides as cover trees and walks the trees together:
a pair of nodes is skipped when even the best product that their covering radii
allow is below the worst kth score of the queries in the node. The best k of
each pair of blocks are then merged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries of one task.
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 4_096
_LEAF, _FANOUT = 128, 12


@dataclass
class Node:
    """A ball around one of the points that holds all points of the node."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)
    #: Lowest kth score of the node's queries; only used in a tree of queries.
    worst: float = -np.inf


def cover_tree(values: np.ndarray, points: np.ndarray | None = None, centre: int | None = None) -> Node:
    """Tree over the rows of ``values``: children's centres lie far apart and cover their node with smaller balls."""
    points = np.arange(len(values)) if points is None else points
    centre = int(points[0]) if centre is None else centre
    own = values[points]
    nearest = np.linalg.norm(own - values[centre], axis=1)
    node = Node(values[centre], float(nearest.max()), points)
    if len(points) <= _LEAF or node.radius == 0:
        return node
    owner, centres = np.zeros(len(points), int), [centre]
    while len(centres) < _FANOUT and nearest.max() > node.radius / 2:
        centres.append(int(points[nearest.argmax()]))
        distance = np.linalg.norm(own - values[centres[-1]], axis=1)
        closer = distance < nearest
        owner[closer], nearest = len(centres) - 1, np.minimum(distance, nearest)
    node.children = [cover_tree(values, points[owner == k], c) for k, c in enumerate(centres)]
    return node


class DualSearch:
    """The ``k`` best (score, id) of each query among the vectors, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.vectors, self.vector_ids, self.k = queries, query_ids, vectors, vector_ids, k
        self.best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in queries]
        if len(queries) and len(vectors):
            self._visit(cover_tree(queries), cover_tree(vectors))

    @staticmethod
    def _most(q: Node, v: Node) -> float:
        """No product between the two balls is larger; the last term covers rounding."""
        a, b = np.linalg.norm(q.centre), np.linalg.norm(v.centre)
        most = q.centre @ v.centre + q.radius * b + v.radius * a + q.radius * v.radius
        return float(most + 1e-9 * (a + q.radius) * (b + v.radius))

    def _visit(self, q: Node, v: Node) -> None:
        if self._most(q, v) < q.worst:
            return
        if not q.children and not v.children:
            self._compare(q, v)
            return
        # Promising pairs first, so that the worst scores rise early.
        pairs = [(self._most(a, b), i, j, a, b) for i, a in enumerate(q.children or [q]) for j, b in enumerate(v.children or [v])]
        for *_, a, b in sorted(pairs, key=lambda p: (-p[0], p[1], p[2])):
            self._visit(a, b)
        if q.children:
            q.worst = min(child.worst for child in q.children)

    def _compare(self, q: Node, v: Node) -> None:
        scores, ids, q.worst = self.queries[q.points] @ self.vectors[v.points].T, self.vector_ids[v.points], np.inf
        for row, own in zip(q.points.tolist(), scores):
            old_scores, old_ids = self.best[row]
            least = old_scores[-1] if len(old_scores) == self.k else -np.inf
            use = np.flatnonzero((own >= least) & (ids != self.query_ids[row]))
            if len(use):
                all_scores, all_ids = np.append(old_scores, own[use]), np.append(old_ids, ids[use])
                order = np.lexsort((all_ids, -all_scores))[: self.k]
                self.best[row] = all_scores[order], all_ids[order]
            kth = self.best[row][0]
            q.worst = min(q.worst, kth[-1] if len(kth) == self.k else -np.inf)


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` largest inner products.

    Both tables have ``vec_id`` (long) and ``vector`` (array of whole numbers).
    A query is not compared with the row of its own id, and only with vectors
    of its length; ties go to the smaller id. Rows with a null id, a null vector
    or a null component take no part. A query without candidates has no row.
    """
    usable = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    queries, vectors = (t.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"), F.size("vector").alias("length")).where(usable) for t in (queries, vectors))
    query_blocks, vector_blocks = (max(1, -(-t.count() // size)) for t, size in ((queries, QUERY_BLOCK), (vectors, VECTOR_BLOCK)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = queries.select("*", F.lit(True).alias("is_query"), block(query_blocks).alias("q"), every(vector_blocks).alias("v")).unionByName(
        vectors.select("*", F.lit(False).alias("is_query"), every(query_blocks).alias("q"), block(vector_blocks).alias("v")))

    def search(table: pa.Table) -> pa.Table:
        asks, ids = table["is_query"].to_numpy(), table["vec_id"].to_numpy()
        values = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = DualSearch(values[asks], ids[asks], values[~asks], ids[~asks], k).best
        count = [len(scores) for scores, _ in found]
        return pa.table({
            "query_id": np.repeat(ids[asks], count), "vec_id": np.concatenate([np.zeros(0, np.int64), *(i for _, i in found)]),
            "score": np.concatenate([np.zeros(0), *(s for s, _ in found)]).astype(np.int64)})

    best = placed.groupBy("length", "q", "v").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
