"""Hard negatives for contrastive training, found with a multiway hyperplane tree.

A hard negative of an anchor and a positive is a vector of another label that is
nearly, but not quite, as close to the anchor as the positive. All searches are
for the highest inner products inside a window.

With one more component that gives all vectors the same length, a higher inner
product is a smaller distance, and a window becomes a ring around the query. A
node of the tree has several split points, and each vector belongs to the nearest.
Every split point keeps the range of its distances to each sibling's vectors. A
sibling is skipped if, seen from any split point, its range misses the ring.

The first level of the tree is spread over the cluster: its split points come from
a bounded sample, vectors move once to the part they belong to, and queries go to
the parts that their rings can reach. Each task builds the lower levels for a
bounded number of vectors and compares whole leaves exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxhouse.llm.worktables import stored

#: Components of all vectors, and of all queries, in one task.
VECTOR_NUMBERS, QUERY_NUMBERS = 1 << 21, 1 << 19
#: Components of the sample from which the first split points and first bounds come.
SAMPLE_NUMBERS = 1 << 18
#: Split points of the first level at most, and of every other node.
FIRST_SPLITS, SPLITS = 64, 16
#: Vectors compared as one leaf.
LEAF = 512


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Both tables have ``vec_id`` (long), ``vector`` (array of whole numbers) and
    ``label`` (a whole number). Scores are inner products. An anchor's positives
    are the ``positives`` highest-scoring other rows of its label; the negatives
    of each are the ``negatives`` highest-scoring rows of other labels whose score
    is from ``low_percent`` to ``high_percent`` of the positive's. Equal scores
    are ordered by ``vec_id``.

    Rows with a null id, label, vector or component take no part. A shorter
    vector counts as if zeros followed it. A row of ``vectors`` that occurs twice
    can be chosen twice; of anchors with the same id, one counts. Positives
    without a negative have no row, so those with negative scores have none.
    Scores are exact up to 2**53.
    """
    usable = "vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)"
    anchors, vectors = (t.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")) for t in (anchors, vectors))
    asked = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select(F.col("vec_id").alias("anchor"), "row.label", "row.vector")
    tree = SpreadTree(vectors)
    everywhere = {"place": F.lit(0), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    near = tree.search(asked.withColumns(everywhere), positives, same_label=True).where("score >= 0").select(
        "anchor", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = stored(near, "positives")
    windows = near.join(asked, "anchor").withColumns({
        "low": F.expr(f"double(({low_percent} * positive_score + 99) div 100)"), "high": F.expr(f"double(({high_percent} * positive_score) div 100)")})
    return tree.search(windows, negatives, same_label=False).join(near, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of arrays as rows of ``width`` numbers, filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy().astype(np.int64)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return out


def distances(values: np.ndarray, points: np.ndarray, reach: float) -> np.ndarray:
    """Distances after one more component has given all vectors the squared length ``reach``."""
    rest = lambda x: np.sqrt(np.maximum(reach - (x**2).sum(1), 0))
    return np.sqrt(np.maximum(2 * (reach - values @ points.T - np.outer(rest(values), rest(points))), 0))


def split_points(values: np.ndarray, count: int, reach: float) -> np.ndarray:
    """Up to ``count`` different rows that lie far apart."""
    chosen, nearest = [0], distances(values, values[:1], reach)[:, 0]
    while len(chosen) < count and nearest.max() > 1e-6 * np.sqrt(reach):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(values, values[chosen[-1:]], reach)[:, 0])
    return values[chosen]


@dataclass
class Node:
    """Split points, and for each (row) the range of its distances to the vectors of every part (column)."""

    points: np.ndarray
    reach: float
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def at(cls, points: np.ndarray, reach: float) -> Node:
        none = np.full((len(points), len(points)), np.inf)
        return cls(points, reach, none, -none)

    def deal(self, values: np.ndarray) -> np.ndarray:
        """The part of each vector; the ranges grow to hold them."""
        distance = distances(values, self.points, self.reach)
        part = distance.argmin(1)
        order = np.argsort(part, kind="stable")
        present, first = np.unique(part[order], return_index=True)
        if len(present):
            self.least[:, present] = np.minimum(self.least[:, present], np.minimum.reduceat(distance[order], first).T)
            self.greatest[:, present] = np.maximum(self.greatest[:, present], np.maximum.reduceat(distance[order], first).T)
        return part

    def reached(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, part: int) -> np.ndarray:
        """Whether each query's window of scores can hold a vector of the part."""
        squares = (queries**2).sum(1)
        ring = lambda score: np.sqrt(np.maximum(squares + self.reach - 2 * score, 0))
        # Rounding errors of distances are far below this share of the lengths.
        slack = 1e-6 * (np.sqrt(self.reach) + np.sqrt(squares))
        inner, outer = (ring(high) - slack)[:, None], (ring(low) + slack)[:, None]
        # A query's own additional component is zero.
        own = np.sqrt(np.maximum(squares[:, None] + self.reach - 2 * queries @ self.points.T, 0))
        least, greatest = self.least[:, part], self.greatest[:, part]
        return ((inner <= own + greatest) & (outer >= np.maximum(least - own, own - greatest))).all(1)


class WindowSearch:
    """The ``k`` highest scores of each query inside its window, among vectors of its own label or of all others.

    ``queries`` has ``anchor`` (the id that is never found), ``label``,
    ``vector``, ``low`` and ``high``.
    """

    def __init__(self, queries: pa.Table | pa.RecordBatch, width: int, k: int, same_label: bool):
        self.k, self.same_label, self.values = k, same_label, matrix(queries.column("vector"), width)
        self.anchors, self.labels, self.low, self.high = (queries.column(c).to_numpy().copy() for c in ("anchor", "label", "low", "high"))
        self.scores = np.full((len(self.values), k), -np.inf)
        self.ids = np.full((len(self.values), k), np.iinfo(np.int64).max)
        #: Products made so far.
        self.compared = 0

    def compare(self, asked: np.ndarray, values: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Compare the queries numbered ``asked`` with all given vectors."""
        # Queries of one anchor follow each other; their products are the same.
        anchors = self.anchors[asked]
        first = np.append(True, anchors[1:] != anchors[:-1])[: len(asked)]
        self.compared += int(first.sum()) * len(values)
        scores = (self.values[asked[first]] @ values.T)[np.cumsum(first) - 1]
        fits = (scores >= self.low[asked, None]) & (scores <= self.high[asked, None]) & (ids != anchors[:, None])
        fits &= (labels == self.labels[asked, None]) == self.same_label
        row, column = np.nonzero(fits)
        score, query = scores[row, column], asked[row]
        better = (score > self.scores[query, -1]) | (ids[column] < self.ids[query, -1])
        changed, row = np.unique(query[better], return_inverse=True)
        row = np.append(np.repeat(np.arange(len(changed)), self.k), row)
        score = np.append(self.scores[changed], score[better])
        vec_id = np.append(self.ids[changed], ids[column[better]])
        order = np.lexsort((vec_id, -score, row))
        row = row[order]
        best = order[np.arange(len(row)) - np.searchsorted(row, row) < self.k]
        self.scores[changed], self.ids[changed] = score[best].reshape(-1, self.k), vec_id[best].reshape(-1, self.k)
        self.low[changed] = np.maximum(self.low[changed], self.scores[changed, -1])

    def search(self, values: np.ndarray, ids: np.ndarray, labels: np.ndarray, reach: float) -> None:
        """Search a tree over the given vectors, which is built where queries reach."""
        todo = [(None, 0, np.arange(len(self.values)), np.arange(len(values)))]
        while todo:
            node, part, asked, rows = todo.pop()
            if node:
                asked = asked[node.reached(self.values[asked], self.low[asked], self.high[asked], part)]
            if not len(asked) or not len(rows):
                continue
            points = split_points(values[rows[:: -(-len(rows) // LEAF)]], SPLITS if len(rows) > LEAF else 1, reach)
            if len(points) == 1:
                for leaf in np.array_split(rows, -(-len(rows) // LEAF)):
                    self.compare(asked, values[leaf], ids[leaf], labels[leaf])
                continue
            node = Node.at(points, reach)
            parts = node.deal(values[rows])
            todo += [(node, k, asked, rows[parts == k]) for k in range(len(points))]


class SpreadTree:
    """Vectors dealt into the parts of the first split points, each part in chunks of bounded size."""

    def __init__(self, vectors: DataFrame):
        spark = vectors.sparkSession
        squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
        count, width, reach = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(squares), F.lit(0.0))).first()
        rows = lambda numbers: max(1, numbers // max(1, width))
        self.width, self.chunk_size, self.query_block = width, rows(VECTOR_NUMBERS), rows(QUERY_NUMBERS)
        sample = vectors.orderBy(F.xxhash64("vec_id"), *vectors.columns).limit(rows(SAMPLE_NUMBERS)).toArrow()
        self.sample = matrix(sample["vector"], width), sample["vec_id"].to_numpy(), sample["label"].to_numpy()
        wanted = min(FIRST_SPLITS, -(-count // self.chunk_size))
        self.node = Node.at(split_points(self.sample[0], wanted, reach) if count else self.sample[0], reach)
        first = spark.sparkContext.broadcast(self.node.points)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                part = Node.at(first.value, reach).deal(matrix(batch.column("vector"), width))
                yield batch.append_column("part", pa.array(part, pa.int64()))

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            node, sizes = Node.at(first.value, reach), np.zeros(len(first.value), np.int64)
            for batch in batches:
                sizes += np.bincount(node.deal(matrix(batch.column("vector"), width)), minlength=len(sizes))
            point, part = np.indices(node.least.shape).reshape(2, -1)
            yield pa.record_batch([pa.array(x) for x in (point, part, node.least.ravel(), node.greatest.ravel(), np.tile(sizes, len(sizes)))], ["point", "part", "least", "greatest", "size"])

        self.dealt = stored(vectors.mapInArrow(deal, "vec_id long, label long, vector array<double>, part long"), "vectors") if count else vectors
        self.chunks = np.zeros(0, np.int64)
        if count:
            found = self.dealt.mapInArrow(ranges, "point long, part long, least double, greatest double, size long").groupBy("point", "part").agg(
                F.min("least").alias("least"), F.max("greatest").alias("greatest"), F.sum("size").alias("size")).orderBy("point", "part").toArrow()
            self.node.least, self.node.greatest, sizes = (found[c].to_numpy().reshape(self.node.least.shape) for c in ("least", "greatest", "size"))
            self.chunks = -(-sizes[0] // self.chunk_size)

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """``anchor``, ``place``, ``vec_id``, ``score`` and ``rank`` of the ``k`` best vectors in each query's window.

        A query is a row with a place of its own among those of its anchor.
        """
        spark, width, reach = self.dealt.sparkSession, self.width, self.node.reach
        found = "anchor long, place int, vec_id long, score long"
        if not len(self.chunks):
            return spark.createDataFrame([], f"{found}, rank int")
        shared = spark.sparkContext.broadcast((self.node, self.sample, self.chunks))

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            node, sample, chunks = shared.value
            for whole in batches:
                for first in range(0, whole.num_rows, LEAF):
                    batch = whole.slice(first, LEAF)
                    # No vector below the best of the sample can be among the best of all.
                    bound = WindowSearch(batch, width, k, same_label)
                    bound.compare(np.arange(batch.num_rows), *sample)
                    batch = batch.set_column(batch.schema.get_field_index("low"), "low", pa.array(bound.low))
                    for part in np.flatnonzero(chunks).tolist():
                        reached = (bound.low <= bound.high) & node.reached(bound.values, bound.low, bound.high, part)
                        own = batch.filter(pa.array(reached))
                        yield own.append_column("part", pa.array(np.full(own.num_rows, part)))

        routed = stored(queries.select("anchor", "place", "label", "vector", "low", "high").mapInArrow(
            route, "anchor long, place int, label long, vector array<double>, low double, high double, part long"), "routes")
        blocks = routed.groupBy("part").agg(F.ceil(F.count("*") / self.query_block).alias("blocks")).withColumn(
            "chunks", F.get(F.array(*map(F.lit, self.chunks.tolist())), F.col("part").cast("int")))
        every, one = (lambda n: F.explode(F.expr(f"sequence(0L, {n} - 1)"))), (lambda column, n: F.expr(f"pmod(xxhash64({column}), {n})"))
        # All queries of an anchor are in the same block, and meet every chunk of the part.
        asked = routed.join(blocks, "part").withColumn("block", one("anchor", "blocks")).withColumn("chunk", every("chunks")).drop("blocks", "chunks")
        placed = self.dealt.join(blocks, "part").withColumn("chunk", one("vec_id", "chunks")).withColumn("block", every("blocks")).drop("blocks", "chunks")

        def find(ours: pa.Table, theirs: pa.Table) -> pa.Table:
            ours = ours.sort_by("anchor")
            search = WindowSearch(ours, width, k, same_label)
            search.search(matrix(theirs["vector"], width), theirs["vec_id"].to_numpy(), theirs["label"].to_numpy(), reach)
            row, place = np.nonzero(search.scores > -np.inf)
            return pa.table({"anchor": search.anchors[row], "place": ours["place"].to_numpy()[row], "vec_id": search.ids[row, place], "score": search.scores[row, place].astype(np.int64)})

        keys = ["part", "chunk", "block"]
        best = asked.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(find, found)
        order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id")
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
