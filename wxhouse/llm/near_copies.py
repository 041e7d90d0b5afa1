"""Near copies of documents, found with bottom-k sketches from one hash function.

A sketch keeps the lowest hashes of a document's word shingles. The lowest hashes
of two documents together are a fair sample of both, so the share that both have
estimates their Jaccard similarity. Sketches are large enough that two similar
documents have at least half of them in common, but for one pair in 10**10.

1. Exact copies collapse into one set.
2. Each retained hash lists the sets that keep it. As half of a sketch must agree,
   each set needs to be listed only under the rarer half of its hashes, so lists of
   hashes that very many documents keep are hardly needed.
3. The most typical set of each list is compared with the others in it: the joint
   sketch of a pair filters, the full sets decide. A large group of near copies is
   linked in a number of pairs that grows with the group, not with its square.
4. Sets of a list that are not in one group yet are compared in blocks of bounded
   size, in the same way, and only new links leave a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxhouse.llm.components import connected_components
from wxhouse.llm.textblocks import mix64, shingles, text_blocks
from wxhouse.llm.worktables import stored

#: Shingles of all sets on either side of a block of comparisons, on average, and sets at most.
BLOCK_SHINGLES, BLOCK_SETS = 1 << 17, 256
_SALT = np.uint64(0xA0761D6478BD642F)


def sketch_size(percent: int) -> int:
    """Hashes to keep so that a pair at the limit has half in common, but for one in 10**10."""
    share = min(percent / 100, 0.99)
    return math.ceil(math.log(1e10) / (-0.5 * math.log(4 * share * (1 - share))))


def near_copies(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents link when 100 * |intersection| >= percent * |union| of their sets of
    ``width``-word shingles. ``component_id`` is the smallest id reachable by links,
    the document's own included, and only that document is ``kept``.

    A document with fewer words has its whole word sequence as its only shingle;
    one without words has none, links with nothing and is kept. A row without an id
    shows the group of its text's copies and has a null ``kept``. Repeated rows each
    come back. Other columns are ignored.
    """
    if not 60 <= percent <= 100:
        raise ValueError("percent must be from 60 to 100")
    size = sketch_size(percent)
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sets = stored(docs.mapInArrow(_sketcher(width, size), T.StructType([
        T.StructField("id", docs.schema["id"].dataType), T.StructField("n", T.LongType()), T.StructField("set", T.LongType()),
        T.StructField("check", T.LongType()), T.StructField("sketch", T.ArrayType(T.LongType())),
    ])), "sketches")
    distinct = stored(sets.where("n > 0").groupBy("set", "check").agg(F.min("id").alias("first_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "sketches")
    around = _around_centres(distinct, size, percent)
    full = stored(_full_sets(docs, distinct, around, width), "shingles")
    stars = stored(_stars(around, distinct, full, size, percent), "links")
    links = stars.unionByName(_block_links(around, distinct, full, connected_components(stars), size, percent))
    labels = connected_components(links)
    groups = distinct.join(labels, distinct["set"] == labels["node"], "left").select("set", "check", "first_id", "label")
    least = groups.where("label is not null").groupBy("label").agg(F.min("first_id").alias("least_id"))
    groups = groups.join(least, "label", "left").select("set", "check", F.coalesce("least_id", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return sets.join(groups, ["set", "check"], "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _sketcher(width: int, size: int):
    """Set size, 128-bit digest and lowest hashes of each document; halved, so that they keep their order as signed numbers."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                sets = list(shingles(data, offsets, width))
                digest = lambda salt: pa.array(np.array([np.sum(mix64(v ^ salt), dtype=np.uint64) for v in sets], np.uint64).view(np.int64))
                yield pa.record_batch([
                    batch.column("id").slice(first, len(sets)), pa.array([len(v) for v in sets], pa.int64()), digest(np.uint64(0)), digest(_SALT),
                    pa.array([(v[:size] >> np.uint64(1)).view(np.int64) for v in sets], pa.list_(pa.int64())),
                ], ["id", "n", "set", "check", "sketch"])

    return sketch


def _around_centres(distinct: DataFrame, size: int, percent: int) -> DataFrame:
    """(set, n, centre, centre_n): every set with the most typical one of each list that it is in."""
    kept = distinct.select("set", "n", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    holders = kept.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = kept.join(holders, "value").groupBy("set", "n", "kept").agg(F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("shared"))
    # Hashes that no other set keeps are the rarest; the list entries are what remains of the rarer half.
    own = F.col("kept") - F.size("shared")
    entries = shared.withColumn("own", own).withColumn("listed", F.expr("kept div 2 + 1") - own).where("listed > 0")
    # Similar sets differ by one size class at most, so they meet in one of two.
    size_class = F.floor(F.log("n") / -math.log(min(percent, 99) / 100 * 0.9999))
    listed = stored(entries.select("set", "n", "own", F.explode(F.slice("shared.value", 1, F.col("listed"))).alias("value"), size_class.alias("class")).withColumn(
        "class", F.explode(F.array("class", F.col("class") + 1))), "lists")
    centre = listed.groupBy("value", "class").agg(F.min(F.struct("own", "set", "n")).alias("centre"), F.count("*").alias("members")).where("members > 1")
    return stored(listed.join(centre, ["value", "class"]).select("set", "n", F.col("centre.set").alias("centre"), F.col("centre.n").alias("centre_n")).distinct(), "lists")


def _full_sets(docs: DataFrame, distinct: DataFrame, around: DataFrame, width: int) -> DataFrame:
    """``set`` and all its ``shingles``, for the sets that have others around them."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                sets = list(shingles(data, offsets, width))
                digest = np.array([np.sum(mix64(v), dtype=np.uint64) for v in sets], np.uint64)
                yield pa.record_batch([pa.array(digest.view(np.int64)), pa.array([v.view(np.int64) for v in sets], pa.list_(pa.int64()))], ["set", "shingles"])

    wanted = distinct.join(around.where("set <> centre").select(F.explode(F.array("set", "centre")).alias("set")).distinct(), "set", "left_semi")
    texts = docs.join(wanted.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi").select("text")
    return texts.mapInArrow(full, "set long, shingles array<long>").dropDuplicates(["set"])


def _similar(percent: int, both: Column, n: Column, other_n: Column) -> Column:
    return 100 * both >= percent * (n + other_n - both)


def _stars(around: DataFrame, distinct: DataFrame, full: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between centres and the sets around them."""
    n, centre_n = F.col("n"), F.col("centre_n")
    pairs = around.where("set <> centre").where(_similar(percent, F.least(n, centre_n), n, centre_n))
    sketches = distinct.select("set", "sketch")
    joint = F.slice(F.array_sort(F.array_union("sketch", "centre_sketch")), 1, size)
    common = F.size(F.array_intersect(joint, F.array_intersect("sketch", "centre_sketch")))
    likely = pairs.join(sketches, "set").join(sketches.toDF("centre", "centre_sketch"), "centre").where(2 * common >= F.size(joint)).select(pairs.columns)
    both = F.size(F.array_intersect("shingles", "centre_shingles"))
    return likely.join(full, "set").join(full.toDF("centre", "centre_shingles"), "centre").where(_similar(percent, both, n, centre_n)).select(
        F.col("set").alias("a"), F.col("centre").alias("b"))


def _block_links(around: DataFrame, distinct: DataFrame, full: DataFrame, labels: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between sets around one centre that the links found so far leave in different groups."""
    own, centres = labels.toDF("set", "label"), labels.toDF("centre", "centre_label")
    grouped = around.join(own, "set", "left").join(centres, "centre", "left").select(
        "centre", "set", "n", F.coalesce("label", "set").alias("label"), (F.coalesce("label", "set") != F.coalesce("centre_label", "centre")).alias("apart"))
    grouped = stored(grouped, "around")
    # Sets apart from the centre's group are compared with all sets around the centre.
    blocks = lambda sets, total: F.ceil(F.greatest(sets / BLOCK_SETS, total / BLOCK_SHINGLES))
    counts = grouped.groupBy("centre").agg(
        F.count_if("apart").alias("apart_sets"), F.count("*").alias("sets"), F.sum(F.when(F.col("apart"), F.col("n"))).alias("apart_shingles"), F.sum("n").alias("shingles"))
    counts = counts.where("apart_sets > 0 and sets > 2").select(
        "centre", blocks(F.col("apart_sets"), F.col("apart_shingles")).alias("lefts"), blocks(F.col("sets"), F.col("shingles")).alias("rights"))
    placed = grouped.join(counts, "centre")
    place, every = (lambda n: F.expr(f"pmod(xxhash64(set), {n})")), (lambda n: F.explode(F.expr(f"sequence(0L, {n} - 1)")))
    left = placed.where("apart").withColumns({"is_left": F.lit(True), "l": place("lefts")}).withColumn("r", every("rights"))
    right = placed.withColumns({"is_left": F.lit(False), "r": place("rights")}).withColumn("l", every("lefts"))
    columns = ["centre", "l", "r", "is_left", "set", "label"]
    return left.select(columns).unionByName(right.select(columns)).join(distinct.select("set", "sketch"), "set").join(full, "set").groupBy("centre", "l", "r").applyInArrow(
        _comparer(size, percent), "a long, b long")


def _comparer(size: int, percent: int):
    def compare(table: pa.Table) -> pa.Table:
        """New links of one block, as many as join its groups."""
        is_left, keys, labels = (table[c].to_numpy() for c in ("is_left", "set", "label"))
        bounds, values = {}, {}
        for column in ("sketch", "shingles"):
            lists = table[column].combine_chunks()
            bounds[column] = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            # Numbers that keep the order of the hashes.
            values[column] = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        own = lambda column, i: values[column][bounds[column][i] : bounds[column][i + 1]]
        rights = np.flatnonzero(~is_left)
        kept = np.concatenate([values["sketch"][:0], *(own("sketch", j) for j in rights)])
        ends = np.concatenate(([0], np.cumsum(np.diff(bounds["sketch"])[rights])))
        marks = {column: np.zeros(len(v) + 1, bool) for column, v in values.items()}
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.get(x, x) != x:
                x = parent[x]
            return x

        found = []
        for i in np.flatnonzero(is_left).tolist():
            for column, mark in marks.items():
                mark[own(column, i)] = True
            common = np.diff(np.concatenate(([0], np.cumsum(marks["sketch"][kept])))[ends])
            n = bounds["shingles"][i + 1] - bounds["shingles"][i]
            # Half of the joint sketch in common means at least half of the smaller one.
            for j in rights[2 * common >= np.minimum(len(own("sketch", i)), np.diff(ends))].tolist():
                a, b = root(int(labels[i])), root(int(labels[j]))
                if a == b:
                    continue
                joint = np.union1d(own("sketch", i), own("sketch", j))[:size]
                shared = own("sketch", j)[marks["sketch"][own("sketch", j)]]
                if 2 * np.count_nonzero(shared <= joint[-1]) < len(joint):
                    continue
                both = np.count_nonzero(marks["shingles"][own("shingles", j)])
                if 100 * both >= percent * (n + len(own("shingles", j)) - both):
                    parent[a] = b
                    found.append((int(keys[i]), int(keys[j])))
            for column, mark in marks.items():
                mark[own(column, i)] = False
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return compare
