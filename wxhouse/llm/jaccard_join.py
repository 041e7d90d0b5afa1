"""Groups of documents whose word shingle sets have a high Jaccard similarity.

The join is exact. Two sets can only be similar if each lacks few shingles of
the other, so it is enough to compare documents that share a *signature* from
the rarest part of their shingles (their prefix). Common shingles would put
unrelated documents together; the prefix is therefore extended and common
shingles count only as combinations of two.

1. Exact copies collapse into one set. Over a fixed share of the hash range,
   shingles that only one set holds are counted; a set with more of them than a
   similar set may lack has no partner and is done.
2. The remaining sets are ordered by how many sets hold each shingle, and give
   their signatures.
3. Each signature's most typical set is compared with all others that have it.
   In a large group of near copies this finds nearly all links in a number of
   comparisons that grows with the group, not with its square.
4. Sets that share a signature but are not yet in one group are compared in
   blocks of bounded size, and only new links leave a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxhouse.llm.components import connected_components
from wxhouse.llm.textblocks import mix64, shingles, text_blocks
from wxhouse.llm.worktables import stored

#: Shingles in more sets than this count only in combinations of two.
COMMON = 32
#: Sets on either side of a block of comparisons.
BLOCK = 256
_SALT = np.uint64(0xD6E8FEB86659FD93)


def similar_groups(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column``, ``n_shingles`` and ``component_id``.

    Documents link when 100 * |intersection| >= percent * |union| of their sets
    of ``width``-word shingles; ``component_id`` is the smallest id reachable by
    links, the document's own included. A document without words has 0 shingles
    and links with nothing, not even another empty one. A row without an id
    shows the group of its text's copies. Repeated rows each come back.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    share = min(1.0, 2 * (1 - percent / 100) + 0.03)
    kind = docs.schema["id"].dataType
    sets = stored(docs.mapInArrow(_sketcher(width, share), T.StructType([
        T.StructField("id", kind), T.StructField("n", T.LongType()), T.StructField("set", T.LongType()),
        T.StructField("check", T.LongType()), T.StructField("sample", T.ArrayType(T.LongType())),
    ])), "sets")
    distinct = sets.where("n > 0").groupBy("set", "check").agg(F.min("id").alias("first_id"), F.max("n").alias("n"))
    # A shingle with one holder, however many copies of it there are.
    single = (
        sets.where("n > 0").select("set", F.explode("sample").alias("shingle")).groupBy("shingle")
        .agg(F.min("set").alias("set"), F.max("set").alias("last")).where("set = last").groupBy("set").agg(F.count("*").alias("singles"))
    )
    distinct = stored(
        distinct.join(single, "set", "left")
        .withColumn("open", F.coalesce("singles", F.lit(0)) <= F.expr(f"n * {100 - percent} div 100")).drop("singles"),
        "sets",
    )
    labels = connected_components(_links(docs, distinct.where("open"), width, percent))
    groups = distinct.join(labels, distinct["set"] == labels["node"], "left").select("set", "check", "first_id", F.coalesce("label", "set").alias("label"))
    least = groups.join(labels.select(F.col("label")).distinct(), "label").groupBy("label").agg(F.min("first_id").alias("least_id"))
    groups = groups.join(least, "label", "left").select("set", "check", F.coalesce("least_id", "first_id").alias("component_id"))
    return sets.drop("sample").join(groups, ["set", "check"], "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _sketcher(width: int, share: float):
    """Set size, 128-bit digest and the shingles from the lowest ``share`` of the hash range, for each document."""
    limit = np.uint64(min(share, 1 - 2**-50) * 2.0**64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                size, digest, check, low = [], [], [], []
                for values in shingles(data, offsets, width):
                    size.append(len(values))
                    digest.append(np.sum(mix64(values), dtype=np.uint64))
                    check.append(np.sum(mix64(values ^ _SALT), dtype=np.uint64))
                    low.append(values[: np.searchsorted(values, limit)])
                yield pa.record_batch([
                    batch.column("id").slice(first, len(size)), pa.array(size, pa.int64()),
                    pa.array(np.array(digest, np.uint64).view(np.int64)), pa.array(np.array(check, np.uint64).view(np.int64)), _lists(low),
                ], ["id", "n", "set", "check", "sample"])

    return sketch


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values], dtype=np.int64)))
    flat = np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))


def _links(docs: DataFrame, open_sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) between sets that join all sets linked, directly or through others."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                values = list(shingles(data, offsets, width))
                digest = np.array([np.sum(mix64(v), dtype=np.uint64) for v in values], np.uint64)
                yield pa.record_batch([pa.array(digest.view(np.int64)), _lists(values)], ["set", "shingles"])

    chosen = docs.join(open_sets.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi").select("text")
    held = stored(chosen.mapInArrow(full, "set long, shingles array<long>"), "shingles").select("set", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    holders = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = stored(
        held.join(holders, "shingle").groupBy("set", "n").agg(F.array_sort(F.collect_set(F.struct("holders", "shingle"))).alias("shared"))
        .withColumn("own", F.col("n") - F.size("shared")).where(f"own <= n * {100 - percent} div 100"),
        "shared",
    )
    signed = stored(shared.mapInArrow(_signer(percent), "signature long, set long, n long, own long"), "signatures")

    # The most typical set of a signature has the fewest shingles of its own.
    centre = signed.groupBy("signature").agg(F.min(F.struct("own", "set", "n")).alias("centre"), F.count("*").alias("members")).where("members > 1")
    near = stored(signed.join(centre, "signature").select("set", "n", "own", F.col("centre.set").alias("centre"), F.col("centre.n").alias("centre_n"), F.col("centre.own").alias("centre_own")).distinct(), "near")
    most = F.least(F.col("n") - F.col("own"), F.col("centre_n") - F.col("centre_own"))
    tokens = shared.select("set", F.col("shared.shingle").alias("tokens"))
    both = F.size(F.array_intersect("tokens", "centre_tokens"))
    stars = stored(
        near.where("set <> centre").where(100 * most >= percent * (F.col("n") + F.col("centre_n") - most))
        .join(tokens, "set").join(tokens.select(F.col("set").alias("centre"), F.col("tokens").alias("centre_tokens")), "centre")
        .where(100 * both >= percent * (F.col("n") + F.col("centre_n") - both)).select(F.col("set").alias("a"), F.col("centre").alias("b")),
        "links",
    )
    return stars.unionByName(_block_links(near.select("set", "n", "centre"), tokens, connected_components(stars), percent))


def _block_links(near: DataFrame, tokens: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links between sets around one centre that the links found so far leave in different groups."""
    label = labels.select(F.col("node").alias("set"), "label")
    centre_label = labels.select(F.col("node").alias("centre"), F.col("label").alias("centre_label"))
    around = near.join(label, "set", "left").join(centre_label, "centre", "left").select(
        "centre", "set", "n", F.coalesce("label", "set").alias("label"), (F.coalesce("label", "set") != F.coalesce("centre_label", "centre")).alias("apart"))
    around = stored(around, "around")
    # Sets apart from the centre's group are compared with all sets around the centre.
    blocks = around.groupBy("centre").agg(F.count_if("apart").alias("apart_sets"), F.count("*").alias("all_sets")).where("apart_sets > 0 and all_sets > 2").select(
        "centre", F.ceil(F.col("apart_sets") / BLOCK).alias("lefts"), F.ceil(F.col("all_sets") / BLOCK).alias("rights"))
    placed = around.join(blocks, "centre")
    left = placed.where("apart").select("centre", "set", "n", "label", F.lit(True).alias("is_left"), F.expr("pmod(xxhash64(set), lefts)").alias("l"), F.explode(F.expr("sequence(0L, rights - 1)")).alias("r"))
    right = placed.select("centre", "set", "n", "label", F.lit(False).alias("is_left"), F.explode(F.expr("sequence(0L, lefts - 1)")).alias("l"), F.expr("pmod(xxhash64(set), rights)").alias("r"))
    return left.unionByName(right).join(tokens, "set").groupBy("centre", "l", "r").applyInArrow(_comparer(percent), "a long, b long")


def _signer(percent: int):
    """Signatures of each set: single rare shingles, then pairs of common ones, until any similar set must share one."""
    ratio = math.log(100 / min(percent, 99)) * 1.0001

    def sign(n: int, holders: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        need = n * (100 - percent) // 100 + 1 - (n - len(tokens))
        rare = int(np.searchsorted(holders, COMMON, side="right"))
        out = [tokens[: min(need, rare)]]
        need -= rare
        common = tokens[rare:]
        if need <= 0:
            return mix64(out[0])
        # Similar sets differ by one size class at most, so they meet in one of these two.
        size = int(math.log(n) / ratio)
        for step in (size, size + 1):
            about = math.exp(step * ratio)
            if about < 64:
                out.append(common[:need])
                continue
            classes = max(1, int(about * (100 - percent) / 300))
            part = mix64(common ^ _SALT) % np.uint64(classes)
            members: dict[int, list[int]] = {}
            left, pairs = need, []
            for token, k in zip(common.tolist(), part.tolist()):
                if left <= 0:
                    break
                before = members.setdefault(k, [])
                left -= bool(before)
                pairs.extend((other, token) for other in before)
                before.append(token)
            if pairs:
                a, b = np.array(pairs, np.uint64).T
                out.append(mix64(a * _SALT + mix64(b) + np.uint64(step)))
        return np.unique(mix64(np.concatenate(out)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch.column("shared")
            for i, (key, n, own) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("set", "n", "own")))):
                pairs = shared[i].values
                found = sign(n, pairs.field("holders").to_numpy(), pairs.field("shingle").to_numpy().view(np.uint64)) if len(pairs) else np.zeros(0, np.uint64)
                yield pa.record_batch([pa.array(found.view(np.int64)), *(pa.array(np.full(len(found), x, np.int64)) for x in (key, n, own))], ["signature", "set", "n", "own"])

    return run


def _comparer(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        """New links of one block, as many as join its groups."""
        is_left = table["is_left"].to_numpy()
        keys, sizes, labels = (table[c].to_numpy() for c in ("set", "n", "label"))
        lists = table["tokens"].combine_chunks()
        flat, bounds = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        _, flat = np.unique(flat, return_inverse=True)
        rights = np.flatnonzero(~is_left)
        right_flat = np.concatenate([flat[:0], *(flat[bounds[i] : bounds[i + 1]] for i in rights)])
        ends = np.cumsum(bounds[rights + 1] - bounds[rights])
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.get(x, x) != x:
                x = parent[x]
            return x

        mark, found = np.zeros(len(flat) + 1, np.int32), []
        for i in np.flatnonzero(is_left) if len(rights) else ():
            mark[:] = 0
            mark[flat[bounds[i] : bounds[i + 1]]] = 1
            total = np.concatenate(([0], np.cumsum(mark[right_flat])))[np.concatenate(([0], ends))]
            both = np.diff(total)
            for j in np.flatnonzero((100 * both >= percent * (sizes[i] + sizes[rights] - both)) & (labels[rights] != labels[i])):
                a, b = root(int(labels[i])), root(int(labels[rights[j]]))
                if a != b:
                    parent[a] = b
                    found.append((int(keys[i]), int(keys[rights[j]])))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return compare
