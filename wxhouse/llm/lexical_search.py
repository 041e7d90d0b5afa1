"""Ranked lexical search: the best documents for many items, without an index of the documents.

All terms of all items form one Aho-Corasick automaton. Every term stands
between two guards there, and so does every term of a document, so a match is
always a whole term. One scan of the texts counts how often each document holds
each term; the counts are stored, their totals give the weights, and a second
pass over the counts scores the items that each term belongs to. A task returns
the best documents of each item only, which Spark then merges.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxhouse.llm.worktables import stored

#: Item text in one automaton. Larger sets of items are searched in blocks, one after another.
AUTOMATON_BYTES = 4_000_000
#: Term weights added up at a time.
SCORED_AT_ONCE = 1 << 21
_GUARD = " "
_TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms(text: bytes) -> bytes:
    """The text in lower case (A-Z only), with a guard in place of each character that belongs to no term."""
    return text.translate(_TO_TERMS)


@dataclass
class ItemTerms:
    """The terms of a block of items, and which items hold each: ``holders[first[t]:first[t + 1]]`` for term ``t``."""

    ids: pa.Array
    words: list[str]
    first: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> ItemTerms:
        ids = sorted(set(rows["item_id"].to_pylist()))
        number = {item: k for k, item in enumerate(ids)}
        pairs = {(word, number[item]) for item, text in zip(rows["item_id"].to_pylist(), rows["text"].to_pylist()) for word in terms((text or "").encode()).decode().split(_GUARD) if word}
        held = Counter(word for word, _ in pairs)
        words = sorted(held)
        return cls(pa.array(ids, rows["item_id"].type), words, np.cumsum([0, *(held[w] for w in words)]), np.array([item for _, item in sorted(pairs)], np.int64))


def ranked_matches(documents: DataFrame, items: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``item_column``, ``rank`` (from 1), ``id_column`` and ``score`` of each item's ``k`` best documents.

    Terms are runs of ASCII letters and digits and of any characters beyond
    ASCII; A-Z count as lower case. The score is a BM25 in whole numbers: rare
    terms weigh more, repeats count less and less, and long documents need more
    of them. Equal scores are ordered by id; documents without a term of the
    item are left out.

    Document ids are whole numbers. Rows without an id take no part; a repeated
    row counts as a document of its own. Rows with the same item id form one
    item with the terms of all of them; items without an id have no result.
    Null and empty texts have no terms. Other columns are ignored.
    """
    docs = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").cast("binary").alias("text"))
    asked = items.where(F.col(item_column).isNotNull()).select(F.col(item_column).alias("item_id"), F.col(item_text_column).cast("string").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // AUTOMATON_BYTES))
    found = [_best_of_block(docs, ItemTerms.of(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()), asked.schema["item_id"].dataType.simpleString(), k) for block in range(blocks)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").alias(item_column), "rank", F.col("doc_id").alias(id_column), "score")


def _best_of_block(docs: DataFrame, items: ItemTerms, item_type: str, k: int) -> DataFrame:
    """The best ``k`` documents for each item and task."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(items)
    counts = stored(docs.mapInArrow(_counter(shared), "doc_id long, n long, terms array<int>, times array<int>"), "term-counts")
    with_terms, all_terms = counts.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    held = counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("documents")).toArrow()
    weights = np.zeros(len(items.words), np.int64)
    weights[held["term"].to_numpy()] = [math.floor(1000 * math.log((2 * with_terms + 2) / (2 * df + 1))) for df in held["documents"].to_pylist()]
    return counts.where("size(terms) > 0").mapInArrow(_scorer(shared, weights, with_terms, all_terms or 0, k), f"item_id {item_type}, doc_id long, score long")


def _counter(shared):
    """Number of terms of each document, and how often it holds each term of the items."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for number, word in enumerate(shared.value.words):
            automaton.add_word(_GUARD + word + _GUARD, number)
        automaton.make_automaton()
        searchable = len(automaton) > 0
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch.column("text"):
                plain = terms(text.as_py() or b"")
                sizes.append(len(plain.split()))
                guarded = _GUARD + plain.decode(errors="replace") + _GUARD
                own = Counter(map(itemgetter(1), automaton.iter(guarded))) if searchable else {}
                found.append(list(own.keys()))
                times.append(list(own.values()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "times"])

    return count


def _scorer(shared, weights: np.ndarray, with_terms: int, all_terms: int, k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: ItemTerms = shared.value
        best = _Best(len(items.ids), k)
        items_of = np.diff(items.first)
        for batch in batches:
            bounds = np.concatenate(([0], np.cumsum(batch.column("terms").value_lengths().to_numpy())))
            term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            n, ids = batch.column("n").to_numpy(), batch.column("doc_id").to_numpy()
            row = np.repeat(np.arange(len(n)), np.diff(bounds))
            length = 50 + 50 * n * with_terms // all_terms
            value = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[row]))
            work = np.cumsum(items_of[term])[bounds[1:] - 1]
            first = 0
            while first < len(n):
                done = work[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(work, done + SCORED_AT_ONCE, side="right")))
                part = slice(bounds[first], bounds[last])
                repeats = items_of[term[part]]
                # For each term of each document, all items that hold the term.
                place = np.arange(repeats.sum()) + np.repeat(items.first[term[part]] - np.cumsum(repeats) + repeats, repeats)
                cell = np.repeat(row[part] - first, repeats) * len(items.ids) + items.holders[place]
                # Sums of whole numbers far below 2**53 are exact in doubles.
                scores = np.bincount(cell, np.repeat(value[part], repeats), (last - first) * len(items.ids))
                best.add(scores.reshape(last - first, -1), ids[first:last])
                first = last
        item, doc_id, scores = best.rows()
        yield pa.record_batch([items.ids.take(pa.array(item)), pa.array(doc_id), pa.array(scores)], ["item_id", "doc_id", "score"])

    return score


class _Best:
    """The ``k`` highest positive scores of each item so far, ties to the smaller document."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items)
        self.found = [np.zeros(0, np.int64)] * 3
        self.limit = 4 * items * k

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores``: a row for each document, a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        self.found = [np.append(old, new) for old, new in zip(self.found, (item, ids[row], scores[row, item].astype(np.int64)))]
        if len(self.found[0]) > self.limit:
            self.rows()

    def rows(self) -> list[np.ndarray]:
        item, doc_id, score = self.found
        order = np.lexsort((doc_id, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.found = [column[order][rank < self.k] for column in self.found]
        last = rank == self.k - 1
        self.least[item[last]] = score[order][last]
        return self.found
