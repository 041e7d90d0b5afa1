"""Severity of toxic language by cumulative-link ordinal regression on the words of a text.

All grades share one set of word weights; ordered thresholds on the weighted
sum separate them. The result is the expected grade, so a text between two
grades gets a value between them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxhouse.llm.sparse_models import ProximalWeights
from wxhouse.llm.textblocks import RunningHash, lower_ascii, text_blocks, word_bounds

FEATURES = 1 << 20
#: Graded texts of each grade that training uses, about.
TEXTS_PER_GRADE = 2000
_NO_WORD = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every word."""
    data = lower_ascii(data)
    starts, ends, rows = word_bounds(_NO_WORD[data], offsets)
    return rows, (RunningHash(data)(starts, ends) >> np.uint64(44)).astype(np.int64)


def _logistic(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass
class SeverityModel:
    """Word weights and the ordered thresholds between grades 0, 1, 2 and so on."""

    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Expected grade of each row; a word counts once however often it occurs."""
        rows, features = _words(data, offsets)
        used = self.weights[features] != 0
        pairs = np.unique(rows[used] * FEATURES + features[used])
        sums = np.bincount(pairs // FEATURES, self.weights[pairs % FEATURES], len(offsets) - 1)
        return _logistic(sums[:, None] - self.thresholds).sum(axis=1)


def train(graded: DataFrame, text_column: str = "text", grade_column: str = "severity", texts_per_grade: int = TEXTS_PER_GRADE) -> SeverityModel:
    """Fit a model on about ``texts_per_grade`` different texts of each grade, chosen by a hash of the text.

    Grades are whole numbers from 0 (clean). Rows without a text or a grade are
    left out. With fewer than two grades every text has severity 0.
    """
    rows = graded.select(F.col(text_column).cast("string").alias("text"), F.col(grade_column).cast("int").alias("grade")).where("text is not null and grade >= 0")
    totals = {r["grade"]: max(1, r["texts"]) for r in rows.groupBy("grade").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if len(totals) < 2:
        return SeverityModel(np.zeros(FEATURES), np.zeros(0))
    share = F.create_map(*(F.lit(x) for grade, n in totals.items() for x in (grade, min(1.0, texts_per_grade / n))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("grade")] * 1_000_000).distinct()

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                rows, features = _words(data, offsets)
                bounds = np.searchsorted(rows, np.arange(len(offsets)))
                own = [np.unique(features[a:b]).astype(np.int32) for a, b in zip(bounds, bounds[1:])]
                yield pa.record_batch([batch.column("grade").slice(first, len(own)), pa.array(own, pa.list_(pa.int32()))], ["grade", "at"])

    sample = chosen.mapInArrow(sparse, "grade int, at array<int>").toArrow()
    texts = [(grade, np.asarray(at.values)) for grade, at in zip(sample["grade"].to_pylist(), sample["at"])]
    texts.sort(key=lambda t: (zlib.crc32(t[1].tobytes()), t[0]))  # the same order whatever the partitions
    return fit(texts)


def fit(texts: list[tuple[int, np.ndarray]], rounds: int = 5) -> SeverityModel:
    """Train on the grade and distinct feature numbers of each text."""
    grades = max(grade for grade, _ in texts)
    thresholds = np.concatenate(([-np.inf], 1.0 + np.arange(grades), [np.inf]))
    leader = ProximalWeights(1, FEATURES, rate=0.5, l1=4.0)
    for step in range(rounds):
        for grade, at in texts:
            weights = leader.at(at)
            score = float(weights.sum())
            low, high = thresholds[grade] - score, thresholds[grade + 1] - score
            # Both thresholds around the grade pull; their parts of the gradient share the chance of the grade.
            room = -np.expm1(max(low - high, -500.0))
            above = 0.0 if np.isinf(high) else _logistic(-high) / (_logistic(-low) * room)
            below = 0.0 if np.isinf(low) else _logistic(low) / (_logistic(high) * room)
            above, below = min(above, 1.0), min(below, 1.0)
            leader.learn(at, weights, np.full((1, len(at)), above - below))
            rate = 0.02 / (1 + step)
            if np.isfinite(high):
                thresholds[grade + 1] += rate * above
            if np.isfinite(low):
                thresholds[grade] -= rate * below
            thresholds[1:-1] = np.maximum.accumulate(thresholds[1:-1] - 0.1 * np.arange(grades)) + 0.1 * np.arange(grades)
    return SeverityModel(leader.at(slice(None))[0], thresholds[1:-1])


def with_severity(documents: DataFrame, model: SeverityModel, text_column: str = "text", toxic_from: float = 0.5) -> DataFrame:
    """The documents with ``severity`` (expected grade) and ``toxic`` (from ``toxic_from``) added.

    Whole texts count; a null or empty one has the severity of a text without
    any telling word. Columns with these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("severity", "toxic").withColumn(text_column, F.col(text_column).cast("string"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.severity(data, offsets) for _, data, offsets in text_blocks(batch.column(text_column))]
            found = np.concatenate([np.zeros(0), *parts])
            yield pa.record_batch([*batch.columns, pa.array(found), pa.array(found >= toxic_from)], [*batch.schema.names, "severity", "toxic"])

    return kept.mapInArrow(score, kept.withColumns({"severity": F.lit(0.0), "toxic": F.lit(True)}).schema)
