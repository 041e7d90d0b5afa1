"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of hashed runs of one to three characters. The
model is trained with follow-the-regularised-leader and elastic-net penalties
on a bounded sample of labelled texts, and a temperature fitted on texts kept
out of training turns its scores into probabilities. Prediction reads every
text as a whole.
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

FEATURES = 1 << 15
#: Labelled texts of each language that training uses, about.
TEXTS_PER_LANGUAGE = 400
UNKNOWN = "und"
_SPACE = np.uint32(32)


class _Ngrams:
    """Counts of hashed character n-grams; anything but letters counts as a space."""

    def __init__(self) -> None:
        self._letter = np.array([chr(c).isalpha() for c in range(0x10000)])

    def __call__(self, text: str) -> np.ndarray | None:
        """None for a text without a letter."""
        if not any(map(str.isalpha, text)):
            return None
        chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        chars = np.where(self._letter[np.minimum(chars, 0xFFFF)] | (chars > 0xFFFF), chars, _SPACE)
        counts, value = np.zeros(FEATURES), np.zeros(len(chars), np.uint32)
        for n in range(3):
            value = value[: len(chars) - n] * np.uint32(0x01000193) ^ chars[n:]
            counts += np.bincount((value * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=FEATURES)
        return counts


@dataclass
class LanguageModel:
    """What training leaves: languages, inverse document frequencies, weights and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, counts: np.ndarray | None) -> tuple[str, float]:
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        x = counts * self.idf
        scores = (self.weights @ x / max(np.sqrt(x @ x), 1e-9) + self.bias) / self.temperature
        chances = np.exp(scores - scores.max())
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best] / chances.sum())


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on about ``texts_per_language`` different texts of each language, chosen by a hash of the text.

    Rows without a letter or a language are left out. Without any row left the
    model predicts ``und``.
    """
    rows = labelled.select(F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("lang")).where("text is not null and lang is not null")
    totals = {r["lang"]: max(1, r["texts"]) for r in rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    nothing = LanguageModel([], np.ones(FEATURES), np.zeros((0, FEATURES)), np.zeros(0), 1.0)
    if not totals:
        return nothing
    share = F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, texts_per_language / n))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = _Ngrams()
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                if (counts := ngrams(text.as_py() or "")) is not None:
                    at = np.flatnonzero(counts)
                    yield pa.record_batch([pa.array([lang.as_py()]), pa.array([at.astype(np.int32)], pa.list_(pa.int32())), pa.array([counts[at].astype(np.float32)], pa.list_(pa.float32()))], ["lang", "at", "counts"])

    sample = chosen.mapInArrow(sparse, "lang string, at array<int>, counts array<float>").toArrow()
    texts = [(lang, np.array(at), np.array(counts)) for lang, at, counts in zip(sample["lang"].to_pylist(), *(map(np.asarray, (x.values for x in sample[c])) for c in ("at", "counts")))]
    texts.sort(key=lambda t: zlib.crc32(t[1].tobytes() + t[2].tobytes()))  # the same order whatever the partitions
    return fit(texts, sorted({lang for lang, _, _ in texts})) if texts else nothing


def fit(texts: list[tuple[str, np.ndarray, np.ndarray]], languages: list[str], rounds: int = 4) -> LanguageModel:
    """Train on (language, feature numbers, counts) of each text; each fifth text only sets the temperature."""
    holders = np.bincount(np.concatenate([np.zeros(0, np.int64), *(at for _, at, _ in texts)]).astype(np.int64), minlength=FEATURES)
    idf = np.log((1 + len(texts)) / (1 + holders)) + 1
    examples = []
    for lang, at, counts in texts:
        x = counts * idf[at]
        examples.append((languages.index(lang), np.append(at, FEATURES), np.append(x / np.sqrt(x @ x), 1.0)))
    leader = ProximalWeights(len(languages), FEATURES + 1, rate=2.0, l1=0.01)
    kept_out = examples[::5] if len(examples) >= 50 else examples
    for _ in range(rounds):
        for k, (y, at, x) in enumerate(examples):
            if k % 5 or len(examples) < 50:
                weights = leader.at(at)
                scores = weights @ x
                chances = np.exp(scores - scores.max())
                chances /= chances.sum()
                chances[y] -= 1
                leader.learn(at, weights, chances[:, None] * x)
    weights = leader.at(slice(None))
    scores = np.array([weights[:, at] @ x for _, at, x in kept_out]).reshape(-1, len(languages))
    truth = np.array([y for y, _, _ in kept_out], int)

    def loss(temperature: float) -> float:
        s = scores / temperature
        s -= s.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), truth]))

    temperature = min(np.geomspace(0.1, 10, 81), key=loss) if len(kept_out) else 1.0
    return LanguageModel(languages, idf, np.ascontiguousarray(weights[:, :FEATURES]), weights[:, FEATURES], float(temperature))


def with_language(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score`` (its probability) added.

    A null text, or one without a letter, gets ``und`` and 0. Columns with
    these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = _Ngrams()
        for batch in batches:
            found = [shared.value.predict(ngrams(text.as_py() or "")) for text in batch.column(text_column)]
            yield pa.record_batch([*batch.columns, pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    out = kept.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return kept.withColumn(text_column, F.col(text_column).cast("string")).mapInArrow(predict, out)
